"""Word and line counts over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.operators.text import line_array, line_tokens, lines


def word_count(tables, column: str = "text") -> DataFrame:
    """Case-sensitive frequency of every space-separated token across all lines.

    Tokens are counted with map-side partial aggregation, so a very frequent token costs one
    row per partition before the shuffle.
    """
    words = lines(tables["documents"], column).select(F.explode(line_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def line_count(tables, column: str = "text") -> DataFrame:
    """Total number of text lines, blank ones included (0 without documents)."""
    return tables["documents"].agg(
        F.coalesce(F.sum(F.size(line_array(column))), F.lit(0)).cast("bigint").alias("lines"))


_LINES_SQL = r"""
SELECT unnest(CASE WHEN regexp_matches(text, '(\r\n|\r|\n)$')
                   THEN list_slice(regexp_split_to_array(text, '\r\n|\r|\n'), 1,
                                   len(regexp_split_to_array(text, '\r\n|\r|\n')) - 1)
                   ELSE regexp_split_to_array(text, '\r\n|\r|\n') END) AS line
FROM documents WHERE text IS NOT NULL AND text <> ''
"""

LINE_COUNT_SQL = f"SELECT count(*) AS lines FROM ({_LINES_SQL})"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM ({_LINES_SQL}))
GROUP BY word
"""
