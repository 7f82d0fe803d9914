"""Text steps: documents to lines, lines to space-separated tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"


def line_array(text) -> Column:
    """The lines of a text: cut at every line break, breaks excluded.

    A break at the very end starts no extra line, empty text has no lines and NULL text none.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, LINE_BREAK, -1)
    ends_with_break = text.rlike(r"(\r\n|\r|\n)\z")
    trimmed = F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(trimmed)


def line_tokens(line) -> Column:
    """Tokens of one line split at single spaces (U+0020).

    Leading and inner empty tokens stay, trailing ones go; an empty line is one empty token and
    a line of only spaces has none.
    """
    line = F.col(line) if isinstance(line, str) else line
    kept = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, " ", -1))
    )


def lines(documents: DataFrame, column: str = "text") -> DataFrame:
    """One row per text line of each document (repeated documents count each time)."""
    return documents.select(F.explode(line_array(column)).alias("line"))
