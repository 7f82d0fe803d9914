"""Token counts of whole texts with a sentencepiece model.

Only lengths leave the Arrow function. Texts are encoded in batches of about equal bytes, and a
long text is first cut at single spaces: the model marks a space as the start of the next piece
and has no piece that runs across one, so the parts have exactly the tokens of the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattbook.llm.words import struct_array, utf8

BATCH_BYTES = 1 << 20
PART_BYTES = 1 << 16
#: A space with another character than a space (or its visible form) on either side.
SINGLE_SPACE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")


def safe_parts(text: str, size: int = PART_BYTES) -> Iterator[str]:
    """Cut a text into parts of at least ``size`` characters at single spaces, dropping those
    spaces: the model puts one back in front of every part. A text without any stays whole."""
    start = 0
    while len(text) - start > size and (gap := SINGLE_SPACE.search(text, start + size)):
        yield text[start:gap.start()]
        start = gap.end()
    yield text[start:]


def pieces_stay_between_spaces(model) -> bool:
    """Whether no piece of the vocabulary has a space after another character."""
    return not any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))


def text_lengths(model, texts: list[str], splittable: bool, batch_bytes: int = BATCH_BYTES) -> list[int]:
    """Number of tokens of every text, encoded in batches of about ``batch_bytes``."""
    lengths, batch, owners, filled = [0] * len(texts), [], [], 0

    def encode():
        for owner, ids in zip(owners, model.encode(batch, num_threads=1)):
            lengths[owner] += len(ids)

    for i, text in enumerate(texts):
        for part in safe_parts(text) if splittable else (text,):
            batch.append(part)
            owners.append(i)
            filled += len(part)
            if filled >= batch_bytes:
                encode()
                batch, owners, filled = [], [], 0
    encode()
    return lengths


def with_token_counts(docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    A NULL text counts as empty: 0 bytes, 0 tokens. Repeated rows are each counted. Columns of
    these names that the input already has are replaced; all others stay.
    """
    with open(model_file, "rb") as f:
        proto = f.read()

    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        splittable = pieces_stay_between_spaces(model)
        for texts in batches:
            data = utf8(texts)
            counts = text_lengths(model, [t.decode() for t in data], splittable)
            yield struct_array({"b": list(map(len, data)), "t": counts}, [("b", pa.int64()), ("t", pa.int64())])

    measured = F.arrow_udf(lengths, "struct<b:bigint,t:bigint>")
    out = docs.withColumn("n_tokens", measured(text))
    return out.withColumns({"n_bytes": F.col("n_tokens.b"), "over_limit": F.col("n_tokens.t") > limit,
                            "n_tokens": F.col("n_tokens.t")})
