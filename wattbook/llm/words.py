"""Byte-level text helpers shared by the operators that run in Arrow functions.

Texts are handled as UTF-8 bytes: ``bytes.lower`` changes A-Z only, and ``bytes.split`` cuts at
space and the control characters tab to carriage return, which is the word definition used
throughout this package.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are handled together.
SLICE_BYTES = 8 << 20


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow string array as bytes; NULL becomes an empty text."""
    return [t or b"" for t in texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).to_pylist()]


def struct_array(columns: dict[str, list], fields: list[tuple[str, pa.DataType]]) -> pa.Array:
    """A struct array from one list of values per field."""
    return pa.StructArray.from_arrays([pa.array(columns[name], type=kind) for name, kind in fields],
                                      names=[name for name, _ in fields])


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string array of about ``size`` bytes, NULLs turned into empty texts."""
    texts = pc.fill_null(texts, "")
    part = np.cumsum(pc.binary_length(texts).to_numpy()) // size
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, stop in zip(starts, starts[1:]):
        if stop > start:
            yield texts.slice(start, stop - start)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of an array of texts, the number of the word at every position, and the
    positions at which the texts begin and the last one ends. ``lower`` changes A-Z first."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    words = words.filter(pc.not_equal(words, ""))  # an empty text is split into one empty word
    coded = (pc.ascii_lower(words) if lower else words).dictionary_encode()
    sizes = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(lists).to_numpy())
    begins = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), begins


def join_ids(vocabulary: list[bytes], at: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts from the little-endian 32-bit ids of their distinct words.

    ``at`` and ``begins`` are those of ``split_words``. Returns all ids and where texts begin."""
    sizes = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) // 4
    table = np.frombuffer(b"".join(vocabulary), "<u4")
    stops = np.concatenate(([0], np.cumsum(sizes[at])))
    # Place of every id in the table: its word's first id, then one further each.
    places = np.repeat((np.cumsum(sizes) - sizes)[at] - stops[:-1], sizes[at]) + np.arange(stops[-1])
    return table[places], stops[begins]


#: Bytes of text whose words are placed together; this takes some thirty times as much memory.
PLACE_BYTES = 1 << 20
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
WHITE_SPACE = b" \t\n\v\f\r"
#: Random values of bytes and an odd base, for hashes of words as polynomials of their bytes.
BYTE_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class WordPlaces:
    """Every word of an array of texts in order, lower-cased (A-Z only)."""

    words: pa.Array
    hashes: np.ndarray
    begins: np.ndarray  # places at which the texts begin, and the last one ends
    piece: np.ndarray  # grows from word to word where a text or a separator ends a piece


def word_places(texts: pa.Array, separators: bytes = b"", spaces: bytes = WHITE_SPACE) -> WordPlaces:
    """Words between ``spaces`` and ``separators``, with 64-bit hashes. NULL texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kind = np.zeros(256, np.uint8)
    kind[list(spaces)], kind[list(separators)] = 1, 2
    kinds = kind[data]
    inside, cut = kinds == 0, np.zeros(len(data) + 1, bool)
    cut[offsets[:-1]] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | cut[1:-1]
    at = np.flatnonzero(start)
    letters = LOWER[data[inside]]
    stops = np.append(np.cumsum(inside, dtype=np.int64)[at] - 1, len(letters))
    cut[:-1] |= kinds == 2
    sizes = np.diff(stops)
    powers = np.multiply.accumulate(np.full(int(sizes.max(initial=0)) + 1, BASE))
    values = BYTE_VALUES[letters] * powers[np.arange(len(letters)) - np.repeat(stops[:-1], sizes)]
    hashes = np.add.reduceat(values, stops[:-1]) if len(at) else np.zeros(0, np.uint64)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(stops.astype(np.int32).tobytes()), pa.py_buffer(letters.tobytes()))
    return WordPlaces(words, stirred(hashes), np.searchsorted(at, offsets), np.cumsum(cut, dtype=np.int64)[at])


def stirred(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)
