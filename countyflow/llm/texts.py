"""Helpers shared by the text operators: raw bytes of an Arrow column, word hashes, shingles.

Words are runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A-Z lower-cased.  They are hashed for a whole
batch at once with NumPy, so a document costs a few array operations however
many words it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_tables: dict[str, np.ndarray] = {}


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text) of the rows that have an identifier, whatever other columns there are."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where(
        "doc_id IS NOT NULL"
    )


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column as one array, and where each row begins and ends in it."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and their inverses."""
    if not _tables:
        base = np.full(SEGMENT, _BASE, np.uint64)
        inverse = np.full(SEGMENT, pow(_BASE, -1, 1 << 64), np.uint64)
        base[0] = inverse[0] = 1
        _tables["base"], _tables["inverse"] = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
        _tables["exact"] = mix(np.arange(1, 257, dtype=np.uint64))
        _tables["folded"] = _tables["exact"][np.frombuffer(LOWER, np.uint8)]
    return _tables["base"], _tables["inverse"]


def _word_sums(data: np.ndarray, edges: np.ndarray, letters: str) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in ``data`` (one segment at most) and its hash before mixing; words end at ``edges`` too."""
    base, inverse = powers()
    space = _IS_SPACE[data]
    first, last = np.ones(len(data), bool), np.ones(len(data), bool)
    first[1:], last[:-1] = space[:-1], space[1:]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = True
    last[edges - 1] = True
    starts, ends = np.flatnonzero(first & ~space), np.flatnonzero(last & ~space)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_tables[letters][data] * base[: len(data)], out=total[1:])
    return starts, (total[ends + 1] - total[starts]) * inverse[starts]


def _long_text_hashes(data: np.ndarray, letters: str) -> np.ndarray:
    """The word hashes of a text of several segments; a word that goes on in the next segment has one hash."""
    sums, at, begun = [np.zeros(0, np.uint64)], 0, 0
    for piece in pieces(data):
        starts, found = _word_sums(piece, np.zeros(0, np.int64), letters)
        if at and not _IS_SPACE[data[at - 1]] and not _IS_SPACE[data[at]]:
            sums[-1][-1:] += found[:1] * np.uint64(pow(_BASE, at - begun, 1 << 64))
            starts, found = starts[1:], found[1:]
        if len(starts):
            begun = at + int(starts[-1])
            sums.append(found)
        at += len(piece)
    return mix(np.concatenate(sums))


def pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in segments of at most a megabyte, cut at white space; a longer word is cut within."""
    at = 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_IS_SPACE[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        yield data[at:end]
        at = end


def row_groups(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of some whole rows with their bounds, again and again: a megabyte at most, or one longer row."""
    data, offsets = flat_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SEGMENT, "right")) - 1)
        yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(column: pa.Array, letters: str = "folded") -> Iterator[np.ndarray]:
    """The word hashes of each row's whole text, in order; nulls count as empty.

    A-Z are lower-cased unless ``letters`` is "exact".
    """
    for part, cuts in row_groups(column):
        if len(part) > SEGMENT:
            yield _long_text_hashes(part, letters)
        elif len(part) == 0:
            yield from (np.zeros(0, np.uint64) for _ in range(len(cuts) - 1))
        else:
            starts, sums = _word_sums(part, cuts, letters)
            hashes = mix(sums)
            bounds = np.searchsorted(starts, cuts)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield hashes[a:b]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, in order; a shorter text is one run, an empty one has none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total + words[k : len(words) - size + 1 + k])
    return total
