"""Which tokens of two tokenizers cover the same bytes, and how often they do so across all documents.

Texts are encoded once, and their ids stored.  Then the documents are aligned
twice.  The first time gathers the distinct pairs of overlapping tokens.  A
minimal perfect hash numbers them, so that how many documents hold each pair
is a dense vector; the vectors of all tasks are added up in a tree.  The
second time looks these counts up, and checks the pair stored under each
number.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.llm.perfect_hash import PerfectHash
from countyflow.llm.texts import keyed_texts
from countyflow.llm.tokens import BYTE_CHARACTERS
from countyflow.sinks import materialize

BLANK = "▁"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REPORT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
PAIRS_PER_BLOCK = 1 << 20
PAIRS_AT_ONCE = 1 << 24
_SEGMENT = 1 << 20
_RECENT_BITS = 18
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_files(byte_path: str | None = None, piece_path: str | None = None) -> tuple[str, str]:
    """The given files, or the byte-level and the piece tokenizer in the folder that TOKENIZER_DIR names."""
    return (
        byte_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
    )


@lru_cache(2)
def _byte_tokenizer(path: str):
    """The encoder of a byte-level tokenizer file, and the bytes of each token.

    Merges must be numbered in the order in which they apply, as they are in
    files of this kind; then a token's id is also its rank.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte_of = {chr(n): b for b, n in BYTE_CHARACTERS.items()}
    tokens = {bytes(byte_of.get(c, ord(c) & 255) for c in token): rank for token, rank in model["vocab"].items()}
    joined = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if joined != sorted(joined):
        raise ValueError(f"{path} doesn't number its tokens in the order of its merges")
    merged = set(joined)
    ranks = {token: rank for token, rank in tokens.items() if rank in merged or len(token) == 1}
    encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    by_id = [b""] * (max(tokens.values()) + 1)
    for token, rank in tokens.items():
        by_id[rank] = token
    return encoder.encode_ordinary, by_id


@lru_cache(2)
def _piece_tokenizer(path: str):
    """A sentencepiece model and the bytes of each of its pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
        raise ValueError(f"{path} has pieces that go on after a blank, so long texts can't be cut there")
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]


class PairCounts:
    """In how many documents pairs of tokens overlap, and whether that is the most for the first token.

    A block holds all pairs of some first tokens: their perfect hash, and by
    number the pair itself, its count and whether that is the highest.  Blocks
    that are left out count as nothing.
    """

    def __init__(self, pieces: int, blocks: list[tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray] | None]):
        self.pieces, self.blocks = pieces, blocks
        self.recent_pairs, self.recent = np.full(1 << _RECENT_BITS, -1), np.zeros((2, 1 << _RECENT_BITS), np.int64)

    def numbers(self, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(block, places of its pairs in ``pairs``, their numbers); pairs that no block knows are left out."""
        owner = pairs // self.pieces % len(self.blocks)
        for i, block in enumerate(self.blocks):
            if block:
                places = np.flatnonzero(owner == i) if len(self.blocks) > 1 else np.arange(len(pairs))
                number = block[0](pairs[places])
                known = block[1][number] == pairs[places]
                yield i, places[known], number[known]

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Two rows: 1 for a pair with its first token's highest count, and the counts.

        The same few pairs make up most of all texts, so answers are kept for
        as long as no other pair takes their place.
        """
        slot = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _RECENT_BITS)).astype(np.int64)
        found = self.recent[:, slot]
        new = np.flatnonzero(self.recent_pairs[slot] != pairs)
        if len(new):
            looked_up = np.zeros((2, len(new)), np.int64)
            for i, places, number in self.numbers(pairs[new]):
                looked_up[:, places] = self.blocks[i][3][number], self.blocks[i][2][number]
            found[:, new] = looked_up
            # Of several pairs for one slot the last one stays, in both tables.
            last = len(new) - 1 - np.unique(slot[new][::-1], return_index=True)[1]
            self.recent_pairs[slot[new[last]]], self.recent[:, slot[new[last]]] = pairs[new[last]], looked_up[:, last]
        return found


def _segments(text: str) -> Iterator[str]:
    """A text with a blank before it, cut about every megabyte at a blank where both tokenizers begin a token."""
    start = 0
    while start < len(text):
        cut = _BETWEEN_WORDS.search(text, start + _SEGMENT) if len(text) - start > _SEGMENT else None
        yield " " + text[start : cut.start() if cut else len(text)]
        start = cut.end() if cut else len(text)


def encode_texts(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """(doc_id, a, b): the ids of each whole text from both tokenizers, as packed 32-bit numbers.

    They are NULL for a text that isn't given back byte for byte.  Byte-level
    tokens always do; pieces do if the text isn't normalised before it is
    cut, and has no character that stands for a blank.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, model = _byte_tokenizer(files[0])[0], _piece_tokenizer(files[1])[0]

        def both(text: str) -> tuple[bytes, bytes] | tuple[None, None]:
            a, b = array("I"), array("I")
            for part in _segments(text):
                if BLANK in part or model.normalize(part[1:]) != part.replace(" ", BLANK):
                    return None, None
                a.extend(encode_a(part))
                b.extend(model.encode(part[1:]))
            return a.tobytes(), b.tobytes()

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                a, b = zip(*[both(text.as_py() or "") for text in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["doc_id", "a", "b"])

    return docs.mapInArrow(encode, "doc_id long, a binary, b binary")


class Aligner:
    """Overlaps of the tokens of one text from two tokenizers."""

    def __init__(self, files: tuple[str, str]):
        self.lengths, self.digits = [], []
        for table in (_byte_tokenizer(files[0])[1], _piece_tokenizer(files[1])[1]):
            self.lengths.append(np.array([len(t) for t in table]))
            self.digits.append({mark: np.array([f"{i}{mark}" for i in range(len(table))], "S8").view(np.uint64) for mark in ",|;"})
        self.pieces = len(self.lengths[1])

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token of ``a``, the token of ``b`` in which it ends, and whether both end there."""
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last = np.searchsorted(ends_b, ends_a)
        return last, ends_b[last] == ends_a

    def pairs(self, a: np.ndarray, b: np.ndarray, last: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """All pairs of overlapping tokens, as ``a * pieces + b``."""
        first = np.append(0, last[:-1] + shared[:-1])
        counts = last - first + 1
        partner = np.arange(int(counts.sum())) + np.repeat(first - np.cumsum(counts) + counts, counts)
        return np.repeat(a.astype(np.int64) * self.pieces, counts) + b[partner]

    def groups(self, a: np.ndarray, b: np.ndarray, last: np.ndarray, shared: np.ndarray) -> bytes:
        """The ids between shared ends, as ``a1,a2|b1;a3|b2,b3``."""
        end_a, end_b = np.flatnonzero(shared), last[shared]
        place_a = np.arange(len(a)) + np.repeat(np.append(0, end_b[:-1] + 1), np.diff(np.append(-1, end_a)))
        place_b = np.arange(len(b)) + np.repeat(end_a + 1, np.diff(np.append(-1, end_b)))
        text = np.empty(len(a) + len(b), np.uint64)
        for ids, place, ends, digits, mark in ((a, place_a, end_a, self.digits[0], "|"), (b, place_b, end_b, self.digits[1], ";")):
            text[place] = digits[","][ids]
            text[place[ends]] = digits[mark][ids[ends]]
        return text.tobytes().translate(None, b"\0")[:-1]


def _ids(row: pa.Scalar) -> np.ndarray:
    return np.frombuffer(row.as_buffer() if row.is_valid else b"", "<u4")


def pair_counts(encoded: DataFrame, files: tuple[str, str]) -> tuple[DataFrame, int, int]:
    """For each block of pairs: their hash, the pairs by number, and in how many documents each overlaps.

    Returns the table, the number of blocks and the number of distinct pairs.
    The pairs that can overlap at all are fixed by the two vocabularies.
    """
    pieces = len(_piece_tokenizer(files[1])[1])
    spark = encoded.sparkSession

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = Aligner(files), Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.int64()), pa.array(held.values(), pa.int64())], names=["pair", "docs"])
            held.clear()
            return rows

        for batch in batches:
            for a, b in zip(map(_ids, batch.column(0)), map(_ids, batch.column(1))):
                if len(a):
                    held.update(np.unique(aligner.pairs(a, b, *aligner.align(a, b))).tolist())
                if len(held) > PAIRS_PER_BLOCK:
                    yield counted()
        yield counted()

    held = materialize(encoded.select("a", "b").mapInArrow(gather, "pair long, docs long"), "token-pairs")
    distinct = materialize(held.select("pair").distinct(), "distinct-pairs")
    total = distinct.count()
    blocks = total // PAIRS_PER_BLOCK + 1

    def build(group: pa.Table) -> pa.Table:
        pairs = group["pair"].to_numpy()
        number = PerfectHash.of(pairs)
        ordered = np.empty(len(pairs), np.int64)
        ordered[number(pairs)] = pairs
        bits = [level.tobytes() for level in number.levels]
        return pa.table({"block": group["block"][:1], "bits": pa.array([bits], pa.list_(pa.binary())), "pairs": [ordered.tobytes()]})

    owner = F.expr(f"pair div {pieces} % {blocks}")
    hashes = materialize(distinct.withColumn("block", owner).groupBy("block").applyInArrow(build, "block long, bits array<binary>, pairs binary"), "pair-hashes")
    parts = -(-total // PAIRS_AT_ONCE)
    vectors = None
    for part in range(parts):
        known = spark.sparkContext.broadcast(_collected(hashes.where(F.col("block") % parts == part), pieces, blocks))

        def count(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            table, total = known.value, {}
            for batch in batches:
                docs_of = batch.column(1).to_numpy()
                for i, places, number in table.numbers(batch.column(0).to_numpy()):
                    vector = total.setdefault(i, np.zeros(table.blocks[i][0].size, np.int64))
                    np.add.at(vector, number, docs_of[places])
            yield _vectors(total)

        counted = held.mapInArrow(count, "block long, docs binary")
        vectors = counted if vectors is None else vectors.unionByName(counted)
    if vectors is None:
        return hashes.withColumn("docs", F.lit(b"")), blocks, total
    branch = F.spark_partition_id() % 16
    summed = vectors.repartition("block", branch).mapInArrow(_add_vectors, "block long, docs binary")
    summed = summed.repartition("block").mapInArrow(_add_vectors, "block long, docs binary")
    return materialize(hashes.join(summed, "block"), "pair-counts"), blocks, total


def _vectors(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int64()), pa.array([v.tobytes() for v in total.values()], pa.binary())], names=["block", "docs"]
    )


def _add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One dense vector for each block, the sum of its vectors here."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            vector = np.frombuffer(vector.as_buffer(), np.int64)
            total[block] = total[block] + vector if block in total else vector
    yield _vectors(total)


def _collected(table: DataFrame, pieces: int, blocks: int) -> PairCounts:
    """The blocks of a table, whose size the caller has checked; without counts, these are zero."""
    found: list = [None] * blocks
    for row in table.collect():
        number = PerfectHash([np.frombuffer(level, "<u8") for level in row["bits"]])
        pairs = np.frombuffer(row["pairs"], np.int64)
        docs = np.frombuffer(row["docs"], np.int64) if "docs" in row else np.zeros(len(pairs), np.int64)
        first = pairs // pieces
        most = np.zeros(int(first.max()) + 1, np.int64)
        np.maximum.at(most, first, docs)
        found[row["block"]] = (number, pairs, docs, docs == most[first])
    return PairCounts(pieces, found)


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer lie on each whole text.

    Each text is read with a blank before it.  Returns for each row doc_id,
    n_a and n_b (tokens of either), n_groups (stretches between places where
    tokens of both end), n_links (pairs of tokens that share a byte), n_best
    (links whose pair overlaps in as many documents as any pair of its first
    token), count_sum (those numbers of documents, over all links) and
    groups_sha256 (hash of the ids, as ``a1,a2|b1;a3|b2,b3``).

    A text that is NULL or empty, or that either tokenizer doesn't give back
    byte for byte, has no tokens: zeros and an empty string.  Rows without an
    identifier are left out; repeated rows count once each; an empty table
    gives an empty result.

    The counts are sent to all tasks, at most ``PAIRS_AT_ONCE`` pairs at a
    time; if there are more, the stored ids are read once for each part.
    """
    files = tokenizer_files(byte_path, piece_path)
    encoded = materialize(encode_texts(keyed_texts(docs, id_col, text_col), files), "token-ids")
    table, blocks, total = pair_counts(encoded, files)
    pieces = len(_piece_tokenizer(files[1])[1])
    parts = max(1, -(-total // PAIRS_AT_ONCE))
    encoded = encoded.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for part in range(parts):
        counts = encoded.sparkSession.sparkContext.broadcast(_collected(table.where(F.col("block") % parts == part), pieces, blocks))
        if part < parts - 1:
            schema = "doc_id long, a binary, b binary, n_best long, count_sum long"
            encoded = materialize(encoded.mapInArrow(_aligned(files, counts, False), schema), "aligned")
        else:
            encoded = encoded.mapInArrow(_aligned(files, counts, True), REPORT)
    return encoded


def _aligned(files: tuple[str, str], counts, last: bool):
    """Adds what these counts give; the last time, all other figures too."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(files)
        for batch in batches:
            figures, digests = np.zeros((6, len(batch)), np.int64), []
            for row, (a, b) in enumerate(zip(map(_ids, batch.column(1)), map(_ids, batch.column(2)))):
                if len(a):
                    ends = aligner.align(a, b)
                    best, docs = counts.value(aligner.pairs(a, b, *ends))
                    figures[:, row] = len(a), len(b), ends[1].sum(), len(best), best.sum(), docs.sum()
                digests.append(hashlib.sha256(aligner.groups(a, b, *ends)).hexdigest() if last and len(a) else "")
            figures[4] += batch.column(3).to_numpy()
            figures[5] += batch.column(4).to_numpy()
            if last:
                names = [column.split()[0] for column in REPORT.split(", ")]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, figures), pa.array(digests, pa.string())], names=names)
            else:
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, figures[4:])], names=batch.schema.names)

    return align
