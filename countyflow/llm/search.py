"""Ranked search over whole texts: an inverted index in shards, searched with upper bounds.

A shard holds some documents and, for every term in them, a list of postings
in compressed blocks.  The index keeps the highest impact of each block.  A
search goes through the lists of an item from the highest bound down.  Once
the lists left over can't lift a document into the best ones by themselves,
they only correct documents found before, and a block is decompressed only if
its highest impact could still matter for one of these.  The best of all shards are
merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyflow.llm.texts import LOWER, SEGMENT, keyed_texts, row_groups
from countyflow.sinks import materialize

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK = 64
SHARD_BYTES = 1 << 24
ITEMS_TOGETHER = 256
INDEX = "shard long, term string, postings long, firsts binary, maxima binary, widths binary, docs binary, tfs binary"
_LOWER = np.frombuffer(LOWER, np.uint8)
_IN_TERM = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def _segments(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds of rows): some whole texts, or part of a long one that ends between terms."""
    row = 0
    for data, bounds in row_groups(column):
        at = 0
        while len(data) - at > SEGMENT:
            gaps = np.flatnonzero(~_IN_TERM[data[at : at + SEGMENT]])
            end = at + SEGMENT
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(data) and _IN_TERM[data[end]]:
                    end += 1
            yield row, data[at:end], np.array([0, end - at])
            at = end
        yield row, data[at:], bounds if at == 0 else np.array([0, len(data) - at])
        row += len(bounds) - 1


def _term_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = _IN_TERM[data]
    return inside, np.flatnonzero(inside[1:] != inside[:-1]) + 1


def count_terms(docs: DataFrame) -> tuple[int, int]:
    """How many documents have a term, and how many terms they have together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.zeros(len(batch), np.int64)
            for row, data, bounds in _segments(batch.column(0)):
                first = _IN_TERM[data]
                first[1:] &= ~_IN_TERM[data[:-1]]
                starts = bounds[:-1][np.diff(bounds) > 0]
                first[starts] = _IN_TERM[data[starts]]
                total = np.append(0, np.cumsum(first))
                lengths[row : row + len(bounds) - 1] += total[bounds[1:]] - total[bounds[:-1]]
            yield pa.RecordBatch.from_pydict({"docs": [int((lengths > 0).sum())], "terms": [int(lengths.sum())]})

    found = docs.select("text").mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


class _Shard:
    """Terms of some documents, gathered segment by segment."""

    def __init__(self):
        self.doc_ids: list[np.ndarray] = []
        self.codes, self.owners, self.dictionaries = [], [], []
        self.rows = self.bytes = self.known = 0

    def add(self, doc_ids: np.ndarray, texts: pa.Array) -> None:
        for row, data, bounds in _segments(texts):
            inside, changes = _term_places(data)
            edges = np.unique(np.concatenate([changes, bounds]))
            starts = edges[:-1]
            runs = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(_LOWER[data])])
            runs = runs.dictionary_encode()
            terms = inside[starts]
            self.codes.append(runs.indices.to_numpy()[terms].astype(np.int64) + self.known)
            self.owners.append(self.rows + row + np.searchsorted(bounds, starts[terms], "right") - 1)
            self.dictionaries.append(runs.dictionary)
            self.known += len(runs.dictionary)
            self.bytes += len(data)
        self.doc_ids.append(doc_ids)
        self.rows += len(doc_ids)

    def postings(self, shard: int, docs: int, terms: int) -> pa.RecordBatch:
        """One row for each term, and one without a term for the documents and their lengths."""
        names = pa.concat_arrays(self.dictionaries).dictionary_encode()
        code = names.indices.to_numpy().astype(np.int64)[np.concatenate(self.codes)]
        owner = np.concatenate(self.owners)
        length = np.bincount(owner, minlength=self.rows)
        norm = relative_length(length, docs, terms)
        key, tf = np.unique(code * self.rows + owner, return_counts=True)
        code, doc = np.divmod(key, self.rows)

        new = np.ones(len(code), bool)
        new[1:] = code[1:] != code[:-1]
        lists = np.flatnonzero(new)
        within = np.arange(len(code)) - np.repeat(lists, np.diff(np.append(lists, len(code))))
        blocks = np.flatnonzero(within % BLOCK == 0)
        sizes = np.diff(np.append(blocks, len(code)))
        cuts = np.append(np.searchsorted(blocks, lists), len(blocks))
        docs_width, docs_data, docs_cuts = _packed(doc - np.repeat(doc[blocks], sizes), blocks, sizes, cuts)
        tfs_width, tfs_data, tfs_cuts = _packed(tf, blocks, sizes, cuts)
        maxima = np.maximum.reduceat(impact(tf, norm[doc]), blocks) if len(blocks) else blocks
        columns = [
            pa.array(np.full(len(lists), shard)),
            names.dictionary.take(pa.array(code[lists])).cast(pa.string()),
            pa.array(np.diff(np.append(lists, len(code)))),
            _binary(doc[blocks].astype("<i4"), cuts),
            _binary(maxima.astype("<i4"), cuts),
            _binary(np.stack([docs_width, tfs_width], 1).astype(np.uint8), cuts),
            _binary(docs_data, docs_cuts),
            _binary(tfs_data, tfs_cuts),
        ]
        about = [shard, None, None, norm.astype("<i8").tobytes(), None, None, np.concatenate(self.doc_ids).astype("<i8").tobytes(), None]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays([c, pa.array([x], c.type)]) for c, x in zip(columns, about)],
            names=["shard", "term", "postings", "firsts", "maxima", "widths", "docs", "tfs"],
        )


def relative_length(length: np.ndarray, docs: int, terms: int) -> np.ndarray:
    """A document's length in hundredths of the average, half of it fixed."""
    return 50 + (50 * length * docs) // max(terms, 1)


def impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score, before its weight."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * norm)


def _packed(values: np.ndarray, blocks: np.ndarray, sizes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values in as many bytes each as their block needs: widths of blocks, all bytes, where lists begin and end."""
    if not len(blocks):
        return blocks, np.zeros(0, np.uint8), np.zeros(1, np.int64)
    most = np.maximum.reduceat(values, blocks)
    width = 1 + (most > 0xFF) + (most > 0xFFFF) + (most > 0xFFFFFF)
    every = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return width, every[np.arange(4) < np.repeat(width, sizes)[:, None]], np.append(0, np.cumsum(width * sizes))[cuts]


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in ``data``, cut at its rows."""
    step = data.itemsize * (data.shape[1] if data.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * step).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """The inverted index of all terms of ``docs``, stored, and the number of documents with a term.

    A shard is made of neighbouring texts of 16 megabytes, or of one longer
    text.  Rows without an identifier are left out.
    """
    docs = keyed_texts(docs, id_col, text_col)
    filled, terms = count_terms(docs)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, _Shard()
        for batch in batches:
            step = max(1, len(batch) * SHARD_BYTES // (2 * max(batch.nbytes, 1)))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                shard.add(part.column(0).to_numpy(), part.column(1))
                if shard.bytes >= SHARD_BYTES:
                    yield shard.postings(number, filled, terms)
                    number, shard = number + 1, _Shard()
        if shard.rows:
            yield shard.postings(number, filled, terms)

    return materialize(docs.mapInArrow(index, INDEX), "search-index"), filled


class _List:
    """The postings of one term in one shard."""

    def __init__(self, row: dict, norm: np.ndarray):
        self.weight, self.norm = row["weight"], norm
        self.firsts, self.maxima = np.frombuffer(row["firsts"], "<i4"), np.frombuffer(row["maxima"], "<i4").astype(np.int64)
        self.widths = np.frombuffer(row["widths"], np.uint8).reshape(-1, 2).astype(np.int64)
        self.sizes = np.full(len(self.firsts), BLOCK)
        self.sizes[-1] = row["postings"] - BLOCK * (len(self.firsts) - 1)
        self.data = [np.frombuffer(row[c], np.uint8) for c in ("docs", "tfs")]
        self.starts = np.cumsum(self.widths * self.sizes[:, None], axis=0) - self.widths * self.sizes[:, None]
        self.bound = self.weight * int(self.maxima.max())
        self.every: tuple[np.ndarray, np.ndarray] | None = None

    def _unpack(self, blocks: np.ndarray, part: int) -> np.ndarray:
        sizes = self.sizes[blocks]
        width = np.repeat(self.widths[blocks, part], sizes)
        within = np.arange(len(width)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place, data = np.repeat(self.starts[blocks, part], sizes) + within * width, self.data[part]
        values = data[place].astype(np.int64)
        for k in range(1, int(width.max())):
            wide = width > k
            values[wide] |= data[place[wide] + k].astype(np.int64) << (8 * k)
        return values

    def scores(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents in these blocks (or all) with what the term adds to each."""
        if self.every is None:
            which = np.arange(len(self.firsts)) if blocks is None else blocks
            docs = self._unpack(which, 0) + np.repeat(self.firsts[which], self.sizes[which])
            found = docs, self.weight * impact(self._unpack(which, 1), self.norm[docs])
            if blocks is None:
                self.every = found
            return found
        return self.every


def best_documents(lists: list[_List], doc_ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest-scoring documents of a shard and their scores; of equal scores the smaller doc_ids."""
    lists = sorted(lists, key=lambda x: -x.bound)
    left = np.append(np.cumsum([x.bound for x in lists][::-1])[::-1], 0)
    total = np.zeros(len(doc_ids), np.int64)
    enough = 1

    def threshold(scores: np.ndarray) -> int:
        return max(enough, int(np.partition(scores, -most)[-most])) if len(scores) >= most else enough

    for i, postings in enumerate(lists):
        if left[i] < enough:
            break
        docs, scores = postings.scores()
        total[docs] += scores
        enough = threshold(total)
    else:
        i = len(lists)
    found = np.flatnonzero(total)
    for j in range(i, len(lists)):
        postings = lists[j]
        found = found[total[found] + left[j] >= enough]
        block = np.searchsorted(postings.firsts, found, "right") - 1
        open_ = (block >= 0) & (total[found] + postings.weight * postings.maxima[block] + left[j + 1] >= enough)
        if open_.any():
            docs, scores = postings.scores(np.unique(block[open_]))
            here = np.isin(docs, found)
            total[docs[here]] += scores[here]
            enough = threshold(total[found])
    found = found[total[found] >= enough]
    found = found[np.lexsort((doc_ids[found], -total[found]))[:most]]
    return doc_ids[found], total[found]


def search(docs: DataFrame, items: DataFrame, most: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` highest-scoring documents for each of ``items`` (item_id, text).

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z are lower-cased.  A term counts by how rare it is
    (``floor(1000 * ln((2 N + 2) / (2 df + 1)))``) and how often it occurs for
    the document's length.  Documents that score 0 are left out, so an item
    without known terms has no rows.  Equal scores rank by doc_id.

    NULL and empty texts have no terms.  Rows without an identifier are left
    out.  Repeated documents are ranked one by one; items with one item_id
    are taken as one.
    """
    index, filled = build_index(docs, id_col, text_col)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(F.col("text").cast("string"), capitals, capitals.lower()), F.lit(TERM), F.lit(0))
    wanted = materialize(
        items.where("item_id IS NOT NULL").select("item_id", F.explode(words).alias("term")).distinct(), "item-terms"
    )
    parts = wanted.select("item_id").distinct().count() // ITEMS_TOGETHER + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int")
    lists = index.join(wanted.select("term").distinct(), "term")
    weights = lists.groupBy("term").agg(F.sum("postings").alias("df")).select(
        "term", F.floor(1000 * F.log((2 * F.lit(float(filled)) + 2) / (2 * F.col("df") + 1))).alias("weight")
    )
    wanted = wanted.groupBy("term", part.alias("part")).agg(F.collect_list("item_id").alias("items")).join(weights, "term")
    about = index.where("term IS NULL").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = index.join(wanted.where("weight > 0"), "term").unionByName(about, allowMissingColumns=True)
    item_type = items.schema["item_id"].dataType.simpleString()

    def best(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        about = next(row for row in rows if row["term"] is None)
        norm, doc_ids = np.frombuffer(about["firsts"], "<i8"), np.frombuffer(about["docs"], "<i8")
        of_item: dict = {}
        for row in rows:
            if row["term"] is not None:
                postings = _List(row, norm)
                for item in row["items"]:
                    of_item.setdefault(item, []).append(postings)
        results = [(item, *best_documents(lists, doc_ids, most)) for item, lists in of_item.items()]
        sizes = [len(docs) for _, docs, _ in results]
        item_ids = pa.array([item for item, _, _ in results], group.schema.field("items").type.value_type)
        none = [np.zeros(0, np.int64)]
        return pa.table(
            {
                "item_id": item_ids.take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                "doc_id": np.concatenate(none + [docs for _, docs, _ in results]),
                "score": np.concatenate(none + [scores for _, _, scores in results]),
            }
        )

    ranked = found.groupBy("shard", "part").applyInArrow(best, f"item_id {item_type}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
