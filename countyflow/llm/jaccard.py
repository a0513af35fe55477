"""Near-duplicate join on word shingles: count-vector trees bound the overlap, sets verify it.

A document is its set of word shingles.  Equal sets become one node.  Nodes
that can link must share one of their rarest shingles, so every node is sent
to the groups of its rarest shingles only.  Inside a group nodes are points:
their shingles are hashed into a fixed number of cells and counted.  The sum
of the smaller count of each cell bounds how many shingles two nodes can
share, and a packed tree of bounding boxes over the points skips whole
boxes by the same bound.  Pairs that survive it are compared by a short mark
for each shingle, and only pairs that connect two groups leave the search.
They are verified on their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyflow.llm.components import connected_components
from countyflow.llm.texts import keyed_texts, mix, shingles, word_hashes
from countyflow.sinks import materialize

CELLS = 256
LEAF = 32
FREQUENCY_SLOTS = 1 << 16
_SLICES = 64
BLOCK = 4096
# Sets up to this size are compared by marks of 16 bits, larger ones by 32.
SHORT_SET = 4096
PLACE = ["hub", "i", "j"]


def pack_counts(cells: np.ndarray) -> bytes:
    """Cell counts in the fewest bytes per cell that hold them all."""
    return cells.astype(np.min_scalar_type(int(cells.max()))).tobytes()


def unpack_counts(column: pa.Array) -> np.ndarray:
    """One row of cell counts per value of a column of packed counts."""
    widths = {CELLS: np.uint8, 2 * CELLS: np.uint16, 4 * CELLS: np.uint32}
    rows = [np.frombuffer(packed, widths[len(packed)]) for packed in column.to_pylist()]
    return np.array(rows, np.int32).reshape(-1, CELLS)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all documents fall into each of 65,536 hash slots.

    The table's size is fixed, so it can be sent to every task.  It only
    decides which shingles count as rare; any table gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            for hashes in word_hashes(batch.column(0)):
                np.add.at(total, shingles(hashes, words) >> np.uint64(48), 1)
        parts = total.reshape(_SLICES, -1)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(_SLICES), pa.int32()), "counts": [p.tobytes() for p in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total[row["slice"]] = total.get(row["slice"], 0) + np.frombuffer(row["counts"], np.int64)
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(list(total), pa.int32()), "counts": pa.array([v.tobytes() for v in total.values()], pa.binary())}
        )

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    table = np.zeros((_SLICES, FREQUENCY_SLOTS // _SLICES), np.int64)
    for row in rows:
        table[row["slice"]] += np.frombuffer(row["counts"], np.int64)
    return table.reshape(-1)


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, node (hash of the set), cell counts, a mark for each shingle, and its rarest shingles."""
    slots = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, words))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = slots.value
        for batch in batches:
            sizes, nodes, points, marks, rare, lengths = [], [], [], [], [], [0]
            for hashes in word_hashes(batch.column(1)):
                found = np.unique(shingles(hashes, words))
                size = len(found)
                keep = size - (size * percent + 99) // 100 + 1 if size else 0
                order = np.argsort(frequency[found >> np.uint64(48)], kind="stable")[:keep]
                sizes.append(size)
                nodes.append(mix(mix(found).sum(dtype=np.uint64, keepdims=True) + np.uint64(size))[0])
                points.append(pack_counts(np.bincount(found.astype(np.uint32) % CELLS, minlength=CELLS)))
                marks.append(found.astype(np.uint16 if size <= SHORT_SET else np.uint32).tobytes())
                rare.append(found[order])
                lengths.append(lengths[-1] + keep)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "node": pa.array(_signed(np.array(nodes, np.uint64)), pa.int64()),
                    "point": pa.array(points, pa.binary()),
                    "marks": pa.array(marks, pa.binary()),
                    "rare": pa.ListArray.from_arrays(
                        pa.array(lengths, pa.int32()), pa.array(_signed(np.concatenate([np.zeros(0, np.uint64), *rare])), pa.int64())
                    ),
                }
            )

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, node long, point binary, marks binary, rare array<long>")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle: those of shingles that several nodes hold, each beside the first node of its run."""
    last = None
    for batch in batches:
        shingle, node = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(shingle):
            continue
        new = np.ones(len(shingle), bool)
        new[1:] = shingle[1:] != shingle[:-1]
        hub = node[np.flatnonzero(new)][np.cumsum(new) - 1]
        if last is not None and last[0] == shingle[0]:
            hub[: int(np.argmin(shingle == shingle[0])) or len(shingle)] = last[1]
        last = (shingle[-1], hub[-1])
        other = node != hub
        yield pa.RecordBatch.from_pydict({"shingle": shingle[other], "node": node[other], "hub": hub[other]})


def _possible(size_a, size_b, overlap, percent: int):
    """Whether ``overlap`` shared shingles reach the wanted share of the union."""
    return 100 * overlap >= percent * (size_a + size_b - overlap)


def _bounded(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = unpack_counts(batch.column(2)), unpack_counts(batch.column(3))
            near = _possible(a.sum(1), b.sum(1), np.minimum(a, b).sum(1), percent)
            yield batch.select([0, 1]).filter(pa.array(near))

    return keep


class MarkedSets:
    """Upper bounds of how many shingles one set shares with others, from a mark of 16 or 32 bits for each."""

    def __init__(self, packed: list[bytes], sizes: np.ndarray):
        wide = sizes > SHORT_SET
        self.long = [np.frombuffer(p, np.uint32) if w else None for p, w in zip(packed, wide)]
        self.short = [w.astype(np.uint16) if w is not None else np.frombuffer(p, np.uint16) for p, w in zip(packed, self.long)]
        self.held = np.zeros(1 << 16, bool)

    def cells(self) -> np.ndarray:
        return np.array([np.bincount(marks % CELLS, minlength=CELLS) for marks in self.short], np.int32).reshape(-1, CELLS)

    def shared(self, i: int, others: np.ndarray) -> np.ndarray:
        self.held[self.short[i]] = True
        marks = [self.short[j] for j in others.tolist()]
        starts = np.cumsum([0, *map(len, marks)])[:-1]
        found = np.add.reduceat(self.held[np.concatenate(marks)], starts, dtype=np.int64)
        self.held[self.short[i]] = False
        if self.long[i] is not None:
            for k, j in enumerate(others.tolist()):
                if self.long[j] is not None:
                    found[k] = np.isin(self.long[j], self.long[i]).sum()
        return found


def near_points(points: np.ndarray, labels: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """(point, later points) with different labels whose summed cell minima allow a link.

    Points are packed into leaves in order of size and cell counts; a leaf is
    skipped when even its largest counts can't reach the wanted overlap.
    ``labels`` may change between steps.
    """
    sizes = points.sum(1)
    order = np.lexsort([*points.T[:4], sizes])
    points, sizes = points[order], sizes[order]
    cuts = range(0, len(order), LEAF)
    tops = np.array([points[c : c + LEAF].max(0) for c in cuts])
    smallest = np.array([sizes[c] for c in cuts])
    for i in range(len(order)):
        reach = np.minimum(tops, points[i]).sum(1)
        leaves = np.flatnonzero(_possible(sizes[i], smallest, np.minimum(reach, sizes[i]), percent))
        near = (leaves[:, None] * LEAF + np.arange(LEAF)).reshape(-1)
        near = near[(near > i) & (near < len(order))]
        near = near[labels[order[near]] != labels[order[i]]]
        near = near[_possible(sizes[i], sizes[near], np.minimum(points[near], points[i]).sum(1), percent)]
        if len(near):
            yield int(order[i]), order[near]


def tree_pairs(sets: MarkedSets, labels: np.ndarray, percent: int, every: bool = False) -> Iterator[tuple[int, int]]:
    """Pairs of sets with different labels that can overlap enough; unless ``every`` is wanted, only those that connect labels.

    Once a pair is found its labels count as one, so there are fewer pairs
    than sets.
    """
    points = sets.cells()
    sizes, labels = points.sum(1), labels.copy()
    for i, near in near_points(points, labels, percent):
        for j in near[_possible(sizes[i], sizes[near], sets.shared(i, near), percent)].tolist():
            if every or labels[j] != labels[i]:
                yield i, j
            if not every:
                labels[labels == labels[j]] = labels[i]


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of nodes whose shingle sets overlap enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(shingles(h, words)).tobytes() for h in word_hashes(batch.column(1))]
            yield pa.RecordBatch.from_pydict({"node": batch.column(0), "found": pa.array(found, pa.binary())})

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                keep.append(bool(_possible(len(x), len(y), int((both[1:] == both[:-1]).sum()), percent)))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = docs.join(nodes.join(used, "node").select("doc_id", "node"), "doc_id").select("node", "text")
    found = materialize(texts.mapInArrow(sets, "node long, found binary"), "sets")
    return (
        pairs.join(found.select(F.col("node").alias("a"), F.col("found").alias("x")), "a")
        .join(found.select(F.col("node").alias("b"), F.col("found").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(overlap, "a long, b long")
    )


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked by overlapping shingle sets.

    Two documents link when their distinct ``words``-word shingles overlap in
    at least ``percent`` hundredths of the union; ``component_id`` is the
    smallest doc_id reachable by links.  A text with fewer words is one
    shingle; a text without words (or NULL) has none and links with nothing.
    Rows without an identifier are left out, repeated rows count once each,
    and an empty table gives an empty result.

    Exactness: a linked pair always shares one of the rarest
    ``size - ceil(size * percent / 100) + 1`` shingles of either side.  Of the
    nodes sharing a shingle, each is first compared with one of them; then
    trees search what is left for pairs that connect groups.
    """
    docs = keyed_texts(docs, id_col, text_col)
    profiles = materialize(_profiles(docs, words, percent), "profiles")
    filled = profiles.where("n_shingles > 0")
    nodes = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    points = filled.groupBy("node").agg(F.first("point").alias("point"))

    rare = filled.select(F.explode("rare").alias("shingle"), "node")
    shared = materialize(
        rare.repartition("shingle").sortWithinPartitions("shingle", "node").mapInArrow(_shared, "shingle long, node long, hub long"), "shared"
    )

    def bounded(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(points.select(F.col("node").alias("a"), F.col("point").alias("x")), "a")
            .join(points.select(F.col("node").alias("b"), F.col("point").alias("y")), "b")
            .select("a", "b", "x", "y")
            .mapInArrow(_bounded(percent), "a long, b long")
        )

    hubs = materialize(shared.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), "hubs")
    first = materialize(bounded(hubs), "pairs")
    links = materialize(_verified(first, nodes, docs, words, percent), "verified")
    labels = connected_components(links)

    marks = filled.groupBy("node").agg(F.first("marks").alias("marks"), F.first("n_shingles").alias("n_shingles"))
    places = materialize(_promising(_search_places(hubs, labels), labels, points, percent), "search-places")
    if not places.isEmpty():
        found = materialize(_search(places, labels, marks, percent), "pairs")
        more = materialize(_verified(found.select("a", "b").distinct(), nodes, docs, words, percent), "verified")
        links = links.unionByName(more)
        labels = connected_components(links)
        # Where marks promised a link that isn't one, it may have hidden others: these places are searched for every pair.
        again = found.join(more, ["a", "b"], "left_anti").select(*PLACE).distinct()
        if not again.isEmpty():
            every = materialize(_search(places.join(again, PLACE), labels, marks, percent, every=True), "pairs")
            links = links.unionByName(materialize(_verified(every.select("a", "b").distinct(), nodes, docs, words, percent), "verified"))
            labels = connected_components(links)

    named = profiles.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
    named = named.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    smallest = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _search_places(hubs: DataFrame, labels: DataFrame) -> DataFrame:
    """(hub, i, j, node): the nodes to search together for links between groups.

    Nodes that share a rare shingle have the same first node, their hub, for
    it.  So the nodes of a hub are searched together, once for all shingles,
    if they have several labels.  A hub of more than ``BLOCK`` nodes is
    searched in pairs of blocks, so no task holds more than two blocks of it.
    """
    members = hubs.select(F.col("a").alias("hub"), F.col("b").alias("node")).unionByName(hubs.select(F.col("a").alias("hub"), F.col("a").alias("node")).distinct())
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node"))
    sizes = (
        labelled.groupBy("hub")
        .agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("size > 2 AND low < high")
        .select("hub", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    placed = members.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select("hub", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node")


def _promising(places: DataFrame, labels: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The rows of ``places`` whose node has a partner with another label there, as far as their points tell."""
    placed = places.join(points, "node").join(labels, "node", "left").select(*PLACE, "node", F.coalesce("component", "node").alias("label"), "point")

    def choose(group: pa.Table) -> pa.Table:
        chosen = np.zeros(len(group), bool)
        for i, near in near_points(unpack_counts(group["point"]), group["label"].to_numpy(), percent):
            chosen[i] = True
            chosen[near] = True
        return group.select([*PLACE, "node"]).filter(pa.array(chosen))

    return placed.groupBy(*PLACE).applyInArrow(choose, "hub long, i int, j int, node long")


def _search(places: DataFrame, labels: DataFrame, marks: DataFrame, percent: int, every: bool = False) -> DataFrame:
    """(hub, i, j, a, b): pairs of nodes that can link and connect two labels, or every such pair."""
    placed = places.join(marks, "node").join(labels, "node", "left").select(*PLACE, "node", F.coalesce("component", "node").alias("label"), "n_shingles", "marks")

    def search(group: pa.Table) -> pa.Table:
        node, label, sizes = (group[c].to_numpy() for c in ("node", "label", "n_shingles"))
        sets = MarkedSets(group["marks"].to_pylist(), sizes)
        found = np.array(list(tree_pairs(sets, label, percent, every)), np.int64).reshape(-1, 2)
        a, b = node[found[:, 0]], node[found[:, 1]]
        where = {c: pa.array(np.full(len(a), group[c][0].as_py()), group.schema.field(c).type) for c in PLACE}
        return pa.table({**where, "a": np.minimum(a, b), "b": np.maximum(a, b)})

    return placed.groupBy(*PLACE).applyInArrow(search, "hub long, i int, j int, a long, b long")


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-duplicates: of each group of linked documents the smallest doc_id stays."""
    dropped = similar_components(docs, words, percent).where("component_id <> doc_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
