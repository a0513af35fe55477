"""Language mixtures: how much of a document is in which language.

A model holds, for each language, the log-probability of every hashed run of
three letters.  Each word of a document gets a likelihood under each language
and under a flat noise component that stands for codes, markup and unknown
languages.  Expectation-maximisation estimates the shares of the components;
languages are then dropped one by one as long as that raises the likelihood
after a penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyflow.llm.texts import LOWER, SEGMENT, pieces, row_groups

SLOTS = 1 << 16
MAX_LANGUAGES = 200
STEPS = 10
SMALLEST_SHARE = 0.02
SMOOTHING = 0.2
UNKNOWN = "und"
_SLICES = 16

_LETTERS = np.array([b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in LOWER], np.uint8)


def _runs(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of the letter run around each letter, where each word begins among these, and each word's first byte.

    Case is ignored for A-Z and accented Latin letters.
    """
    codes = np.full(len(data) + 2, 32, np.uint32)
    codes[1:-1] = _LETTERS[data]
    capital = np.flatnonzero((codes[1:-1] >= 0x80) & (codes[1:-1] <= 0x9E) & (codes[:-2] == 0xC3))
    codes[capital + 1] += 0x20
    letter = codes[1:-1] != 32
    first = letter & (codes[:-2] == 32)
    edges = cuts[(cuts > 0) & (cuts < len(data))]
    first[edges] = letter[edges]
    slots = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return slots[letter], np.cumsum(letter)[first] - 1, np.flatnonzero(first)


@dataclass(frozen=True)
class LanguageModel:
    """Language names and their log-probabilities by slot; the last row is the noise component."""

    names: list[str]
    table: np.ndarray


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn letter runs from all rows with text and a language.

    Counts are added up per language in the tasks; only one fixed-size table
    per language reaches the driver, for ``MAX_LANGUAGES`` languages at most
    (more are an error).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for name in set(names.tolist()):
                counts = total.setdefault(name, np.zeros(SLOTS, np.int64))
                for part, cuts in row_groups(batch.column(0).filter(pa.array(names == name))):
                    for piece in pieces(part) if len(part) > SEGMENT else [part]:
                        counts += np.bincount(_runs(piece, cuts if len(part) <= SEGMENT else cuts[:1])[0], minlength=SLOTS)
        for name, counts in total.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [name] * _SLICES, "slice": pa.array(range(_SLICES), pa.int32()), "counts": [c.tobytes() for c in counts.reshape(_SLICES, -1)]}
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = (row["lang"], row["slice"])
                total[key] = total.get(key, 0) + np.frombuffer(row["counts"], np.int64)
        for (name, part), counts in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "slice": pa.array([part], pa.int32()), "counts": [counts.tobytes()]})

    schema = "lang string, slice int, counts binary"
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    tables: dict[str, np.ndarray] = {}
    for row in labelled.mapInArrow(count, schema).repartition("lang", "slice").mapInArrow(add, schema).toLocalIterator():
        table = tables.setdefault(row["lang"], np.zeros((_SLICES, SLOTS // _SLICES), np.int64))
        table[row["slice"]] += np.frombuffer(row["counts"], np.int64)
        if len(tables) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
    names = sorted(tables)
    counts = np.array([tables[n].reshape(-1) for n in names], np.float64).reshape(len(names), SLOTS) + SMOOTHING
    flat = np.full((1, SLOTS), 1 / SLOTS)
    return LanguageModel(names, np.log(np.concatenate([counts / counts.sum(1, keepdims=True), flat])).astype(np.float32))


def _word_scores(table: np.ndarray, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each word under each component, and the first word of each row."""
    slots, words, at = _runs(data, cuts)
    scores = np.array([np.add.reduceat(row[slots], words) for row in table]).T if len(words) else np.zeros((0, len(table)), np.float32)
    return scores, np.searchsorted(at, cuts)


def _fit(likelihood: np.ndarray, top: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed components for each row of words, and the log-likelihood they reach."""
    sizes = np.diff(np.append(starts, len(likelihood)))
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(STEPS):
        part = likelihood * np.repeat(shares.astype(np.float32), sizes, 0)
        part /= part.sum(1, keepdims=True) + np.float32(1e-30)
        shares = np.add.reduceat(part, starts, 0, dtype=np.float64) / sizes[:, None]
    total = np.einsum("ij,ij->i", likelihood, np.repeat(shares.astype(np.float32), sizes, 0))
    return shares, np.add.reduceat(np.log(total + np.float32(1e-30)) + top, starts, dtype=np.float64)


def mixtures(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Shares of the components for rows of at least one word each, over the component set with the best penalised likelihood."""
    top = scores.max(1)
    likelihood = np.exp(scores - top[:, None])
    sizes = np.diff(np.append(starts, len(scores)))
    penalty = 0.5 * np.log(sizes + 1.0)
    shares, _ = _fit(likelihood, top, starts, np.ones((len(starts), scores.shape[1])))
    allowed = (shares >= SMALLEST_SHARE) | (shares == shares.max(1, keepdims=True))
    shares = np.where(allowed, shares, 0)
    shares /= shares.sum(1, keepdims=True)
    open_rows = np.flatnonzero(allowed.sum(1) > 1)
    best = None
    while len(open_rows):
        words = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[open_rows].tolist(), sizes[open_rows].tolist())])
        at = np.cumsum(sizes[open_rows]) - sizes[open_rows]
        part, part_top = likelihood[words], top[words]
        if best is None:
            full, reached = _fit(part, part_top, at, allowed[open_rows].astype(float))
            shares[open_rows] = full
            best = np.zeros(len(starts))
            best[open_rows] = reached - penalty[open_rows] * allowed[open_rows].sum(1)
        fewer = allowed[open_rows].copy()
        fewer[np.arange(len(open_rows)), np.where(fewer, shares[open_rows], 2).argmin(1)] = False
        fitted, reached = _fit(part, part_top, at, fewer.astype(float))
        value = reached - penalty[open_rows] * fewer.sum(1)
        better = value >= best[open_rows]
        rows = open_rows[better]
        shares[rows], allowed[rows], best[rows] = fitted[better], fewer[better], value[better]
        open_rows = rows[allowed[rows].sum(1) > 1]
    return shares


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, noise, mixture) from each row's whole text alone.

    ``mixture`` maps the languages found to their share of the words,
    ``lang_pred`` is the largest, ``score`` its share and ``noise`` the share
    that fits no language.  A text that is NULL or has no letter gets
    ``und``, score 0 and an empty mixture.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value.names, shared.value.table
        for batch in batches:
            texts, found, row = batch.column(1), [], 0
            for part, cuts in row_groups(texts):
                if len(part) > SEGMENT:
                    scores = np.concatenate([_word_scores(table, piece, cuts[:1])[0] for piece in pieces(part)])
                    bounds = np.array([0, len(scores)])
                else:
                    scores, bounds = _word_scores(table, part, cuts)
                filled = np.flatnonzero(np.diff(bounds))
                shares = np.zeros((len(cuts) - 1, len(table)))
                if len(filled) and names:
                    shares[filled] = mixtures(scores, bounds[:-1][filled])
                ascii_letter = np.append(0, np.cumsum((part | 32 >= 97) & (part | 32 <= 122)))[cuts]
                for k in np.flatnonzero(np.diff(ascii_letter) == 0).tolist():
                    if not any(map(str.isalpha, texts[row + k].as_py() or "")):
                        shares[k] = 0
                found.append(shares)
                row += len(cuts) - 1
            shares = np.concatenate(found) if found else np.zeros((0, len(table)))
            known = shares.any(1) & bool(names)
            languages = shares[:, :-1]
            best = languages.argmax(1) if names else np.zeros(len(shares), int)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "lang_pred": pa.array([names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())], pa.string()),
                    "score": np.where(known, languages.max(1, initial=0), 0.0).clip(0, 1),
                    "noise": shares[:, -1],
                    "mixture": pa.array(
                        [[(names[i], float(r[i])) for i in np.flatnonzero(r)] for r in languages], pa.map_(pa.string(), pa.float64())
                    ),
                }
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, noise double, mixture map<string,double>")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def language_report(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, noise, mixture) of every document, by a model of the other folds' labels."""
    model = train(docs.where(~held_out()))
    found = identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "noise", "mixture")


def keep_identified(docs: DataFrame, most_noise: float = 0.8) -> DataFrame:
    """``docs`` without those whose text has no language: no letters, or nearly all words fit no language learned from ``lang``."""
    known = identify(docs, train(docs)).where((F.col("lang_pred") == UNKNOWN) | (F.col("noise") > most_noise))
    gone = known.select(F.col("doc_id").alias("_dropped"))
    return docs.join(gone, docs["doc_id"] == gone["_dropped"], "left_anti")
