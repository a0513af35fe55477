"""The corpus pipeline end to end on the sample tables."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from countyflow.llm import packing, tokens


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sample), "stage")
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.8 * sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sample)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_odd_and_empty_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_packed_sequences_hold_the_tokens_of_every_document(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(40).cache()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny).cache()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u2").tolist() for r in packing.assemble(packed).collect()}
    found: dict[int, list[int]] = {}
    for r in packed.orderBy("doc_id", "start").collect():
        found.setdefault(r["doc_id"], []).extend(sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]])
    rows = docs.collect()
    encoded = tokens.PieceEncoder(tokens.tokenizer_path()).encode(r["text"] for r in rows)
    assert found == {r["doc_id"]: [*ids.tolist(), tokens.END_OF_TEXT] for r, ids in zip(rows, encoded)}
