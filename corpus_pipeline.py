"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept.  Between stages the documents are
written as Parquet to shared storage, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyflow.llm import decontaminate, jaccard, language, packing
from countyflow.llm.lines import LineIndex
from countyflow.sinks import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that at least five documents share, except where they occur last."""
    cleaned = LineIndex.of(docs).clean(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 hundredths of its five-word shingles."""
    return jaccard.keep_one_of_each_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontaminate.keep_uncontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token of what is left in sequences of 2,048; the pieces carry their token ids."""
    return packing.pack_documents(docs, 2048, with_ids=True)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``; returns the packed pieces, which ``packing.assemble`` joins to sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
