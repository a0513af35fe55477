"""One function per text operator, applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countyflow.llm import alignment, decontaminate, exact, factors, jaccard, language, lines, order, packing, personal, repeats, search, tokens
from countyflow.sinks import scratch_folder

SEQUENCE_TOKENS = 2048
ORDER_KEY = 20_240_229


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when lines of 40 characters or more that five documents share stay only in the last."""
    return lines.line_report(_documents(spark, folder), min_chars=40, min_docs=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and language mixture of each document; one fold in five is never learned from."""
    return language.language_report(_documents(spark, folder))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences, written to shards in a keyed pseudo-random order."""
    pieces = tokens.token_pieces(_documents(spark, folder), SEQUENCE_TOKENS)
    return order.write_in_order(pieces, scratch_folder(spark, "training-order"), tokens.piece_bytes(SEQUENCE_TOKENS), ORDER_KEY)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier document has too."""
    return repeats.repeats_report(_documents(spark, folder))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets overlap in at least 90 hundredths of their union."""
    return jaccard.similar_components(_documents(spark, folder), words=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark table, with the best window for each item."""
    return decontaminate.contaminated(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text that several hold, whatever the case of A-Z."""
    return exact.exact_duplicates(spark, f"{folder}/documents.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document go in sequences of 2,048."""
    return packing.placement(packing.pack_documents(_documents(spark, folder), SEQUENCE_TOKENS))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal.personal_data_report(_documents(spark, folder))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie on each document, with the pairs that overlap most often."""
    return alignment.align_tokens(_documents(spark, folder))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return factors.repeated_words_report(_documents(spark, folder))
