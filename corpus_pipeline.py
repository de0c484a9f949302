"""A five-stage pipeline that turns crawled documents into a training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. The second stage drops rows with a null ``doc_id``, and
from then on rows with the same ``doc_id`` count as one document.

Extra columns pass through every stage unchanged, regardless of name, except for the four that the
last stage adds. Empty input produces empty output. Long texts are processed without truncation;
each operator documents its memory requirements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from coppice.llm.decontamination import drop_contaminated
from coppice.llm.language import (
    LanguageModel,
    filter_known_languages,
    train_language_model,
)
from coppice.llm.minhash import drop_near_duplicates
from coppice.llm.mixing import mix_documents
from coppice.llm.queries import TRAINING_MIXTURE, read
from coppice.llm.repeats import strip_repeats
from coppice.llm.runtime import write_table
from coppice.session import new_scratch_path


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop texts that have no letters, are noise or are in an unknown language; fill null ``lang``.

    If ``model`` is not given, one is trained on the rows that have a language label. Raises an
    error if no row has one.
    """
    return filter_known_languages(docs, model or train_language_model(docs))


def keep_one_of_each_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest ID."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte span that occurred earlier, and drop documents left blank."""
    return strip_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the domain, language and source weights.

    The total word count matches the token budget. Adds ``epoch``, ``mixture_domain``,
    ``tokens_taken`` and ``shuffle_key``, replacing any existing columns with these names.
    """
    return mix_documents(docs, TRAINING_MIXTURE)


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the scratch directory."""
    docs = read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
