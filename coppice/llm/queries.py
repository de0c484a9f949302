"""Queries that run the operators on a directory of tables. Each takes ``(spark, sf_dir)``.

The directory contains ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id,
quality)``, ``benchmark(item_id, text)``, ``pages(page_id, url, html)`` and ``embeddings(vec_id,
embedding, label)`` as ``<name>.parquet``. Tokenizers are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from coppice.llm import urls
from coppice.llm.alignment import align_corpus
from coppice.llm.decontamination import find_contamination
from coppice.llm.hard_negatives import mine_hard_negatives
from coppice.llm.language import identify_language, train_language_model
from coppice.llm.licenses import NOTICES, scan_licenses, create_templates
from coppice.llm.minhash import MinHashConfig, cluster_near_duplicates
from coppice.llm.mixing import Mixture, select_mixture
from coppice.llm.ngram_model import train_and_score
from coppice.llm.packing import tokenize_and_split, assign_to_sequences
from coppice.llm.quality_classifier import score_quality, train_quality_model
from coppice.llm.quality_rules import apply_quality_rules
from coppice.llm.repeats import annotate_repeats
from coppice.llm.runtime import workspace
from coppice.llm.tokens import Tokenizer
from coppice.session import checkpoint, apply_tuning_defaults

# (label, phrase) pairs for which the position of every exact match is reported.
BASE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)
# Treat the first half of the sources as web text, and the rest as books and encyclopedias.
_DOMAIN_SOURCES = {
    "web": range(10),
    "books": range(10, 16),
    "encyclopedias": range(16, 20),
}
TRAINING_MIXTURE = Mixture(
    domains={
        f"src{n}": domain
        for domain, source_ids in _DOMAIN_SOURCES.items()
        for n in source_ids
    },
    weights={
        ("web",): 50,
        ("books",): 30,
        ("encyclopedias",): 20,
        ("*", "en"): 4,
        ("*", "de"): 2,
        ("*", "fr"): 2,
        ("*", "es"): 2,
    },
    share=0.8,
    max_epochs=2,
)
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    apply_tuning_defaults(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of two-word shingles."""
    return cluster_near_duplicates(
        read(spark, sf_dir, "documents"), MinHashConfig(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the rest."""
    annotated_df = annotate_repeats(
        read(spark, sf_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return annotated_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% of the labels."""
    docs = read(spark, sf_dir, "documents")
    held_out = in_fold(4, 2)
    model = train_quality_model(docs, read(spark, sf_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.7).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of exact base phrase matches."""
    templates = create_templates(spark, [*BASE_PHRASES, *NOTICES])
    scanned_df = scan_licenses(read(spark, sf_dir, "documents"), templates)
    phrases = [phrase for _, phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda m: m.template.isin(phrases) & (size(m.places) > 0)
    )
    positions = flatten(base_matches["places"])
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(positions).cast("long").alias("n_base"),
        array_min(positions).cast("long").alias("first_word"),
        array_max(positions).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram that also occurs in a benchmark item."""
    contamination_df = find_contamination(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each page against the host rules and a blocklist of unusable URLs from the crawl.

    A URL is blocklisted if any fetch of it was blank or contained "all rights reserved", which
    also blocks its other fetches and any equivalent URLs.
    """
    pages = read(spark, sf_dir, "pages")
    is_unusable = coalesce("html", lit("")).rlike(r"(?i)\A\s*\z|all rights reserved")
    entries = urls.build_rule_entries(spark, URL_RULES).union(
        urls.build_url_entries(pages.filter(is_unusable))
    )
    results_df = urls.filter_urls(pages.select("page_id", "url"), entries)
    return results_df.select("page_id", "host", "path", "rule", "verdict", "listed")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a weighted training mix at 80% of the corpus size, one row per document occurrence."""
    return select_mixture(read(spark, sf_dir, "documents"), TRAINING_MIXTURE)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the two fixed and adaptive rules."""
    results_df = apply_quality_rules(read(spark, sf_dir, "documents"))
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return results_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & col("passed")).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    held_out = in_fold(7, 2)
    with workspace(spark, "ngram-model") as scratch:
        model, scores = train_and_score(
            read(spark, sf_dir, "documents"), ~held_out, scratch.folder
        )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read(spark, sf_dir, "documents").withColumn("held_out", in_fold(5, 0))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def contrastive_triples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine the top five positives, each with ten hard negatives, for every hundredth embedding."""
    return mine_hard_negatives(
        read(spark, sf_dir, "embeddings"), col("vec_id") % 100 == 0
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the output of a byte-level and a SentencePiece tokenizer for each document."""
    docs = read(spark, sf_dir, "documents")
    filenames = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    tokenizer_a, tokenizer_b = (
        Tokenizer.load(name, specials_as_text=True) for name in filenames
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    token_counts = [
        size(f"{side}_ids").cast("long").alias(f"n_{side}") for side in "ab"
    ]
    summary_cols = [*token_counts, "n_groups", digest.alias("groups_sha256")]
    with workspace(spark, "alignment") as scratch:
        fields = ["a_ids", "b_ids", "n_groups", "groups"]
        aligned = align_corpus(
            docs, tokenizer_a, tokenizer_b, scratch.folder, fields, summary_cols
        )
        results_df = checkpoint(aligned.documents.join(aligned.agreement(), "doc_id"))
    return results_df.select(*results_df.drop("groups_sha256").columns, "groups_sha256")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    docs = read(spark, sf_dir, "documents")
    tokenizer = Tokenizer.load("word_bpe_49k.json")
    chunks = tokenize_and_split(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return assign_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
