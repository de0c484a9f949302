"""License scanning as an exact set-similarity join of templates and text blocks, in Spark SQL.

Tokens are word bigrams, or a unigram for a single-word template. A block *contains* a template if
the fraction of the template's distinct tokens found in the block meets the threshold. A template's
*stride* is its token count rounded up to a power of two, and its blocks are sliding windows of two
strides that advance by one stride. Every span of the template's length therefore fits in a single
block, and short notices and full license texts can be scanned together without affecting each
other's matches.

Tokens are sorted by ascending corpus frequency. Two sets with the required overlap must then share
a token in their prefixes, so only the prefixes are joined. The length and positional filters of
Xiao et al. ("Efficient Similarity Joins for Near Duplicate Detection", 2008) prune pairs that
cannot reach that overlap, and the remaining candidates are verified on their full token sets.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sort_array,
    struct,
    when,
    zip_with,
)

from coppice.llm.runtime import (
    deduplicate_by_doc_id,
    split_alphanumeric_words,
    workspace,
)
from coppice.operators.bounded import broadcast_if_small
from coppice.session import checkpoint
from coppice.sources.frames import create_local_df

# (label, standard notice text) pairs for common licenses.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("public-domain", "free and unencumbered software released into the public domain"),
    ("public-domain", "Unlicense"),
)


def create_templates(
    spark: SparkSession, notices: Iterable[tuple[str, str]] = NOTICES
) -> DataFrame:
    rows = ({"label": label, "text": text} for label, text in notices)
    return create_local_df(spark, rows, "label string, text string")


def read_templates(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of license texts as templates, labelled by file name without ``.txt``."""
    label = regexp_replace("_metadata.file_name", r"\.txt\z", "")
    return (
        spark.read.text(directory, wholetext=True)
        .select(label, "value")
        .toDF("label", "text")
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find every block of ``docs(doc_id, text)`` that contains one of ``templates(label, text)``.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased, indexed from
    0; a null text has no words. A template without words matches nothing. Rows with a null id are
    dropped, rows are deduplicated by id, other columns are ignored, and empty input returns no
    rows. Each text is tokenized in full in the JVM, using about ten times its size in memory.

    Returns:
        One row per document: ``doc_id``, ``n_words``, ``labels`` (distinct and sorted), ``score``
        (the highest containment, or 0 with no match) and ``matches``, a sorted array with one
        entry per block and template: ``block_start``, ``label``, ``template`` (its words),
        ``containment`` and ``places`` (start positions of exact matches in the block's first half).
    """
    if not 0 < threshold <= 1:
        raise ValueError("0 < threshold <= 1 must hold")
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    words = col("words")
    bigrams = array_compact(
        zip_with(words, F.slice(words, 2, F.size(words)), _bigram_token)
    )
    tokens = when(F.size(words) == 1, words).otherwise(bigrams)
    tokenized_templates = checkpoint(
        templates.select("label", split_alphanumeric_words(col("text")).alias("words"))
        .filter(F.size(words) > 0)
        .select(
            "label", array_join(words, " ").alias("template"), tokens.alias("sequence")
        )
        .withColumn(
            "stride", expr("shiftleft(1, length(bin(2 * size(sequence) - 1)) - 1)")
        )
        .withColumn("key", md5("template"))
        .distinct()
    )
    token_strides = tokenized_templates.select(
        explode("sequence").alias("token"), "stride"
    ).distinct()
    with workspace(docs.sparkSession, "licenses") as work:
        scanned = work.table(
            _find_template_tokens(
                docs, broadcast_if_small(token_strides.select("token").distinct())
            )
        )
        hits = scanned.select("doc_id", "position", explode("tokens").alias("token"))
        token_counts = hits.groupBy("token").agg(count("*").alias("frequency"))
        frequencies = broadcast_if_small(
            token_strides.join(token_counts, "token", "left").fillna(0)
        )
        blocks = work.table(_build_blocks(hits.join(frequencies, "token")))
        patterns = work.table(
            _build_patterns(tokenized_templates, frequencies, Fraction(str(threshold)))
        )
        matches = _verify_candidates(
            _find_candidates(blocks, patterns), blocks, patterns
        )
        sorted_matches = sort_array(collect_list("match"))
        matches_by_doc = matches.groupBy("doc_id").agg(sorted_matches.alias("matches"))
        word_counts = scanned.filter("position = 0").select("doc_id", "n_words")
        matches = coalesce("matches", array())
        return checkpoint(
            word_counts.join(matches_by_doc, "doc_id", "left").select(
                "doc_id",
                "n_words",
                sort_array(array_distinct(array_compact(matches["label"]))).alias(
                    "labels"
                ),
                coalesce(array_max(matches["containment"]), lit(0.0)).alias("score"),
                matches.alias("matches"),
            )
        )


def _bigram_token(word: Column, following: Column) -> Column:
    return concat(word, lit(" "), following)


def _token_sort_key() -> Column:
    """Return a sort key that orders tokens by ascending frequency."""
    return struct("frequency", "token")


def _find_template_tokens(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find template token positions in a single pass, keeping position 0 of every document."""
    tokenized = docs.select(
        "doc_id", split_alphanumeric_words(col("text")).alias("words")
    )
    exploded = tokenized.select(
        "*", posexplode_outer("words").alias("place", "word")
    ).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        coalesce("place", lit(0)).alias("position"),
        "word",
        _bigram_token(col("word"), get("words", col("place") + 1)).alias("pair"),
    )
    for kind in ("word", "pair"):
        lookup = vocabulary.toDF(f"known_{kind}")
        exploded = exploded.join(lookup, col(kind) == col(f"known_{kind}"), "left")
    filtered = exploded.filter(
        "coalesce(known_word, known_pair) IS NOT NULL OR position = 0"
    )
    tokens = array_compact(array("known_word", "known_pair"))
    return filtered.select("doc_id", "n_words", "position", tokens.alias("tokens"))


def _build_blocks(hits: DataFrame) -> DataFrame:
    """Group token hits into blocks per stride, each with a sorted token set and token positions."""
    stride = col("stride")
    stride_start = col("position") - col("position") % stride
    block_hits = hits.withColumn(
        "block_start", explode(array(stride_start - stride, stride_start))
    )
    return (
        block_hits.filter("block_start >= 0")
        .groupBy("doc_id", "stride", "block_start")
        .agg(
            sort_array(collect_set(_token_sort_key()))["token"].alias("block_set"),
            sort_array(collect_list(struct("position", "token"))).alias("placed"),
        )
    )


def _build_patterns(
    tokenized_templates: DataFrame, frequencies: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add each template's sorted token set and the minimum overlap required for a match."""
    tokens = tokenized_templates.select(
        "key", "stride", explode("sequence").alias("token")
    )
    tokens = tokens.join(frequencies, ["token", "stride"])
    token_sets = tokens.groupBy("key").agg(
        sort_array(collect_set(_token_sort_key()))["token"].alias("template_set")
    )
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = expr(
        f"(size(template_set) * {numerator}L + {denominator - 1}L) div {denominator}L"
    )
    return tokenized_templates.join(token_sets, "key").withColumn("needed", min_overlap)


def _find_candidates(blocks: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the block-template pairs that pass the prefix, length and positional filters."""

    def explode_tokens(df: DataFrame, side: str, *columns: str) -> DataFrame:
        """Return one row per token, with the number of tokens that follow it in its set."""
        exploded = df.select("*", posexplode(f"{side}_set").alias("rank", "token"))
        suffix_length = F.size(f"{side}_set") - col("rank") - 1
        return exploded.select(
            *columns, "token", "stride", suffix_length.alias(f"{side}_rest")
        )

    template_prefixes = explode_tokens(patterns, "template", "key", "needed").distinct()
    template_prefixes = broadcast_if_small(
        template_prefixes.filter("template_rest + 1 >= needed")
    )
    # Doubles as the length filter: a block smaller than the minimum overlap has an empty prefix.
    shared_tokens = explode_tokens(blocks, "block", "doc_id", "block_start").join(
        template_prefixes, ["token", "stride"]
    )
    shared_tokens = shared_tokens.filter("block_rest + 1 >= needed")
    max_overlap = count("*") + least(F.min("template_rest"), F.min("block_rest"))
    pair_keys = ["doc_id", "stride", "block_start", "key"]
    pairs = shared_tokens.groupBy(*pair_keys, "needed").agg(max_overlap.alias("best"))
    return pairs.filter("best >= needed").select(*pair_keys)


def _verify_candidates(
    candidates: DataFrame, blocks: DataFrame, patterns: DataFrame
) -> DataFrame:
    def is_exact_match_start(hit: Column, index: Column) -> Column:
        size = F.size("sequence")
        return (
            (hit.position < col("block_start") + col("stride"))
            & (hit.token == get("sequence", 0))
            & (get("placed", index + size - 1).position == hit.position + size - 1)
            & (F.slice("placed", index + 1, size)["token"] == col("sequence"))
        )

    pairs = candidates.join(blocks, ["doc_id", "stride", "block_start"])
    pairs = pairs.join(patterns, ["key", "stride"])
    overlap = F.size(array_intersect("template_set", "block_set"))
    match = struct(
        "block_start",
        "label",
        "template",
        (overlap / F.size("template_set")).alias("containment"),
        F.filter("placed", is_exact_match_start)["position"].alias("places"),
    )
    return pairs.filter(overlap >= col("needed")).select("doc_id", match.alias("match"))
