from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from coppice.llm import queries
from coppice.llm.quality_rules import (
    RULES,
    Rule,
    apply_quality_rules,
    compute_text_stats,
    merge_sketches,
    build_sketch,
    compute_thresholds,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    make_df,
    generate_text,
    split_on_whitespace,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_brute_force(spark):
    rng = random.Random(15)
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        "😀 é\u00a0x <#>",
        "a\na\n\n\na \r\na\r\n",
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(30)]
    texts += [
        generate_text(rng, 60_000) + " one two three four five six seven eight" * 2
    ]
    actual = collect_by_id(
        compute_text_stats(documents(spark, texts)).select(
            "doc_id", *BASE_METRIC_COLUMNS
        )
    )
    assert [actual[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(brute_force, texts)
    )


def generate_text_with_symbols(rng: random.Random, symbol_rate: float) -> str:
    return " ".join(
        word + "#" * (rng.random() < symbol_rate)
        for word in generate_text(rng, 200).split()
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    rng = random.Random(16)
    rows = [(i, generate_text_with_symbols(rng, 0), "en", "prose") for i in range(60)]
    rows += [
        (100 + i, generate_text_with_symbols(rng, 0.6), "en", "code") for i in range(25)
    ]
    rows += [
        (200, generate_text_with_symbols(rng, 0.6), "en", "prose"),
        (201, generate_text_with_symbols(rng, 0.6), "en", "new"),
    ]
    rows += [
        (202, generate_text_with_symbols(rng, 0.6), None, None),
        (203, generate_text_with_symbols(rng, 0), None, None),
    ]
    results = collect_by_id(
        apply_quality_rules(make_df(spark, rows, DOCUMENTS_SCHEMA), min_group=20)
    )
    failed = {
        doc_id: row.failed_rules for doc_id, row in results.items() if not row.passed
    }
    assert failed == dict.fromkeys([200, 201, 202], ["symbols"])


def test_results_match_exact_quantiles_within_sketch_error(spark):
    rng = random.Random(25)
    rule = Rule("length", "word_chars", "n_words", 0.0, two_sided=True)
    lengths = {
        source: [round(rng.lognormvariate(mean, 0.6)) for _ in range(250)]
        for source, mean in [("a", 3), ("b", 5)]
    }
    rows = [
        (source, length)
        for source, source_lengths in lengths.items()
        for length in source_lengths
    ]
    docs = make_df(
        spark,
        [(i, "x" * length, "en", source) for i, (source, length) in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )
    results = collect_by_id(apply_quality_rules(docs, [rule], spreads=1))
    outcome_counts = Counter()
    for doc_id, (source, length) in enumerate(rows):
        low, median, high = np.quantile(
            lengths[source], [0.1, 0.5, 0.6], method="inverted_cdf"
        )
        if abs(excess := abs(length - median) - (high - low)) > 0.0101 * (
            low + median + high
        ):
            assert results[doc_id].passed == (excess < 0)
            outcome_counts[results[doc_id].passed] += 1
    assert (
        min(outcome_counts[True], outcome_counts[False]) > 50
        and outcome_counts.total() > 470
    )


def test_value_equal_to_threshold_passes(spark):
    docs = documents(spark, ["a b"] * 3)
    threshold = (
        compute_thresholds(build_sketch(compute_text_stats(docs)), RULES, spreads=0)
        .first()
        .high_word_length
    )
    boundary_rule, stricter_rule = (
        Rule("length", "word_chars", "n_words", (1 - threshold) * factor)
        for factor in (1, 0.999)
    )
    assert [
        apply_quality_rules(docs, [rule], spreads=1).first().passed
        for rule in (boundary_rule, stricter_rule)
    ] == [True, False]


def test_sketches_merge_exactly_and_estimate_median_within_one_percent(spark):
    rng = random.Random(17)
    texts = ["x" * rng.randint(1, 400) for _ in range(301)]
    stats_df = compute_text_stats(documents(spark, texts))
    partial_sketches = [
        build_sketch(stats_df.filter(col("doc_id") % 2 == parity)) for parity in (0, 1)
    ]
    assert sorted(merge_sketches(*partial_sketches).collect()) == sorted(
        build_sketch(stats_df).collect()
    )
    median = (
        compute_thresholds(build_sketch(stats_df), RULES, spreads=0)
        .first()
        .high_word_length
    )
    assert median == pytest.approx(np.median([len(text) for text in texts]), rel=0.0101)


def test_query_keeps_high_quality_and_drops_low_quality_documents(spark, medium_dir):
    actual = collect_by_id(queries.quality_verdicts(spark, medium_dir))
    for doc in queries.read(spark, medium_dir, "documents").collect():
        counts = brute_force(doc.text)
        row = actual[doc.doc_id]
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    kept_by_label = {0: [], 1: []}
    for label in queries.read(spark, medium_dir, "labels").collect():
        if not actual[label.doc_id].base_failed:
            kept_by_label[label.quality].append(actual[label.doc_id].kept)
    assert np.mean(kept_by_label[1]) > 0.95 and np.mean(kept_by_label[0]) < 0.2


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, "some words"), (1, "some words"), (1, "some words"), (2, None)]
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"n_words": lit("x"), "scope": lit(1)}
    )
    actual = apply_quality_rules(docs).select("n_words", "failed_rules").collect()
    assert sorted(actual) == [(0, ["empty"]), (2, []), (2, []), (2, [])]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
