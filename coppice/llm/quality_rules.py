"""Quality rules with adaptive thresholds per language and source, in pure Spark SQL.

Statistics are computed once per document. Each metric's distribution per language and source is
stored as counts in logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019). Sketches merge by
summing counts, so they are independent of partitioning, can be reused across crawls, and let a
small source fall back to the sketch of its language. A document fails a rule if it is an outlier
in its group. Unlike with a fixed percentile cutoff, a group without outliers keeps every document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ln,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from coppice.llm.runtime import NON_WHITESPACE_WORD_PATTERN, let, split_on_whitespace
from coppice.operators.bounded import broadcast_if_small
from coppice.session import checkpoint, apply_tuning_defaults

REPEAT_WINDOW = 8
_GROUP_COLUMNS = ["lang", "source"]
# With growth factor g, bucket i covers g**(i - 1) to g**i, so quantiles are accurate to 1%.
_BUCKET_GROWTH_FACTOR = 1.01 / 0.99
_MIN_BUCKET_VALUE = 1e-4


@dataclass(frozen=True)
class Rule:
    """A ratio of two statistics and its allowed deviation from the group median.

    Attributes:
        least_spread: Lower bound on the group's spread. Most documents have no symbols at all,
            and a single symbol should not make a document an outlier.
        two_sided: Whether low values also fail.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    Rule("symbols", "n_symbols", "word_chars", 0.004),
    Rule("capitals", "n_capitals", "word_chars", 0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1),
    Rule("repeated_windows", "n_repeat_words", "n_words", 0.06),
    Rule("stutter", "n_echo_words", "n_words", 0.025),
)


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and ``text`` statistics for each input row.

    Words are split on ASCII whitespace, and all counts are 0 for null text. ``word_chars`` counts
    code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_capitals`` uppercase
    letters, ``n_lines`` non-blank lines, ``n_dup_lines`` non-blank lines that duplicate an earlier
    one, ``n_repeat_words`` words covered by an 8-gram that occurs more than once, and
    ``n_echo_words`` words equal to the previous word.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_WORD_PATTERN)
    )

    def compute_stats(tokenized: Column) -> Column:
        words, lines = tokenized.words, tokenized.lines
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return array(
            struct(*(n.cast("long").alias(name) for name, n in counts.items()))
        )

    tokenized = struct(split_on_whitespace(text).alias("words"), lines.alias("lines"))
    return docs.select("doc_id", *_GROUP_COLUMNS, inline(let(tokenized, compute_stats)))


def _count_repeated_words(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        """Count the words covered by n-grams at these start positions, sorted ascending."""
        widths = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(widths, lit(0), lambda acc, width: acc + width)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        num_repeated = let(
            let(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return when(all_distinct, 0).otherwise(num_repeated)

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    return when(size(words) > REPEAT_WINDOW, let(ngrams, count_repeats)).otherwise(0)


def build_sketch(stats_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``(lang, source, rule, bucket, n)`` counts, skipping ratios with a zero denominator."""
    values = [
        struct(lit(rule.name).alias("rule"), rule.value.alias("value"))
        for rule in rules
    ]
    values_df = stats_df.select(*_GROUP_COLUMNS, inline(array(*values))).filter(
        "value IS NOT NULL"
    )
    bucket = ceil(
        ln(greatest("value", lit(_MIN_BUCKET_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return values_df.groupBy(*_GROUP_COLUMNS, "rule", bucket.alias("bucket")).agg(
        count("*").alias("n")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket counts."""
    combined_df = reduce(DataFrame.unionByName, sketches)
    return combined_df.groupBy(*_GROUP_COLUMNS, "rule", "bucket").agg(
        F.sum("n").alias("n")
    )


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    spreads: float = 5.0,
    min_group: int = 200,
) -> DataFrame:
    """Return ``low_<rule>`` and ``high_<rule>`` thresholds, one row per language and source.

    Thresholds are ``spreads`` times the group's spread away from its median. The spread is the
    distance between the 10th and 60th percentiles, which is robust to up to 40% high outliers.
    A group with fewer than ``min_group`` documents falls back to the sketch of its language, or to
    that of the whole corpus if that is also too small. Null is a valid language or source value.
    """
    scopes = [_group_key(*_GROUP_COLUMNS), _group_key("lang"), _group_key()]
    rollup_df = sketches.select(
        explode(array(*scopes)).alias("scope"), "rule", "bucket", "n"
    )
    rollup_df = rollup_df.groupBy("scope", "rule", "bucket").agg(F.sum("n").alias("n"))
    scope_window = Window.partitionBy("scope", "rule")
    cdf = F.sum("n").over(scope_window.orderBy("bucket")) / F.sum("n").over(
        scope_window
    )

    def quantile(q: float) -> Column:
        bucket = F.min(when(col("share") >= q, col("bucket")))
        return (
            2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), bucket) / (_BUCKET_GROWTH_FACTOR + 1)
        )

    summary = rollup_df.withColumn("share", cdf).groupBy("scope", "rule")
    summary = summary.agg(
        F.sum("n").alias("n"),
        quantile(0.5).alias("median"),
        (quantile(0.6) - quantile(0.1)).alias("spread"),
    )
    eligible_scopes = summary.filter(
        (col("n") >= min_group) | (col("scope") == _group_key())
    )
    groups = sketches.select(*_GROUP_COLUMNS).distinct()
    candidate_scopes = groups.select(
        "*", posexplode(array(*scopes)).alias("distance", "scope")
    )
    thresholds = []
    for rule in rules:
        fallback_level = when(col("rule") == rule.name, col("distance"))
        median, spread = (min_by(name, fallback_level) for name in ("median", "spread"))
        margin = spreads * greatest(spread, lit(rule.least_spread))
        low = median - margin if rule.two_sided else lit(None).cast("double")
        thresholds += [
            low.alias(f"low_{rule.name}"),
            (median + margin).alias(f"high_{rule.name}"),
        ]
    return (
        candidate_scopes.join(eligible_scopes, "scope")
        .groupBy(*_GROUP_COLUMNS)
        .agg(*thresholds)
    )


def _group_key(*columns: str) -> Column:
    """Build a null-safe grouping key from the given columns."""
    return to_json(struct(lit(len(columns)).alias("depth"), *columns))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    spreads: float = 5.0,
    min_group: int = 200,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`compute_text_stats` plus ``failed_rules`` (in ``rules`` order) and ``passed``.

    A text with no words fails the ``empty`` rule. Thresholds are inclusive. Duplicate rows and
    rows with a null id are processed and counted like any other. Extra columns are ignored, and
    empty input gives empty output. Each text is processed in full in the JVM, using about 20 times
    its size in memory.

    Args:
        history: :func:`build_sketch` output for earlier documents, to merge with that of ``docs``.
    """
    apply_tuning_defaults(docs.sparkSession)
    stats_df = checkpoint(compute_text_stats(docs))
    sketches = build_sketch(stats_df, rules)
    if history is not None:
        sketches = merge_sketches(sketches, history)
    thresholds = compute_thresholds(checkpoint(sketches), rules, spreads, min_group)
    thresholds = broadcast_if_small(
        thresholds.withColumn("scope", _group_key(*_GROUP_COLUMNS)).drop(
            *_GROUP_COLUMNS
        )
    )
    failures = [when(col("n_words") == 0, "empty")]
    for rule in rules:
        low = col(f"low_{rule.name}")
        high = col(f"high_{rule.name}")
        failures.append(when((rule.value < low) | (rule.value > high), rule.name))
    failed_rules = array_compact(array(*failures))
    return stats_df.join(
        thresholds, _group_key(*_GROUP_COLUMNS) == col("scope"), "left"
    ).select(
        *stats_df.columns,
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("passed"),
    )
