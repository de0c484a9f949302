"""URL filtering with a blocked Bloom filter and an exact join, in pure Spark SQL.

A filter list holds individual URLs and rules for whole hosts and directories. Each page is expanded
into the few lookup keys that could match an entry. A bounded-size Bloom filter, in which each key
sets its bits within one block (Putze, Sanders and Singler, 2007), discards most keys before any
shuffle. A hash join with the list then removes the false positives. The list can therefore be of
any size: beyond the filter's capacity more keys reach the join, but the verdicts stay exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from coppice.llm.runtime import ascii_lower, let
from coppice.operators.bounded import broadcast_if_small
from coppice.session import checkpoint
from coppice.sources.frames import create_local_df

ALLOW, BLOCK = "allow", "block"
_KEY_COLUMNS = ["entry", "is_rule"]
# A block is four 64-bit words, and a key sets 2 bits per word. The filter is capped at 16 MiB.
_WORDS, _BITS_PER_WORD = 4, 2
MAX_BLOCKS = 1 << 19
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|ref|fbclid|gclid|msclkid)(=|$)"
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if there is no ``://``."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Drops the scheme, user info, ``www.``, default port, fragment, tracking parameters, repeated and
    trailing slashes and ``index.html``, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443))?$", "")
    path = regexp_replace(
        regexp_replace(url_path(url), "/+", "/"), r"/(index\.html?)?$", ""
    )
    params = F.filter(
        split(_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = array_join(sort_array(params), "&")
    return when(host != "", concat(host, path, lit("?"), query))


def build_rule_entries(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build filter list entries from ``(verdict, host, path)`` rules.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. That
    path must be a directory, with a leading and a trailing slash.
    """
    rows = []
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not (
            path.startswith("/") and path.endswith("/")
        ):
            raise ValueError(f"not a rule: {verdict} {host}{path}")
        rows.append({"entry": host.lower() + path, "is_rule": True, "verdict": verdict})
    return create_local_df(spark, rows, "entry string, is_rule boolean, verdict string")


def build_url_entries(urls_df: DataFrame, verdict: str = BLOCK) -> DataFrame:
    """Build exact-match filter list entries from ``urls_df(url)``, skipping URLs without a host."""
    entries_df = urls_df.select(canonical_url(col("url")).alias("entry")).dropna()
    return entries_df.withColumns({"is_rule": lit(False), "verdict": lit(verdict)})


def filter_urls(
    pages_df: DataFrame,
    entries_df: DataFrame,
    default: str = ALLOW,
    bits_per_entry: float = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` columns based on ``url``.

    The verdict comes from the longest matching rule, then from an entry for the page's canonical
    URL (``listed`` indicates whether one exists), then from ``default``. If entries conflict, block
    takes precedence. A null URL or one without ``://`` gets an empty host and path and the default
    verdict. Duplicate rows are preserved, and input columns with these five names are replaced.
    URLs are never truncated, and empty input produces no rows.

    Args:
        entries_df: A union of :func:`build_rule_entries` and :func:`build_url_entries` results.
    """
    entries_df = checkpoint(
        entries_df.groupBy(*_KEY_COLUMNS).agg(F.max("verdict").alias("verdict"))
    )
    rule = when(col("is_rule"), col("entry"))
    n_entries, max_host_labels, max_path_depth = entries_df.agg(
        F.count("*"),
        F.max(size(split(substring_index(rule, "/", 1), r"\."))),
        F.max(size(split(rule, "/")) - 1),
    ).first()
    n_blocks = min(
        max(math.ceil(n_entries * bits_per_entry / (64 * _WORDS)), 1), MAX_BLOCKS
    )

    keys_df = _build_lookup_keys(
        pages_df.select("url"),
        max(max_host_labels or 0, 0),
        max(max_path_depth or 0, 0),
    )
    candidates_df = checkpoint(
        probe_bloom_filter(keys_df, build_bloom_filter(entries_df, n_blocks), n_blocks)
    )
    # A rule for a large host matches many pages, so deduplicate the keys before the exact join.
    distinct_keys_df = (
        candidates_df.select(*_KEY_COLUMNS).distinct().hint("shuffle_hash")
    )
    matches_df = candidates_df.join(
        broadcast_if_small(entries_df.join(distinct_keys_df, _KEY_COLUMNS)),
        _KEY_COLUMNS,
    )
    best_match = F.max(struct("is_rule", length("entry"), "verdict", "entry"))
    is_listed = bool_or(~col("is_rule"))
    verdicts_df = matches_df.groupBy("url").agg(
        best_match.alias("best"), is_listed.alias("listed")
    )
    verdicts_df = verdicts_df.select(
        "url",
        when(col("best.is_rule"), col("best.entry")).alias("rule"),
        "listed",
        col("best.verdict").alias("verdict"),
    )
    url = col("url")
    base_df = pages_df.drop("rule", "listed", "verdict")
    parsed_df = base_df.withColumns({"host": url_host(url), "path": url_path(url)})
    return parsed_df.join(verdicts_df, "url", "left").select(
        *(parsed_df[f"`{name.replace('`', '``')}`"] for name in parsed_df.columns),
        "rule",
        coalesce("listed", lit(False)).alias("listed"),
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def build_bloom_filter(entries_df: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter of ``entries_df(entry)``: one row per non-empty block of ``n_blocks``."""
    words = [
        bit_or(mask).alias(f"word_{i}") for i, mask in enumerate(_bloom_bit_masks())
    ]
    return entries_df.groupBy(_bloom_block_index(n_blocks).alias("block")).agg(*words)


def probe_bloom_filter(
    keys_df: DataFrame, bloom_df: DataFrame, n_blocks: int
) -> DataFrame:
    """Return the rows of ``keys_df(entry)`` whose bits are all set in their Bloom filter block."""
    probed_df = keys_df.join(
        broadcast(bloom_df), _bloom_block_index(n_blocks) == col("block")
    )
    for i, mask in enumerate(_bloom_bit_masks()):
        probed_df = probed_df.filter(col(f"word_{i}").bitwiseAND(mask) == mask)
    return probed_df.select(*keys_df.columns)


def _bloom_block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("entry"), lit(n_blocks))


def _bloom_bit_masks() -> list[Column]:
    def build_bit_sql(hash_index: int) -> str:
        return (
            f"shiftleft(1L, int(shiftright(xxhash64(entry, 1), {6 * hash_index}) & 63))"
        )

    indices_by_word = [
        range(word * _BITS_PER_WORD, (word + 1) * _BITS_PER_WORD)
        for word in range(_WORDS)
    ]
    return [
        expr(" | ".join(map(build_bit_sql, indices))) for indices in indices_by_word
    ]


def _build_lookup_keys(
    pages_df: DataFrame, max_host_labels: int, max_path_depth: int
) -> DataFrame:
    """Explode each page into its canonical URL and its host suffix and path prefix combinations.

    Suffixes and prefixes are only generated up to the maximum depth of any rule.
    """

    def build_rule_keys(parts: Column) -> Column:
        n_slashes = regexp_count(parts.path, lit("/"))
        depths = F.slice(
            lit(list(range(1, max_path_depth + 1))).cast("array<int>"), 1, n_slashes
        )
        path_prefixes = transform(
            depths, lambda n: call_function("substring_index", parts.path, lit("/"), n)
        )
        host_suffixes = [
            substring_index(parts.host, ".", -count)
            for count in range(1, max_host_labels + 1)
        ]
        keys = [
            transform(path_prefixes, lambda path: concat(host, path, lit("/")))
            for host in host_suffixes
        ]
        return array_distinct(concat(array().cast("array<string>"), *keys))

    url = col("url")
    rule_keys = let(
        struct(url_host(url).alias("host"), url_path(url).alias("path")),
        build_rule_keys,
    )
    keys_df = pages_df.select(
        "url", posexplode(concat(array(canonical_url(url)), rule_keys))
    )
    return keys_df.select(
        "url", col("col").alias("entry"), (col("pos") > 0).alias("is_rule")
    )
