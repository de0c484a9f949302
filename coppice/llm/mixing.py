"""Mix data sources to target weights using hierarchical token budgets.

The budget is allocated top-down over a tree of domains, languages and sources. Each node splits its
budget among its children by weight. A child's shortfall is redistributed to its siblings, and moves
up a level only when they are all at capacity. Each source then fills its budget from a sequence of
epochs, each a seeded shuffle of its documents: full epochs first, then one partial epoch.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    least,
    length,
    lit,
    regexp_count,
    regexp_substr,
    when,
    xxhash64,
)

from coppice.llm.runtime import (
    NON_WHITESPACE_WORD_PATTERN,
    deduplicate_by_doc_id,
    unused_column_name,
)
from coppice.operators.bounded import collect_at_most, broadcast_if_small
from coppice.operators.ordered import with_preceding_aggregates
from coppice.session import checkpoint
from coppice.sources.frames import create_local_df

UNKNOWN = "unknown"
MAX_LEAVES = 100_000
_LEAF_COLUMNS = ["lang", "source"]
_FIRST_WORDS_PATTERN = rf"\A(?:[\x20\x09-\x0D]*+{NON_WHITESPACE_WORD_PATTERN}+){{%d}}+"
_PLAN_SCHEMA = "domain string, lang string, source string, available long, budget long"

Path = tuple[str, ...]


@dataclass(frozen=True)
class Mixture:
    """Target weights and token budget for a data mixture.

    Attributes:
        domains: Maps each source to its domain; unlisted sources default to ``unknown``.
        weights: A node's weight relative to its siblings, keyed by path: ``(domain,)``,
            ``(domain, lang)`` or ``(domain, lang, source)``. ``"*"`` is a wildcard for ancestors.
            Unlisted nodes default to 1, and a weight of 0 excludes the node.
        total_tokens: The total token budget, or None to use ``share`` of the corpus's tokens.
        max_epochs: The maximum number of passes over a source; may be fractional.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[Path, float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.share,
                self.max_epochs,
                self.total_tokens or 0,
                *self.weights.values(),
            )
            < 0
        ):
            raise ValueError("weights, budgets and epochs are not negative")

    def weight(self, path: Path) -> Fraction:
        wildcard_path = ("*",) * (len(path) - 1) + path[-1:]
        return Fraction(str(self.weights.get(path, self.weights.get(wildcard_path, 1))))


def allocate_budgets(
    available_tokens: Mapping[Path, int], mixture: Mixture
) -> dict[Path, int]:
    """Return each leaf's token budget. The budgets sum to the total if capacity allows."""
    children = defaultdict(set)
    capacity = defaultdict(int)
    for leaf, n_tokens in available_tokens.items():
        path_nodes = [leaf[:depth] for depth in range(len(leaf) + 1)]
        is_included = all(mixture.weight(node) for node in path_nodes[1:])
        for parent, node in zip(path_nodes, path_nodes[1:]):
            children[parent].add(node)
            capacity[node] += is_included * math.floor(
                n_tokens * Fraction(str(mixture.max_epochs))
            )
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = math.floor(
            sum(available_tokens.values()) * Fraction(str(mixture.share))
        )
    budgets = {(): total_budget}
    for parent in sorted(children, key=len):
        siblings = {
            node: (mixture.weight(node), capacity[node]) for node in children[parent]
        }
        budgets |= _split_budget(budgets[parent], siblings)
    return {leaf: budgets[leaf] for leaf in available_tokens}


def _split_budget(
    budget: int, siblings: Mapping[Path, tuple[Fraction, int]]
) -> dict[Path, int]:
    """Split a budget by weight, lowest capacity-to-weight first, redistributing any shortfall."""
    allocations = dict.fromkeys(siblings, 0)
    eligible = {
        node: weight_and_capacity
        for node, weight_and_capacity in siblings.items()
        if weight_and_capacity[1]
    }
    remaining_weight = sum(weight for weight, _ in eligible.values())
    for node in sorted(
        eligible, key=lambda node: (eligible[node][1] / eligible[node][0], node)
    ):
        weight, capacity = eligible[node]
        allocations[node] = min(capacity, math.ceil(budget * weight / remaining_weight))
        budget -= allocations[node]
        remaining_weight -= weight
    return allocations


def select_mixture(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Sample from ``docs(doc_id, text, lang, source)`` to fill each source's token budget.

    A null language or source becomes ``unknown``. Documents with no tokens or a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. One row per source and
    language is collected to the driver, and more than ``MAX_LEAVES`` rows is an error. Shuffle key
    ties are broken by the smaller id, and rounding remainders among equal siblings are assigned in
    name order. Long texts are only counted, and empty input returns no rows.

    Args:
        token_count: A document's size in tokens; defaults to its word count, split on ASCII
            whitespace.

    Returns:
        One row per selected document and epoch: ``doc_id``, ``epoch`` (zero-based), ``domain``,
        ``lang``, ``source``, ``n_tokens``, ``tokens_taken`` (less than ``n_tokens`` only for the
        document that exhausts its source's budget) and ``shuffle_key`` (the order within an epoch).
    """
    spark = docs.sparkSession
    if token_count is None:
        token_count = regexp_count("text", lit(NON_WHITESPACE_WORD_PATTERN))
    leaf_keys = [
        coalesce(col(name).cast("string"), lit(UNKNOWN)).alias(name)
        for name in _LEAF_COLUMNS
    ]
    doc_sizes = deduplicate_by_doc_id(docs, prefer=["text", *_LEAF_COLUMNS]).select(
        "doc_id", *leaf_keys, token_count.cast("long").alias("n_tokens")
    )
    doc_sizes = checkpoint(doc_sizes).filter("n_tokens > 0")
    totals = collect_at_most(
        doc_sizes.groupBy(*_LEAF_COLUMNS).sum("n_tokens"), MAX_LEAVES, "sources"
    )
    available_tokens = {
        (mixture.domains.get(source, UNKNOWN), lang, source): n
        for lang, source, n in totals
    }
    plan = [
        dict(
            zip(["domain", *_LEAF_COLUMNS], leaf),
            available=available_tokens[leaf],
            budget=budget,
        )
        for leaf, budget in allocate_budgets(available_tokens, mixture).items()
    ]
    with_budgets = doc_sizes.join(
        broadcast_if_small(create_local_df(spark, plan, _PLAN_SCHEMA)), _LEAF_COLUMNS
    ).withColumns(
        {"epoch": expr("int(budget div available)"), "rest": expr("budget % available")}
    )

    shuffle_key = xxhash64(lit(mixture.seed), "epoch", "doc_id")
    full_epoch_index = expr("explode(sequence(0, epoch - 1))")
    full_epochs = with_budgets.filter("epoch > 0").withColumn("epoch", full_epoch_index)
    full_epochs = full_epochs.withColumns(
        {"shuffle_key": shuffle_key, "tokens_taken": col("n_tokens")}
    )
    last_epoch = with_budgets.filter("rest > 0").withColumn("shuffle_key", shuffle_key)
    last_epoch = with_preceding_aggregates(
        last_epoch,
        _LEAF_COLUMNS,
        ["shuffle_key", "doc_id"],
        {"before": col("n_tokens")},
    )
    partial_epoch = last_epoch.filter("before < rest").withColumn(
        "tokens_taken", least("n_tokens", col("rest") - col("before"))
    )
    columns = [
        "doc_id",
        "epoch",
        "domain",
        *_LEAF_COLUMNS,
        "n_tokens",
        "tokens_taken",
        "shuffle_key",
    ]
    return full_epochs.select(*columns).union(partial_epoch.select(*columns))


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows selected by :func:`select_mixture`, once for each epoch they appear in.

    The text that exhausts a source's budget is truncated after the last word that fits, and
    ``n_chars``, if present, is updated to match. ``epoch``, ``mixture_domain``, ``tokens_taken``
    and ``shuffle_key`` are added, replacing any input columns with the same names.
    """
    added_columns = ["epoch", "mixture_domain", "tokens_taken", "shuffle_key"]
    truncated_flag = unused_column_name(docs)
    docs = deduplicate_by_doc_id(docs, prefer=["text", *_LEAF_COLUMNS]).drop(
        *added_columns
    )
    selected = select_mixture(docs, mixture).withColumnRenamed(
        "domain", "mixture_domain"
    )
    selected = selected.select(
        "doc_id", *added_columns, expr("tokens_taken < n_tokens").alias(truncated_flag)
    )
    truncated_text = regexp_substr(
        "text", format_string(_FIRST_WORDS_PATTERN, "tokens_taken")
    )
    updates = {"text": truncated_text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = length(truncated_text)
    updates = {
        name: when(col(truncated_flag), value).otherwise(col(name))
        for name, value in updates.items()
    }
    return docs.join(selected, "doc_id").withColumns(updates).drop(truncated_flag)
