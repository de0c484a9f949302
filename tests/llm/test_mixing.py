from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, xxhash64

from coppice.llm.mixing import Mixture, allocate_budgets, mix_documents, select_mixture
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, make_df, generate_text

A = ("web", "en", "a")
B = ("web", "en", "b")
C = ("web", "de", "c")
D = ("books", "en", "d")
WEIGHTS = {("web",): 3, ("*", "en"): 2}


def test_weights_multiply_across_tree_levels():
    budgets = allocate_budgets(
        dict.fromkeys([A, B, C, D], 999), Mixture(weights=WEIGHTS, total_tokens=120)
    )
    assert budgets == {A: 30, B: 30, C: 30, D: 30}


def test_shortfall_is_redistributed_to_siblings_before_ancestors():
    mixture = Mixture(weights=WEIGHTS, total_tokens=120)
    assert allocate_budgets({A: 10, B: 99, C: 99, D: 99}, mixture) == {
        A: 10,
        B: 50,
        C: 30,
        D: 30,
    }
    assert allocate_budgets({A: 10, B: 20, C: 99, D: 99}, mixture) == {
        A: 10,
        B: 20,
        C: 60,
        D: 30,
    }
    assert allocate_budgets({A: 10, B: 20, C: 25, D: 99}, mixture) == {
        A: 10,
        B: 20,
        C: 25,
        D: 65,
    }


def test_zero_weight_branch_gets_no_budget():
    mixture = Mixture(weights={("*", "de"): 0}, total_tokens=500, max_epochs=1.5)
    assert allocate_budgets({A: 10, C: 999}, mixture) == {A: 15, C: 0}


@given(
    st.dictionaries(st.tuples(*[st.sampled_from("xyz")] * 3), st.integers(0, 99)),
    st.integers(0, 2_000),
)
def test_budgets_sum_to_total_and_respect_source_capacity(available, total):
    mixture = Mixture(
        weights={("x",): 0.3, ("*", "y"): 5}, total_tokens=total, max_epochs=2
    )
    budgets = allocate_budgets(available, mixture)
    assert sum(budgets.values()) == min(total, 2 * sum(available.values()))
    assert all(0 <= budgets[leaf] <= 2 * tokens for leaf, tokens in available.items())


def brute_force_budgets(available: dict, mixture: Mixture) -> Counter:
    """Allocate one token at a time, at each level picking the child furthest below its weighted share."""
    allocated = Counter()
    for _ in range(mixture.total_tokens):
        eligible_leaves, node = [
            leaf
            for leaf, n in available.items()
            if allocated[leaf] + 1 <= n * mixture.max_epochs
        ], ()
        for depth in range(3 * bool(eligible_leaves)):
            children = {
                leaf[: depth + 1] for leaf in eligible_leaves if leaf[:depth] == node
            }
            weights = {
                child: mixture.weights.get(child, 1) for child in sorted(children)
            }
            node = min(
                weights, key=lambda child: (allocated[child] + 0.5) / weights[child]
            )
            allocated[node] += 1
    return allocated


@settings(deadline=None, max_examples=30)
@given(
    st.dictionaries(st.tuples(*[st.sampled_from("xyz")] * 3), st.integers(0, 200)),
    st.integers(0, 1_000),
)
def test_budgets_match_brute_force_within_rounding_error(available, total):
    mixture = Mixture(
        weights={("x",): 3, ("y", "z"): 0.5, ("x", "x", "y"): 2},
        total_tokens=total,
        max_epochs=1.5,
    )
    expected = brute_force_budgets(available, mixture)
    # Allow one token of rounding error for each of the three tree levels.
    assert all(
        abs(budget - expected[leaf]) <= 3
        for leaf, budget in allocate_budgets(available, mixture).items()
    )


def test_truncates_document_at_token_budget(spark):
    text = " é\n\tb  c " * 20_000
    docs_df = documents(spark, [text]).withColumn("domain", lit("a.org"))
    (row,) = mix_documents(docs_df, Mixture(total_tokens=30_002)).collect()
    assert text.startswith(row.text) and row.text.split() == text.split()[:30_002]
    assert (row.n_chars, row.domain, row.mixture_domain) == (
        len(row.text),
        "a.org",
        "unknown",
    )


def test_each_source_fills_budget_in_epoch_and_seeded_hash_order(
    spark, as_on_a_cluster
):
    rng = random.Random(14)
    leaves = [A] * 150 + [B] * 8 + [C] * 30 + [D] * 12
    rows = [
        (i, generate_text(rng, rng.randint(1, 20)), *leaf[1:])
        for i, leaf in enumerate(leaves)
    ]
    domain_by_source = {leaf[2]: leaf[0] for leaf in leaves}
    mixture = Mixture(
        domain_by_source, WEIGHTS, total_tokens=1_500, max_epochs=2.5, seed=7
    )
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    available = Counter()
    for leaf, row in zip(leaves, rows):
        available[leaf] += len(row[1].split())

    doc_epochs_df = docs_df.withColumn("epoch", explode(lit([0, 1, 2])))
    remaining = allocate_budgets(available, mixture)
    expected = set()
    for doc in doc_epochs_df.orderBy(
        "epoch", xxhash64(lit(7), "epoch", "doc_id")
    ).collect():
        if tokens_taken := min(remaining[leaves[doc.doc_id]], len(doc.text.split())):
            remaining[leaves[doc.doc_id]] -= tokens_taken
            expected.add((doc.doc_id, doc.epoch, tokens_taken))
    selected_df = select_mixture(docs_df.repartition(5), mixture).select(
        "doc_id", "epoch", "tokens_taken"
    )
    assert sorted(selected_df.collect()) == sorted(expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, None),
        (3, " "),
        (4, "w " * 300_000, "en", "s"),
    ]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"epoch": lit("x"), "budget": lit(5)}
    )
    mixed_df = mix_documents(docs_df, Mixture()).select(
        "doc_id", "epoch", "tokens_taken", "budget"
    )
    assert sorted(mixed_df.collect()) == [(1, 0, 2, 5), (4, 0, 300_000, 5)]


def test_empty_table_returns_empty_mixture(spark):
    assert mix_documents(documents(spark, []), Mixture()).collect() == []
