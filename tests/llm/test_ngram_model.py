from __future__ import annotations

import math
import mmap
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from coppice.llm import queries
from coppice.llm.elias_fano import EliasFano, encode
from coppice.llm.ngram_model import NgramModel, train_and_score
from coppice.llm.ngram_routes import ShardRouter
from coppice.llm.ngram_trie import NGRAM_DTYPE, CommonPairs, Trie, Unigrams, build_trie
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    make_df,
    generate_text,
)

END_TOKEN = b""
# Quantisation tolerance: half a codebook step each for a probability and a back-off weight.
ERROR_PER_TOKEN = 0.04


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def extract_trigrams(text: str | None) -> list[tuple]:
    padded = [None, END_TOKEN, *tokens(text)]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceNgramModel:
    """Unquantised reference model computed from in-memory n-gram counts."""

    def __init__(self, training_texts: list[str | None], prior: float) -> None:
        trigrams = [
            trigram for text in training_texts for trigram in extract_trigrams(text)
        ]
        self.counts = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.mass = len(trigrams) + len({w for _, _, w in trigrams}) + 1
        self.prior = prior

    def scores(self, text: str | None) -> tuple:
        counts = self.counts
        prior = self.prior
        n_known = 0
        base_score = 0.0
        score = 0.0
        for v, u, w in extract_trigrams(text):
            p = (counts[w,] + 1) / self.mass
            n_known = n_known + (counts[w,] > 0)
            base_score = base_score + math.log10(p)
            p = (counts[u, w] + prior * p) / (counts[u,] + prior)
            if v is not None:
                p = (counts[v, u, w] + prior * p) / (counts[v, u] + prior)
            score += math.log10(p)
        n_tokens = len(tokens(text))
        return (
            n_tokens,
            n_known,
            pytest.approx(base_score),
            pytest.approx(score, abs=ERROR_PER_TOKEN * n_tokens),
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**50) | st.integers(0, 40)),
    st.lists(st.integers(0, 2**51)),
)
def test_elias_fano_round_trips_values_and_finds_successors(values, targets):
    values = np.array(sorted(values), np.int64)
    targets = np.concatenate([np.array(targets, np.int64), values, values + 1])
    encoded = EliasFano(np.frombuffer(encode(values), np.uint8))
    np.testing.assert_array_equal(encoded[np.arange(len(values))], values)
    np.testing.assert_array_equal(
        encoded.successor(targets), np.searchsorted(values, targets)
    )


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(2_000, size=10_000))
    assert len(encode(values)) * 8 / len(values) < math.log2(1_000) + 2.2


def test_trie_scores_ngrams_from_memory_mapped_file(tmp_path):
    unigrams = Unigrams(
        np.array([0, 2]), np.array([9, 0]), size=2, tokens=18, end_id=1, prior=1.0
    )
    ngram_counts = np.array([(0, 1, 2, 6), (0, 1, 2, 3)], NGRAM_DTYPE)
    (tmp_path / "shard").write_bytes(build_trie(ngram_counts, unigrams))
    with open(tmp_path / "shard", "rb") as file:
        trie = Trie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), unigrams)
    actual = trie.scores(np.array([(0, 1, 2, 0), (0, 0, 2, 0)], NGRAM_DTYPE))
    np.testing.assert_allclose(
        actual, np.log10([(9 + 10 / 21) / 10, 10 / 21 / 10]), atol=0.026
    )


def test_scores_match_reference_model_before_and_after_reload(spark, tmp_path):
    rng = random.Random(19)
    texts = [
        " ".join(rng.choices("a b c D é".split(), k=rng.randint(0, 30)))
        for _ in range(60)
    ]
    texts += [generate_text(rng, 50) for _ in range(20)] + [
        None,
        "",
        "A  a\ta\n",
        generate_text(rng, 50_000),
    ]
    is_train = col("doc_id") % 4 > 0
    _, scored_df = train_and_score(
        documents(spark, texts), is_train, str(tmp_path / "lm"), prior=3.0
    )
    reference = ReferenceNgramModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], 3.0
    )
    assert [row[1:] for _, row in sorted(collect_by_id(scored_df).items())] == [
        reference.scores(text) for text in texts
    ]

    eval_texts = [texts[1], "never seen", None, "a b unknown a b c"]
    reloaded_scores = collect_by_id(
        NgramModel.load(spark, str(tmp_path / "lm")).score(documents(spark, eval_texts))
    )
    assert [reloaded_scores[doc_id][1:] for doc_id in range(4)] == list(
        map(reference.scores, eval_texts)
    )


def test_splitting_frequent_bigrams_reduces_shard_skew_and_preserves_scores(
    spark, tmp_path
):
    rng = random.Random(23)
    texts = [
        " ".join(f"w{rng.randrange(9_000)} of the" for _ in range(99))
        for _ in range(80)
    ]
    docs = documents(spark, texts)
    is_train = col("doc_id") % 4 > 0
    max_shard_sizes, scores = [], []
    for skew_threshold in (10**9, 1_000, 1):
        model_dir = str(tmp_path / f"lm-{skew_threshold}")
        scores.append(
            collect_by_id(
                train_and_score(
                    docs, is_train, model_dir, prior=3.0, crowd=skew_threshold
                )[1]
            )
        )
        tries_df = spark.read.parquet(f"{model_dir}/shards/kind=tries")
        max_shard_sizes.append(tries_df.agg(F.max(length("payload"))).first()[0])
    assert scores[0] == scores[1] == scores[2]
    assert max_shard_sizes[1] < 0.8 * max_shard_sizes[0]

    reloaded = NgramModel.load(spark, str(tmp_path / "lm-1000"))
    # The two bigrams with an out-of-vocabulary word are frequent only outside the training set.
    assert sorted(reloaded.common.counts) == [0, 0, 60 * 99]
    assert collect_by_id(reloaded.score(docs)) == scores[0]


def test_multi_hop_routing_preserves_scores(spark, tmp_path):
    rng = random.Random(29)
    texts = [
        f"{generate_text(rng, rng.randint(0, 60))} end of the page" for _ in range(70)
    ] + [None, ""]
    docs = documents(spark, texts).repartition(5)
    is_train = col("doc_id") % 4 > 0
    direct_model, expected_df = train_and_score(
        docs, is_train, str(tmp_path / "direct"), prior=3.0
    )
    tokens_per_shard = math.ceil(sum(len(tokens(text)) for text in texts) / 7)
    multi_hop_model, actual_df = train_and_score(
        docs, is_train, str(tmp_path / "lm"), 3.0, 20, tokens_per_shard, 2
    )
    assert (direct_model.routes.spans, multi_hop_model.routes.spans) == ([1], [4, 2, 1])
    assert len(multi_hop_model.common.keys) and collect_by_id(
        actual_df
    ) == collect_by_id(expected_df)

    reloaded = NgramModel.load(spark, str(tmp_path / "lm"), fan_out=3)
    assert collect_by_id(reloaded.score(docs)) == collect_by_id(expected_df)
    assert reloaded.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shards, hops", [(8, 1), (50, 2), (64, 2), (512, 3)])
def test_fan_out_per_shard_is_bounded_at_every_hop(shards, hops):
    router = ShardRouter(shards, CommonPairs.of(), fan_out=8)
    ngrams = np.zeros(20 * shards, NGRAM_DTYPE)
    ngrams["u"] = np.arange(len(ngrams))
    rows_by_shard = dict.fromkeys(range(shards), np.arange(len(ngrams)))
    assert len(router.spans) == hops
    for hop in range(hops):
        inboxes = {}
        for sender, rows in rows_by_shard.items():
            messages = router.deal(ngrams[rows], sender, hop)
            assert len(messages) <= 8
            for receiver, indices in messages:
                inboxes.setdefault(receiver, []).append(rows[indices])
        assert len(inboxes) < 1.2 * shards
        rows_by_shard = {
            receiver: np.unique(np.concatenate(batches))
            for receiver, batches in inboxes.items()
        }
    assert max(map(len, inboxes.values())) <= 8
    direct_messages = ShardRouter(shards, CommonPairs.of(), fan_out=shards).deal(
        ngrams, 0
    )
    assert {shard: rows.tolist() for shard, rows in rows_by_shard.items()} == {
        shard: rows.tolist() for shard, rows in direct_messages
    }


def test_query_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    texts = dict(
        queries.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceNgramModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out], 2_000.0
    )
    actual = collect_by_id(queries.language_model_scores(spark, medium_dir))
    for doc_id, row in actual.items():
        assert row.held_out == (doc_id in held_out)
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
        ) == reference.scores(texts[doc_id])
    assert row.train_tokens == sum(
        row.n_tokens for row in actual.values() if not row.held_out
    )
    assert (
        sum(actual[doc_id].score - actual[doc_id].base_score for doc_id in held_out) > 0
    )


def test_handles_null_ids_duplicates_and_empty_training_set(spark, tmp_path):
    docs = make_df(
        spark, [(None, "a b"), (1, "a"), (1, "a")], DOCUMENTS_SCHEMA
    ).withColumn("learn", lit(1))
    _, scored_df = train_and_score(
        docs, lit(None).cast("boolean"), str(tmp_path / "lm")
    )
    assert sorted(row[1:] for row in scored_df.collect()) == [
        (2, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]


def test_empty_input_returns_no_scores(spark, tmp_path):
    assert (
        train_and_score(documents(spark, []), lit(True), str(tmp_path / "lm"))[
            1
        ].collect()
        == []
    )
