from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from coppice.llm import arrays, quality_classifier, queries
from coppice.llm.network import fit_temperature, train_network
from coppice.llm.quality_classifier import (
    Lexicon,
    VectorSpace,
    WordVectors,
    learn_word_vectors,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    make_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
# Broadcast only a few vectors so that most words in a test exercise the join path.
SMALL_VECTOR_SPACE = VectorSpace(common_words=8, passes=2)


def keys_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    return SMALL_VECTOR_SPACE.keys_of(
        arrays.Words.of(pa.array([text]), arrays.NON_WHITESPACE_TABLE, lower=False)
    )


def build_full_lexicon(vectors: WordVectors) -> Lexicon:
    common = vectors.common.value
    entries = [
        key.tobytes() + vector.tobytes()
        for key, vector in zip(common.keys, common.vectors)
    ]
    if vectors.rare is not None:
        entries += [bytes(row.entry) for row in vectors.rare.collect()]
    return Lexicon.of(common.space, pa.array(entries, pa.binary()))


def test_similar_contexts_give_similar_vectors_regardless_of_partitioning(
    spark, monkeypatch
):
    # Random vectors overlap by chance, so repeat the sentences with 40 distinct vocabularies.
    sentences = ["the# cat# purrs#", "the# kitten# purrs#", "a# truck# rolls#"]
    texts = [
        sentence.replace("#", str(i)) for sentence in sentences for i in range(40)
    ] * 9
    lexicon = build_full_lexicon(learn_word_vectors(documents(spark, texts)))
    repartitioned_lexicon = build_full_lexicon(
        learn_word_vectors(documents(spark, texts).repartition(5), SMALL_VECTOR_SPACE)
    )
    np.testing.assert_array_equal(lexicon.keys, repartitioned_lexicon.keys)
    np.testing.assert_array_equal(lexicon.vectors, repartitioned_lexicon.vectors)
    triples = [
        lexicon.look_up(keys_of(f"cat{i} kitten{i} truck{i}")[0], lexicon)
        for i in range(40)
    ]
    assert np.mean([cat @ kitten - cat @ truck for cat, kitten, truck in triples]) > 0.4

    sample = pa.array(["the0 cat0 purrs0 a0 lot", None, "truck0", "a0 kitten0 rolls0"])
    null_entries = pa.nulls(len(sample), pa.list_(pa.binary()))
    expected = lexicon.pool(sample, null_entries)
    monkeypatch.setattr(quality_classifier, "_WORDS_AT_ONCE", 2)
    np.testing.assert_allclose(lexicon.pool(sample, null_entries), expected, atol=1e-6)
    np.testing.assert_allclose(
        lexicon.pool(sample[3:], null_entries[3:]), expected[3:], atol=1e-6
    )


def test_large_vocabulary_has_one_vector_per_word(spark):
    texts = [
        " ".join(f"the w{i}" for i in range(start, 60_000, 12)) for start in range(12)
    ] * 2
    docs = documents(spark, texts)
    vectors = learn_word_vectors(docs.repartition(5), SMALL_VECTOR_SPACE)
    assert len(vectors.common.value.keys) <= SMALL_VECTOR_SPACE.common_words
    lexicon = build_full_lexicon(vectors)
    np.testing.assert_array_equal(lexicon.keys, np.unique(keys_of(" ".join(texts))))
    assert len(lexicon.keys) > 60_000
    np.testing.assert_array_equal(
        lexicon.vectors, learn_word_vectors(docs).common.value.vectors
    )


@pytest.mark.parametrize(
    "space", [VectorSpace(), SMALL_VECTOR_SPACE], ids=["broadcast", "joined"]
)
def test_scores_match_word_by_word_reference(spark, space):
    rng = random.Random(26)
    texts = [
        (
            generate_text(rng, rng.randint(1, 25)).upper()
            if i % 3
            else generate_text(rng, 12) + "!"
        )
        for i in range(30)
    ]
    docs = documents(spark, texts)
    labels = make_df(spark, [(i, int(i % 3 == 0)) for i in range(20)], LABELS_SCHEMA)
    model = train_quality_model(docs, labels, space)
    assert (model.vectors.rare is not None) == (space is SMALL_VECTOR_SPACE)

    def normalize(vector: np.ndarray) -> np.ndarray:
        return vector / (np.linalg.norm(vector) or 1)

    def build_index_vector(key: int) -> np.ndarray:
        vector, (indices, signs) = np.zeros(space.dimensions), space.index_vectors(
            np.array([key])
        )
        vector[indices] = signs
        return vector

    context = defaultdict(lambda: np.zeros(space.dimensions))
    for left, right in (
        pair for text in texts for keys in keys_of(text) for pair in pairwise(keys)
    ):
        context[left] += np.roll(build_index_vector(right), 1)
        context[right] += np.roll(build_index_vector(left), -1)

    texts.append(texts[0] + " neverseen ALSONEW")
    actual = collect_by_id(score_quality(documents(spark, texts), model))
    network = model.network
    hidden_weights, hidden_bias, output_weights, (output_bias,) = network.weights
    for doc_id, text in enumerate(texts):
        features = []
        for word_keys in keys_of(text):
            vectors = [
                np.rint(
                    120
                    * normalize(
                        normalize(context[key]) + normalize(build_index_vector(key))
                    )
                )
                / 120
                for key in word_keys
            ]
            mean = np.mean(vectors, axis=0)
            features += [
                *mean,
                np.linalg.norm(mean),
                sum(a @ b for a, b in pairwise(vectors)) / len(word_keys),
            ]
        inputs = (
            np.array([*features, np.log1p(len(word_keys))]) - network.means
        ) / network.scales
        logit = (
            np.maximum(inputs @ hidden_weights + hidden_bias, 0) @ output_weights
            + output_bias
        )
        assert actual[doc_id].score == pytest.approx(
            1 / (1 + np.exp(-logit / network.temperature)), abs=1e-4
        )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3_000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = train_network(features[:2_000], labels[:2_000])
    assert (
        (network.probabilities(features[2_000:]) > 0.5) == labels[2_000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_query_predicts_held_out_labels(spark, medium_dir):
    predictions = collect_by_id(queries.quality_scores(spark, medium_dir))
    labels = queries.read(spark, medium_dir, "labels").collect()
    is_correct = [
        predictions[i].predicted == quality
        for i, quality, _ in labels
        if predictions[i].held_out
    ]
    assert len(predictions) == queries.read(spark, medium_dir, "documents").count()
    assert np.mean(is_correct) > 0.95


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(18)
    rows = [
        (i, generate_text(rng, 30).upper() if i % 2 else generate_text(rng, 30))
        for i in range(40)
    ]
    labels = [(i, 1 - i % 2) for i in range(40)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (77, 0),
        (2, 9),
    ]
    edge_case_rows = [
        (None, None),
        (50, ""),
        (51, generate_text(rng, 300_000)),
        (52, generate_text(rng, 30).upper()),
    ]
    docs = make_df(
        spark, [*rows, rows[0], *edge_case_rows], DOCUMENTS_SCHEMA
    ).withColumn("score", lit("x"))
    model = train_quality_model(
        docs, make_df(spark, labels, LABELS_SCHEMA), SMALL_VECTOR_SPACE
    )
    scored_df = score_quality(docs, model)
    assert scored_df.columns == docs.columns
    scores = [
        row.score
        for row in scored_df.select("doc_id", "score").orderBy("doc_id").collect()
    ]
    (
        null_id_score,
        first_score,
        duplicate_score,
        *_,
        empty_score,
        long_text_score,
        uppercase_score,
    ) = scores
    assert len(scores) == 45 and first_score == pytest.approx(duplicate_score)
    assert null_id_score == pytest.approx(empty_score) and 0 <= null_id_score <= 1
    assert uppercase_score < 0.5 < first_score and 0 <= long_text_score <= 1


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA), SMALL_VECTOR_SPACE
    )
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, ["text"]), model).first().score == 0.5
