from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from coppice.llm import language, queries
from coppice.llm.language import identify_language, train_language_model
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    documents,
    make_df,
    generate_text,
)

ORDER = 3


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rng = random.Random(7)
    rows = [
        (i, generate_text(rng, 60, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 8)
    ]
    return [*rows, rows[0], (90, None, "en"), (91, "", "xx"), (92, "unlabelled", None)]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(
        make_df(spark, training_rows, DOCUMENTS_SCHEMA), order=ORDER
    )


def iter_context_byte_pairs(text: str):
    data = b"\xff" * ORDER + text.encode()
    return ((data[i - ORDER : i], data[i]) for i in range(ORDER, len(data)))


def reference_ppm_bits(training_texts: list[str], text: str) -> float:
    """Return the code length in bits under PPM method C with exclusion, one byte and context at a time."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for example in training_texts for pair in iter_context_byte_pairs(example)
    ):
        for start in range(ORDER + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in iter_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(ORDER + 1))
        ):
            total_count = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total_count)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model, training_rows, monkeypatch):
    monkeypatch.setattr(language, "_SLICE_BYTES", 37)
    texts = [
        generate_text(random.Random(8), 40, "fr"),
        "",
        "t",
        "日本語 \0 QQ",
        "the sching",
    ]
    assert list(model.trees) == ["de", "en", "fr"]
    expected = [
        [
            reference_ppm_bits(
                [row[1] for row in training_rows if row[2] == lang and row[1]], text
            )
            for lang in model.trees
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b"the", b"\xff\xff\xff", b"zzz", b"zth"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.arange(256, dtype=np.uint64) + np.uint64(int.from_bytes(context) << 8)
    assert np.exp2(-model.trees["en"].bits(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rng = random.Random(9)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, generate_text(rng, 400_000, "de")),
        (None, "eau éç"),
    ]
    docs_df = make_df(spark, [*rows, rows[-1]], DOCUMENTS_SCHEMA).withColumn(
        "Score", lit("old")
    )
    predictions = identify_language(docs_df, model).drop("text").collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "fr",
        "fr",
    ]
    assert [row.score for row in predictions[:4]] == [0, 0, 0, 1]


def test_predicts_undetermined_without_training_data(spark):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert (
        identify_language(documents(spark, ["words"]), model).first().lang_pred == "und"
    )


def test_raises_when_model_exceeds_max_grams(spark, training_rows):
    with pytest.raises(ValueError, match="more than 10 grams"):
        train_language_model(
            make_df(spark, training_rows, DOCUMENTS_SCHEMA), max_grams=10
        )


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    labels = dict(
        queries.read(spark, medium_dir, "documents").select("doc_id", "lang").collect()
    )
    predictions = collect_by_id(queries.languages(spark, medium_dir))
    is_correct = [
        row.lang_pred == labels[doc_id]
        for doc_id, row in predictions.items()
        if row.held_out
    ]
    assert predictions.keys() == labels.keys()
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
