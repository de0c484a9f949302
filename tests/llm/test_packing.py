from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from coppice.llm import pack_patterns, queries
from coppice.llm.pack_patterns import (
    best_fit_decreasing,
    enumerate_patterns,
    fit_repeats,
    plan_sequences,
)
from coppice.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_to_sequences,
)
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, make_df, generate_text
from tests.llm.test_tokens import WORD_LEVEL, load_cached_tokenizer, reference_encode

histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 30]), min_size=1, max_size=40
).map(lambda h: np.array([0, *h]))


def _count_sequences(plans) -> int:
    return sum(plan.repeats for plan in plans)


@settings(deadline=None)
@given(histograms, st.sampled_from([1, 10**9]))
def test_plan_packs_every_item_exactly_once_within_capacity(histogram, factor):
    packed_counts = Counter()
    for repeats, contents in plan_sequences(histogram * factor):
        assert repeats > 0 and 0 < sum(
            length * copies for length, copies in contents
        ) < len(histogram)
        packed_counts.update({length: repeats * copies for length, copies in contents})
    assert packed_counts == +Counter(dict(enumerate(histogram * factor)))


@settings(deadline=None)
@given(histograms)
def test_best_fit_decreasing_matches_item_by_item_reference(histogram):
    free_capacities = []
    for length in np.repeat(np.arange(len(histogram)), histogram)[::-1]:
        if (
            best_fit := min((c for c in free_capacities if c >= length), default=None)
        ) is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or len(histogram) - 1) - length)
    assert _count_sequences(best_fit_decreasing(histogram)) == len(free_capacities)


def test_fit_repeats_solves_non_negative_least_squares(monkeypatch):
    monkeypatch.setattr(pack_patterns, "_FITTING_STEPS", 5_000)
    rng = np.random.default_rng(0)
    histogram = np.append(0, rng.integers(0, 40, 24) + np.arange(24) * 3)
    patterns = enumerate_patterns(histogram, rng)
    repeats = fit_repeats(patterns, histogram)
    counts = (patterns[..., None] == np.arange(25)).sum(axis=1)
    gradient = counts @ (
        pack_patterns.error_weights(histogram) * (repeats @ counts - histogram)
    )
    assert (patterns.sum(axis=1) == 24).all() and repeats.min() >= 0
    assert gradient.min() > -1e-2 and np.abs(gradient[repeats > 0]).max() < 1e-2


def test_pattern_packing_finds_exact_fits_missed_by_best_fit():
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 600
    assert (
        _count_sequences(plan_sequences(histogram)),
        _count_sequences(best_fit_decreasing(histogram)),
    ) == (900, 1100)


def test_query_packs_reference_token_ids_without_gaps(spark, small_dir):
    expected = []
    for doc in queries.read(spark, small_dir, "documents").collect():
        ids = np.array([*reference_encode(WORD_LEVEL, doc.text or ""), 1], "<u4")
        for piece_index, piece_ids in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.append(
                (
                    doc.doc_id,
                    piece_index,
                    piece_index * 4096,
                    len(piece_ids),
                    zlib.crc32(piece_ids),
                )
            )
    rows = queries.packed_sequences(spark, small_dir).orderBy("offset").collect()
    sequence_lengths = Counter()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096 and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 4096) + 1


def test_edge_case_rows_round_trip_through_packed_sequences(spark, as_on_a_cluster):
    rng = random.Random(22)
    texts = [
        None,
        "",
        "a " * 15,
        "a " * 16,
        "<|endoftext|>",
        generate_text(rng, 5_000),
        *["the same"] * 100,
    ]
    texts += [generate_text(rng, rng.randint(1, 6)) for _ in range(100)]
    docs = make_df(
        spark, [*enumerate(texts), (2, texts[2]), (None, "no id")], DOCUMENTS_SCHEMA
    ).withColumn("length", lit(0))
    pieces_df = tokenize_and_split(
        docs, load_cached_tokenizer(WORD_LEVEL), 16, end_id=1
    )
    assigned_df = assign_to_sequences(
        pieces_df.withColumns(dict.fromkeys(["offset", "first", "row"], lit("own"))), 16
    )
    assert assigned_df.select("first", "row").distinct().collect() == [("own", "own")]

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(assigned_df).collect()
    }
    assert max(map(len, sequences.values())) == 16
    restored = [[] for _ in texts]
    for row in assigned_df.orderBy("piece").collect():
        assert row.start == len(restored[row.doc_id]) == 16 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert restored == [
        [*reference_encode(WORD_LEVEL, text or ""), 1] for text in texts
    ]


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        assign_to_sequences(
            tokenize_and_split(
                documents(spark, []), load_cached_tokenizer(WORD_LEVEL), 8, 1
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        assign_to_sequences(
            make_df(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )
