from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from coppice.llm import minhash, queries
from coppice.llm.components import connected_components
from coppice.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    filter_candidate_pairs,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    perturb_text,
    make_df,
    generate_text,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_components(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def collect_components(df) -> dict[int, tuple[int, int]]:
    rows = collect_by_id(df)
    assert all(row.kept == (row.component_id == doc_id) for doc_id, row in rows.items())
    return {doc_id: (row.n_shingles, row.component_id) for doc_id, row in rows.items()}


def make_mixed_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    base_text = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [perturb_text(rng, base_text, rng.randint(0, 7)) for _ in range(70)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(4, 30))}" for _ in range(50)
    ]
    edit_chain = [generate_text(rng, 100)]
    for _ in range(15):
        edit_chain.append(perturb_text(rng, edit_chain[-1], 2))
    texts += [
        *edit_chain,
        long_text,
        perturb_text(rng, long_text, 40),
        base_text.upper(),
        base_text.replace(" ", "\t\n"),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "one two",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    texts += ["a b c d e f", "a b c d e", "x" * 500, "x" * 500 + " ", "x" * 499 + "y"]
    ids = rng.sample(range(-500, 500), len(texts))
    return dict(zip(ids, texts))


@pytest.mark.parametrize("size, tile", [(2, 128), (2, 6), (5, 6)])
def test_clusters_match_brute_force_across_tile_sizes(spark, size, tile):
    texts = make_mixed_corpus()
    config = MinHashConfig(shingle_words=size, tile_documents=tile)
    actual = collect_components(
        cluster_near_duplicates(documents(spark, texts), config)
    )
    assert actual == brute_force_components(texts, size)


def test_templated_pages_produce_few_tile_rows_without_missing_duplicates(
    spark, monkeypatch
):
    rng = random.Random(27)
    tile_row_counts = []
    original_stray_tiles = minhash._stray_tiles
    template = generate_text(rng, 150)
    # Pages that add 50 words to the template match nothing; those that add 25 match only near-empty pages.
    texts = [
        f"{template} {generate_text(rng, n_words)}"
        for n_words in [50] * 400 + [25] * 200 + [2]
    ]
    texts = dict(enumerate([*texts, perturb_text(rng, texts[7], 1)]))

    def spy_stray_tiles(*args):
        tile_row_counts.append((tiles_df := original_stray_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(minhash, "_stray_tiles", spy_stray_tiles)
    config = MinHashConfig(tile_documents=4)
    assert collect_components(
        cluster_near_duplicates(documents(spark, texts), config)
    ) == brute_force_components(texts, 5)
    assert tile_row_counts[0] < len(texts) * config.bands


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    texts = dict(
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_components(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_components(texts, 2)


def test_posterior_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = MinHashConfig()
    rng = np.random.default_rng(0)
    assert (1 - 0.8**config.band_rows) ** config.bands <= config.miss_probability

    def count_retained_pairs(similarity: float) -> int:
        left_sigs, right_sigs = rng.integers(
            256, size=(2, 20_000, config.n_hashes), dtype=np.uint8
        )
        right_sigs = np.where(
            rng.random(left_sigs.shape) < similarity, left_sigs, right_sigs
        )
        indices = np.arange(len(left_sigs))
        return len(
            filter_candidate_pairs(
                np.vstack([left_sigs, right_sigs]),
                indices,
                indices + len(left_sigs),
                config,
            )[0]
        )

    assert count_retained_pairs(0.8) == 20_000
    assert count_retained_pairs(0.45) == 0


def test_lower_miss_probability_prunes_less():
    loose = MinHashConfig(miss_probability=1e-2)
    strict = MinHashConfig(miss_probability=1e-9)
    assert loose.least_matches[0] > strict.least_matches[0]
    assert loose.bands < strict.bands == math.ceil(math.log(1e-9, 1 - 0.8**5))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = generate_text(random.Random(2), 50)
    rows = [(None, text), (4, text), (4, text), (7, None), (7, text), (9, None)]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"kept": lit("x"), "bucket": lit(1)}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.kept) for row in deduped_df.collect()) == [
        (4, "x"),
        (9, "x"),
    ]


def test_empty_table_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    components_df = connected_components(
        make_df(spark, edges, "doc_id bigint, other_id bigint")
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )
    assert dict(components_df.collect()) == expected
