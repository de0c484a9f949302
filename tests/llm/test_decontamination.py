from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql.functions import lit

from coppice.llm import queries
from coppice.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    perturb_text,
    make_df,
    split_normalized_words,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    text: str | None, items: list[tuple], containment: float = 1.0
) -> tuple:
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_normalized_words(item)
        for item_start in range(max(len(item) - 9, bool(item))):
            item_window = item[item_start : item_start + 10]
            trigram_offsets = range(max(len(item_window) - 2, 1))
            for doc_start in range(len(words) - len(item_window) + 1):
                doc_window = words[doc_start : doc_start + len(item_window)]
                n_matches = sum(
                    doc_window[i : i + 3] == item_window[i : i + 3]
                    for i in trigram_offsets
                )
                if n_matches >= math.ceil(containment * len(trigram_offsets)):
                    hit_positions |= set(range(doc_start, doc_start + len(item_window)))
                    matched_ids |= {str(item_id)} - {"None"}
    return len(words), len(hit_positions), sorted(matched_ids), bool(hit_positions)


@pytest.mark.parametrize("containment", [1.0, 0.625])
def test_contamination_matches_brute_force(spark, containment):
    rng = random.Random(10)
    a = generate_text(rng, 25)
    b = generate_text(rng, 14, "fr")
    c = generate_text(rng, 12)
    items = [
        (10, a),
        (9, a),
        (9, a),
        (2, b),
        (None, c),
        (3, "Two words"),
        (4, "solo"),
        (5, None),
    ]
    items += [
        (6, "?!"),
        (7, "of the of the of the of the of the"),
        (8, "one two three four"),
    ]
    texts = [
        f"{generate_text(rng, 9)} {perturb_text(rng, a, n)} {generate_text(rng, 5)}"
        for n in range(6)
    ]
    texts += [
        a.upper().replace(" ", ", "),
        b,
        b.upper(),
        c,
        " ".join(a.split()[:9]),
        None,
        "",
    ]
    texts += [
        "two",
        "TWO_words solo",
        "of the " * 9,
        "of the " * 4,
        "one two three",
        "three four",
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_df(spark, items, ITEMS_SCHEMA),
        containment=containment,
    )
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for doc_id, row in collect_by_id(result_df).items()
    } == {
        doc_id: brute_force_contamination(text, items, containment)
        for doc_id, text in enumerate(texts)
    }


def test_query_matches_exact_ngram_lookup_on_sample_data(spark, medium_dir):
    ngram_index = {}
    for item in queries.read(spark, medium_dir, "benchmark").collect():
        words = split_normalized_words(item.text)
        for start in range(len(words) - 9):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                str(item.item_id)
            )
    actual = collect_by_id(queries.benchmark_leaks(spark, medium_dir))
    for doc in queries.read(spark, medium_dir, "documents").collect():
        words = split_normalized_words(doc.text)
        match_starts = [
            i for i in range(len(words)) if tuple(words[i : i + 10]) in ngram_index
        ]
        item_ids = sorted(
            {
                item_id
                for i in match_starts
                for item_id in ngram_index[tuple(words[i : i + 10])]
            }
        )
        n_hit = len({i + offset for i in match_starts for offset in range(10)})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc.doc_id] == (
            doc.doc_id,
            len(words),
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
    assert any(row.contaminated for row in actual.values())


def test_shared_prompt_reports_all_matching_items(spark):
    rng = random.Random(24)
    prompt = generate_text(rng, 30)
    questions = [generate_text(rng, 12) + f" q{i}" for i in range(300)]
    items_df = make_df(
        spark,
        [(i, f"{prompt} q{i} {question}") for i, question in enumerate(questions)],
        ITEMS_SCHEMA,
    )
    actual = collect_by_id(
        find_contamination(documents(spark, [questions[7], *[prompt] * 200]), items_df)
    )
    assert (actual[0].n_hit, actual.pop(0).item_ids) == (13, ["7"])
    assert all(
        (row.n_hit, row.item_ids) == (30, sorted(map(str, range(300))))
        for row in actual.values()
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(11)
    item = generate_text(rng, 12)
    rows = [
        (None, "clean"),
        (1, "clean"),
        (1, "clean"),
        (2, f"{generate_text(rng, 200_000)} {item}"),
        (3,),
    ]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "contaminated", lit("x")
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, [(1, item)], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_by_id(clean_df)) == [1, 3]


def test_handles_empty_tables(spark):
    empty_items_df = make_df(spark, [], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, []), empty_items_df).collect() == []
    assert find_contamination(documents(spark, ["a b"]), empty_items_df).first() == (
        0,
        2,
        [],
        0,
        [],
        False,
    )
