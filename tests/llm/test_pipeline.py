from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from coppice.llm.language import train_language_model
from coppice.session import checkpoint
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    perturb_text,
    make_df,
    generate_text,
)

rng = random.Random(20)
ITEM = generate_text(rng, 20)
PASSAGE = generate_text(rng, 60)
CLEAN_DOCS = [
    (i, generate_text(rng, 200, lang), lang, "src0")
    for i, lang in enumerate(["en", "de"] * 6)
]
EDGE_CASE_DOCS = [
    (20, None, "en", "src0"),
    (21, "12345 ...", "en", "src0"),
    (
        23,
        "Сегодня утром в лесу было тихо и холодно, и никто не вышел из дома.",
        None,
        "src0",
    ),
    (
        24,
        "Tänään metsässä oli hiljaista ja kylmää, eikä kukaan lähtenyt kotoa ulos.",
        None,
        "src0",
    ),
    (
        25,
        "asdkjh qwlkjx zxmvnb poiqwe lkjasd mnbzxc qpwoei vbnmqa wsxcde",
        None,
        "src0",
    ),
    (22, generate_text(rng, 100, "de"), None, None),
    (None, generate_text(rng, 100), "en", "src0"),
    CLEAN_DOCS[0],
    (30, CLEAN_DOCS[0][1], "en", "src1"),
    (31, perturb_text(rng, CLEAN_DOCS[2][1], 2), "en", "src1"),
    (40, f"{generate_text(rng, 80)}, {PASSAGE}", "en", "src10"),
    (41, f"{generate_text(rng, 80)}.{PASSAGE}", "en", "src10"),
    (42, PASSAGE, "en", "src10"),
    (50, f"{generate_text(rng, 20_000)} {ITEM}", "en", "src16"),
]


@pytest.fixture
def tables(spark, tmp_path) -> str:
    make_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, tables):
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "spans", "contaminated", "epoch", "domain"], lit("own")
    )
    docs = make_df(spark, CLEAN_DOCS + EDGE_CASE_DOCS, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    columns, removed_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.collect()}
        docs = checkpoint(stage(spark, docs, tables))
        removed_by_stage[name] = input_ids - {row.doc_id for row in docs.collect()}
        assert docs.columns == columns
    assert removed_by_stage == {
        "language_id": {20, 21, 23, 24, 25},
        "near_dedup": {None, 30, 31},
        "suffix_array_dedup": {42},
        "decontamination": {50},
    }
    retained = collect_by_id(docs)
    assert [retained[doc_id].text for doc_id, *_ in CLEAN_DOCS] == [
        text for _, text, *_ in CLEAN_DOCS
    ]
    assert PASSAGE in retained[40].text and retained[41].text == EDGE_CASE_DOCS[-3][
        1
    ].removesuffix(PASSAGE)
    assert retained[41].n_chars == len(retained[41].text)
    assert (retained[22].lang, retained[22].score) == ("de", "own")

    mixed_rows = corpus_pipeline.mix_sources(spark, docs, tables).collect()
    token_budget = sum(len(row.text.split()) for row in retained.values()) * 8 // 10
    assert (
        sum(row.tokens_taken for row in mixed_rows)
        == sum(len(row.text.split()) for row in mixed_rows)
        == token_budget
    )
    assert all(
        (row.n_chars, row.domain) == (len(row.text), "own") for row in mixed_rows
    )


def test_unlabelled_corpus_requires_pretrained_language_model(spark, tables):
    labelled_df = make_df(spark, CLEAN_DOCS, DOCUMENTS_SCHEMA)
    docs = labelled_df.withColumn("lang", lit(None).cast("string"))
    with pytest.raises(ValueError, match="knows no language"):
        corpus_pipeline.keep_identified_languages(spark, docs, tables)
    identified_df = corpus_pipeline.keep_identified_languages(
        spark, docs, tables, train_language_model(labelled_df)
    )
    assert collect_by_id(identified_df) == collect_by_id(labelled_df)


def test_pipeline_handles_empty_corpus(spark, tables):
    documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []
