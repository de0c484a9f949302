from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from coppice.llm import arrays, queries
from coppice.llm.repeats import (
    annotate_repeats,
    find_repeated_spans,
    index_batch_and_find_spans,
)
from coppice.llm.suffix_index import IndexLayout, SuffixIndex
from tests.builders import settings
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    perturb_text,
    make_df,
    generate_text,
)


def brute_force_spans(
    texts: dict[int, str | None], min_length: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        if any(duplicate_mask):
            spans[doc_id] = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
    return spans


def collect_spans(df) -> dict[int, list[tuple[int, int]]]:
    return {
        doc_id: [tuple(span) for span in row.spans]
        for doc_id, row in collect_by_id(df).items()
    }


def make_mixed_corpus() -> dict[int, str | None]:
    rng = random.Random(4)
    base_text = generate_text(rng, 200, "fr")
    shared_line = generate_text(rng, 16, "de")
    long_text = generate_text(rng, 25_000)
    texts = [perturb_text(rng, base_text, rng.randint(0, 6)) for _ in range(25)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 9))} {shared_line} {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("ab", weights=[30, 1], k=400)) for _ in range(10)]
    texts += [
        long_text,
        long_text[60_000:70_000] + long_text[:99],
        "z" * 3_000,
        "xy" * 90,
        "\0" * 150,
    ]
    texts += [None, "", "q" * 99, "q" * 99, "w" * 100, "w" * 100, "k" * 101]
    return dict(zip(rng.sample(range(-300, 300), len(texts)), texts))


@pytest.mark.parametrize(
    "length, n_batches, crowd", [(100, 4, 1_000), (100, 3, 2), (9, 1, 5)]
)
def test_spans_match_brute_force(spark, length, n_batches, crowd):
    texts = make_mixed_corpus()
    spans_df = find_repeated_spans(documents(spark, texts), length, n_batches, crowd)
    assert collect_spans(spans_df) == brute_force_spans(texts, length)


def test_finds_duplicate_passages_across_arrow_batches(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 40)
    texts = {
        i: f"{generate_text(rng, 3)} {perturb_text(rng, passage, i % 2)} {generate_text(rng, 3)}"
        for i in range(90)
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_spans(
            find_repeated_spans(documents(spark, texts), n_batches=1, crowd=50)
        )
    assert actual == brute_force_spans(texts, 100)


def test_query_returns_counts_and_hash_of_deduplicated_bytes(spark, small_dir):
    texts = dict(
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    spans = brute_force_spans(texts, 100)
    expected = {}
    for doc_id, text in texts.items():
        data = deduplicated = text.encode()
        for start, end in reversed(spans.get(doc_id, [])):
            deduplicated = deduplicated[:start] + deduplicated[end:]
        counts = len(data), len(data) - len(deduplicated), len(spans.get(doc_id, []))
        expected[doc_id] = (doc_id, *counts, hashlib.sha256(deduplicated).hexdigest())
    assert collect_by_id(queries.repeated_passages(spark, small_dir)) == expected


def test_persistent_index_compacts_equal_rank_levels_and_survives_reopening(
    spark, tmp_path
):
    texts = make_mixed_corpus()
    corpus = documents(spark, texts)
    ids = sorted(texts)
    actual = {}
    ranks = []
    for batch_start in range(0, len(ids), 22):
        index = SuffixIndex(
            spark, str(tmp_path / "index"), IndexLayout(shards=3 + batch_start)
        )
        batch = corpus.filter(col("doc_id").isin(ids[batch_start : batch_start + 22]))
        actual |= collect_spans(index_batch_and_find_spans(index, batch, corpus))
        ranks.append(list(index.levels))
    assert ranks == [[0], [1], [0, 1], [2], [0, 2]]
    assert index.layout.shards == 3
    assert actual == brute_force_spans(texts, 100)

    runs = spark.read.parquet(*index.levels.values()).collect()
    levels = [arrays.unpack(run.entries, index.layout.entry) for run in runs]
    assert all((level["prefix"][:-1] < level["prefix"][1:]).all() for level in levels)
    for prefix, doc_id, position, _, _ in levels[0].tolist():
        assert texts[doc_id].encode()[position:].startswith(prefix)


def test_small_batch_avoids_shuffling_levels_and_preserves_all_shards(
    spark, tmp_path, as_on_a_cluster
):
    rng = random.Random(8)
    texts = {doc_id: generate_text(rng, 300) for doc_id in range(40)}
    texts |= {
        40: texts[3][:110],
        41: generate_text(rng, 30),
        42: texts[17],
        43: texts[31][50:],
    }
    texts[44] = texts[41]
    corpus = documents(spark, texts)
    doc_id = col("doc_id")
    index = SuffixIndex(spark, str(tmp_path / "it's an index"), IndexLayout(shards=9))
    for batch_filter in (doc_id < 40, doc_id == 40, doc_id == 41):
        index.add(corpus.filter(batch_filter))
    with index._beside_levels(corpus.filter(doc_id > 41)) as shards_df:
        plan = shards_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Bucketed: true"), plan.count("Exchange")) == (2, 1)

    actual = collect_spans(
        index_batch_and_find_spans(index, corpus.filter(doc_id > 41), corpus)
    )
    assert actual == {
        key: spans for key, spans in brute_force_spans(texts, 100).items() if key > 41
    }
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_last_batch_skips_level_write_and_closes_index(spark, tmp_path):
    docs = documents(spark, [generate_text(random.Random(9), 60)] * 2)
    index = SuffixIndex(spark, str(tmp_path))
    index.add(docs.filter("doc_id = 0"))
    index.add(docs.filter("doc_id = 1"), last=True)
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("batch-*/origin=*")
    ] == ["origin=-2"]
    reopened = SuffixIndex(spark, str(tmp_path))
    assert {seed.doc_id for seed in reopened.seeds().collect()} == {0, 1}
    with pytest.raises(ValueError, match="last batch"):
        reopened.add(docs)


def test_kept_text_is_valid_utf8_when_span_splits_multibyte_character(spark):
    shared_text = generate_text(random.Random(5), 40)
    rows = collect_by_id(
        annotate_repeats(
            documents(spark, [f"ũ{shared_text}é", f"1é{shared_text}è2", None])
        )
    )
    assert rows[1].kept_bytes == b"1\xc3\xa82"
    assert rows[1].kept_text == "1éè2"
    assert (rows[0].spans, rows[0].kept_text) == ([], f"ũ{shared_text}é")
    assert (rows[2].kept_bytes, rows[2].kept_text) == (b"", None)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = generate_text(random.Random(6), 50)
    rows = [(None, text), (4, text), (4, text), (7, None), (7, text)]
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"spans": lit(1), "seeds": lit("x")}
    )
    actual = collect_by_id(annotate_repeats(docs, n_batches=1))
    assert {doc_id: (row.kept_text, row.seeds) for doc_id, row in actual.items()} == {
        4: (text, "x"),
        7: ("", "x"),
    }


def test_empty_input_returns_no_spans(spark):
    assert annotate_repeats(documents(spark, [])).collect() == []
