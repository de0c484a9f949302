from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from coppice.llm import queries, sparse
from coppice.llm.alignment import align_corpus
from coppice.llm.sparse import CsrMatrix
from tests.builders import settings
from tests.llm.corpora import DOCUMENTS_SCHEMA, collect_by_id, documents, make_df
from tests.llm.test_tokens import (
    BYTE_LEVEL,
    FRAGMENTS,
    PIECES,
    library,
    load_cached_tokenizer,
    reference_encode,
)


def _to_csr(dense: np.ndarray) -> CsrMatrix:
    indptr = np.append(0, np.count_nonzero(dense, axis=1).cumsum())
    return CsrMatrix(indptr, np.nonzero(dense)[1], dense[dense != 0], dense.shape[1])


@pytest.mark.parametrize(
    ("shape", "largest"),
    [((30, 20, 25), 9), ((30, 20, 25), 2**29), ((0, 3, 2), 9), ((4, 0, 2), 9)],
)
def test_sparse_matmul_matches_dense(monkeypatch, shape, largest):
    monkeypatch.setattr(sparse, "_TERMS_AT_ONCE", 50)
    rng, (n, k, m) = np.random.default_rng(3), shape
    a, b = (
        rng.integers(largest, size=(n_rows, k)) * (rng.random((n_rows, k)) < 0.15)
        for n_rows in (n, m)
    )
    product = _to_csr(a) @ _to_csr(b).transposed()
    expected = _to_csr(a @ b.T)
    for name in ("starts", "columns", "values"):
        np.testing.assert_array_equal(getattr(product, name), getattr(expected, name))


def _piece_bytes(id_: int) -> bytes:
    piece = library(PIECES).id_to_piece(id_)
    return (
        bytes([int(piece[1:-1], 16)])
        if library(PIECES).is_byte(id_)
        else piece.replace("▁", " ").encode()
    )


def spans(text: str | None) -> list[list[tuple]]:
    """Return each tokenizer's (id, start, end) spans by encoding the full text with the reference libraries."""
    a = reference_encode(BYTE_LEVEL, f" {text}", True)
    b = reference_encode(PIECES, text or "")
    if not text or b"".join(map(_piece_bytes, b)) != f" {text}".encode():
        return [[], []]
    lengths = [len(library(BYTE_LEVEL).id_to_token(i)) for i in a], [
        len(_piece_bytes(i)) for i in b
    ]
    return [
        [(i, *span) for i, span in zip(ids, pairwise(accumulate(n, initial=0)))]
        for ids, n in zip((a, b), lengths)
    ]


def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    token_spans = spans(text)
    boundaries = sorted(
        set.intersection(*({end for *_, end in side} for side in token_spans))
    )
    token_groups = [([], []) for _ in boundaries]
    for side_idx, side in enumerate(token_spans):
        for (id_, _, _), group_idx in zip(
            side, np.searchsorted(boundaries, [end for *_, end in side])
        ):
            token_groups[group_idx][side_idx].append(id_)
    return token_groups


def brute_force_alignment(texts: dict[int, str | None]) -> dict[int, tuple]:
    groups_by_doc = {doc_id: groups(text) for doc_id, text in texts.items()}
    links = {}
    for doc_id, doc_groups in groups_by_doc.items():
        links[doc_id] = Counter()
        for a, b in doc_groups:
            links[doc_id].update(
                {(x, y): a.count(x) * b.count(y) for x in set(a) for y in set(b)}
            )
    doc_freq = Counter(pair for doc_links in links.values() for pair in doc_links)
    max_doc_freq = {a: n for (a, _), n in reversed(doc_freq.most_common())}
    serialized = {
        i: ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in doc_groups)
        for i, doc_groups in groups_by_doc.items()
    }
    return {
        doc_id: (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            links[doc_id].total(),
            sum(
                n
                for pair, n in links[doc_id].items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(n * doc_freq[pair] for pair, n in links[doc_id].items()),
            (
                hashlib.sha256(serialized[doc_id].encode()).hexdigest()
                if doc_groups
                else ""
            ),
        )
        for doc_id, doc_groups in groups_by_doc.items()
    }


def _generate_texts(n: int) -> list[str | None]:
    rng = random.Random(21)
    return [
        None,
        "",
        " ",
        "a ▁ b",
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(n)),
    ]


def test_query_matches_brute_force_on_sample_and_edge_case_rows(
    spark, small_dir, tmp_path, as_on_a_cluster
):
    sample_texts = [
        row.text for row in queries.read(spark, small_dir, "documents").take(60)
    ]
    # The two tokenizers share no token boundary inside the second text.
    repetitive_texts = ["a" * 60_000, "rn" * 30_000]
    texts = dict(
        enumerate(
            [*sample_texts, *_generate_texts(100), *repetitive_texts, sample_texts[0]]
        )
    )
    rows = [*texts.items(), (0, texts[0]), (None, "no id")]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["groups", "n_links"], lit(1))
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        actual = collect_by_id(queries.token_alignment(spark, str(tmp_path)))
    assert actual == brute_force_alignment(texts)
    assert max(row.n_links for row in actual.values()) > 10**6


def test_align_corpus_returns_token_ids_overlaps_and_links(spark, tmp_path):
    texts = _generate_texts(60)
    tokenizer_a, tokenizer_b = (
        load_cached_tokenizer(name, specials_as_text=True)
        for name in (BYTE_LEVEL, PIECES)
    )
    aligned = align_corpus(
        documents(spark, texts), tokenizer_a, tokenizer_b, str(tmp_path)
    )
    actual = collect_by_id(aligned.documents)
    doc_freq = Counter()
    for doc_id, text in enumerate(texts):
        row, token_spans = actual[doc_id], spans(text)
        assert [row.a_ids, row.b_ids] == [
            [id_ for id_, _, _ in side] for side in token_spans
        ]
        overlaps = [
            (i, j, min(x[2], y[2]) - max(x[1], y[1]))
            for i, x in enumerate(token_spans[0])
            for j, y in enumerate(token_spans[1])
        ]
        assert row.overlaps == [overlap for overlap in overlaps if overlap[2] > 0]
        links_by_group = (
            Counter((x, y) for x in a_ids for y in b_ids)
            for a_ids, b_ids in groups(text)
        )
        assert row.links == [
            (*pair, n) for links in links_by_group for pair, n in sorted(links.items())
        ]
        doc_freq.update({link[:2] for link in row.links})
    assert {row[:2]: row.n_documents for row in aligned.pairs.collect()} == doc_freq


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_table_without_tokens(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(
        queries.token_alignment(spark, str(tmp_path))
    ) == brute_force_alignment(dict(enumerate(texts)))
