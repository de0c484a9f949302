"""Compare chunked encoding with the tokenizer libraries' full-text output. All texts are synthetic."""

from __future__ import annotations

import json
import os
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import tokens
from coppice.llm.tokens import Tokenizer

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [*"    \n\n\r\t.,;:!?'-0019aabZé×Σİß語🌲▁\0\x1c\x85\xa0́  　�"]
FRAGMENTS += ["the", "ing", "'s", "'ll", "<|endoftext|>", "<s>", "<0x41>"]
edge_case_texts = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)
load_cached_tokenizer = cache(Tokenizer.load)


@cache
def library(name: str, specials_as_text: bool = False):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(model_file=path)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = specials_as_text
    return tokenizer


def reference_encode(name: str, text: str, specials_as_text: bool = False) -> list[int]:
    tokenizer = library(name, specials_as_text)
    return (
        tokenizer.encode(text)
        if name == PIECES
        else tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    ("name", "as_text"),
    [(BYTE_LEVEL, True), (BYTE_LEVEL, False), (WORD_LEVEL, False), (PIECES, True)],
)
@settings(deadline=None, max_examples=200)
@given(edge_case_texts)
def test_chunked_encoding_matches_full_text_encoding(name, as_text, texts):
    tokenizer = load_cached_tokenizer(name, specials_as_text=as_text)
    ids, counts = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [reference_encode(name, text or "", as_text) for text in texts]
    assert tokenizer.works_by_chunk
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_chunk_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 100)
    tokenizer = Tokenizer.load(PIECES)
    for text in (
        "one two three four five six seven",
        "seven eight one nine two",
        "w" * 500,
    ):
        assert tokenizer.encode(pa.array([text]))[0].tolist() == reference_encode(
            PIECES, text
        )


def test_cross_word_merges_fall_back_to_full_text_encoding(tmp_path):
    config = json.loads(library(BYTE_LEVEL).to_str())
    config["pre_tokenizer"]["use_regex"] = False
    config["model"]["vocab"]["ĠofĠthe"] = 50_300
    config["model"]["merges"].append(["Ġof", "Ġthe"])
    (tmp_path / "phrases.json").write_text(json.dumps(config))
    assert (
        50_300
        in Tokenizer.load("phrases.json", str(tmp_path)).encode(
            pa.array(["top of the hill"])
        )[0]
    )
