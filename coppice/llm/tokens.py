"""Batch text encoding with pretrained tokenizers.

Subword tokenizers never merge across word boundaries, and words repeat throughout a corpus. Texts
are therefore split into *chunks* at word boundaries, each distinct chunk is encoded once by the
underlying library, and the token ids are gathered per text. This gives the same ids as encoding the
full texts, at a fraction of the cost. If the ids differ on a sample text, full texts are encoded.
"""

from __future__ import annotations

import itertools
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from coppice.llm import arrays

# Limit the file size because the tokenizer is shipped to every executor.
MAX_FILE_BYTES = 64 << 20

_SPACE = ord(" ")
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_CHUNK_START_TABLE = bytes(byte in b" \n.,;:!?" for byte in range(256))
_MAX_REMEMBERED_BYTES = 40 << 20
_CHUNK_BATCH_SIZE = 256
_ID_LIST_TYPE = pa.list_(pa.int32())
_LATIN_LETTERS = [
    chr(code) for code in (*range(128), *range(192, 256)) if chr(code).isalpha()
]
_LATIN_WORD_PATTERN = rf"\A ?[{''.join(_LATIN_LETTERS)}]+\z"
_SAMPLE_TEXT = "It's 1 234,5 of the way -- in  a (long)\n day's \t walk.\n\nÉßü é, 語 , no?\nWe'll do  "


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded chunks: ``codes`` index ``distinct``; text ``i`` has ``counts[i]`` codes."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, before: bytes = b"", split_words: bool = True
    ) -> Chunks:
        """Prefix each text with ``before`` and chunk it. Null or empty texts produce no chunks."""
        data, offsets = arrays.concat_texts(texts, before)
        is_start = np.zeros(len(data), bool)
        is_start[_find_word_boundaries(data) if split_words else []] = is_start[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_start[: offsets[-1] + 1])
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        all_chunks = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = all_chunks.dictionary_encode()
        counts = np.diff(np.searchsorted(boundaries, offsets))
        chunks = cls(encoded.dictionary, encoded.indices.to_numpy(), counts)
        return chunks.only(np.diff(offsets) > len(before))

    def only(self, kept: np.ndarray) -> Chunks:
        """Drop the chunks of texts where the ``kept`` mask is false."""
        return Chunks(
            self.distinct, self.codes[np.repeat(kept, self.counts)], self.counts * kept
        )

    def slice(self, rows: slice) -> Chunks:
        offsets = arrays.counts_to_offsets(self.counts)
        codes = self.codes[offsets[rows.start] : offsets[rows.stop]]
        return Chunks(self.distinct, codes, self.counts[rows])

    def total(self, chunk_values: np.ndarray) -> np.ndarray:
        """Sum ``chunk_values`` (one value per distinct chunk) over the chunks of each text."""
        return np.diff(
            arrays.counts_to_offsets(chunk_values.take(self.codes))[
                arrays.counts_to_offsets(self.counts)
            ]
        )

    def places(self, sizes: np.ndarray) -> np.ndarray:
        """Return gather indices that rebuild the texts from ``sizes[i]`` items per distinct chunk."""
        return arrays.concat_ranges(
            arrays.counts_to_offsets(sizes).take(self.codes), sizes.take(self.codes)
        )


def _find_word_boundaries(text: bytes) -> np.ndarray:
    """Return the byte offsets at which to split ``text``.

    Splits fall before punctuation or a newline that follows a letter, before the first space of a
    run, and on both sides of a newline that precedes a letter.
    """
    data = np.frombuffer(text, np.uint8)
    candidates = np.flatnonzero(
        np.frombuffer(text.translate(_CHUNK_START_TABLE), bool)[:-1]
    )
    prev3, prev2, prev1, current, following = (
        data.take(candidates + n) for n in range(-3, 2)
    )
    # In UTF-8, non-ASCII spaces and the metaspace marker have the lead byte C2 or E1 to E3.
    after_space = (
        (prev1 <= _SPACE) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    # C3 is the lead byte of accented letters, but also of the multiplication and division signs.
    after_letter = _IS_LETTER.take(prev1) | (
        (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    )
    starts_line = (current == ord("\n")) & _IS_LETTER.take(following)
    is_boundary = after_letter | starts_line | ((current == _SPACE) & ~after_space)
    return np.append(candidates[is_boundary], candidates[starts_line] + 1)


class Tokenizer(ABC):
    """A serialized tokenizer that is loaded lazily on first use and adds no special tokens.

    Attributes:
        before: The prefix that the underlying tokenizer prepends to each text.
    """

    before = b""

    def __init__(self, content: bytes, specials_as_text: bool = False) -> None:
        self._content = content
        self._specials_as_text = specials_as_text
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def __reduce__(self):
        return type(self), (self._content, self._specials_as_text)

    @staticmethod
    def load(
        name: str, folder: str | None = None, specials_as_text: bool = False
    ) -> Tokenizer:
        """Load a SentencePiece ``.model`` file or a ``tokenizers`` JSON file.

        Args:
            folder: Directory of the file. Defaults to the ``TOKENIZER_DIR`` environment variable.
            specials_as_text: Whether to encode special token strings as ordinary text.
                SentencePiece always does.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} has more than {MAX_FILE_BYTES:,} bytes")
        tokenizer_cls = (
            _SentencePieceTokenizer if path.suffix == ".model" else _JsonTokenizer
        )
        return tokenizer_cls(path.read_bytes(), specials_as_text)

    @cached_property
    def works_by_chunk(self) -> bool:
        chunks = Chunks.of(pa.array([_SAMPLE_TEXT]), self.before)
        chunk_ids = self._encode_short(chunks.distinct).take(chunks.codes)
        return [chunk_ids.flatten().to_pylist()] == self._encode(
            [self.before + _SAMPLE_TEXT.encode()]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (0 for a null text)."""
        chunks = Chunks.of(texts, self.before, self.works_by_chunk)
        ids, sizes = self.encode_chunks(chunks.distinct)
        return ids.take(chunks.places(sizes)), chunks.total(sizes)

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and counts for distinct chunks, using a bounded cache."""
        matches = pc.index_in(self._known, chunks).fill_null(len(chunks)).to_numpy()
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[matches] = np.arange(len(matches))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(matches) + np.arange(len(misses))
        uncached = chunks.take(misses)
        encoded = (
            self._encode_short(uncached)
            if self.works_by_chunk
            else self._encode_each(uncached)
        )
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, encoded])
        ids = self._known_ids.take(cache_indices[:-1])
        while self._known.nbytes + self._known_ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Evict the newer half: the chunks seen first tend to be the most frequent.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        batches = itertools.batched(
            chunks.to_numpy(zero_copy_only=False), _CHUNK_BATCH_SIZE
        )
        return pa.chunked_array(
            map(self._encode, batches), _ID_LIST_TYPE
        ).combine_chunks()

    def _encode_short(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks that are mostly single words. Subclasses may provide a fast path."""
        return self._encode_each(chunks)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return pa.array(self._spellings(), pa.large_binary())

    @abstractmethod
    def _encode(self, chunks: Sequence[bytes]) -> list[list[int]]: ...

    @abstractmethod
    def _spellings(self) -> list[bytes]: ...


class _JsonTokenizer(Tokenizer):
    @cached_property
    def _opened(self) -> tokenizers.Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, chunks: Sequence[bytes]) -> list[list[int]]:
        texts = [chunk.decode(errors="replace") for chunk in chunks]
        return [
            encoding.ids
            for encoding in self._opened.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_short(self, chunks: pa.Array) -> pa.Array:
        """Pass Latin words directly to the subword model, at a fifth of the full pipeline's cost."""
        is_word = np.asarray(
            pc.match_substring_regex(
                chunks.view(pa.large_string()), _LATIN_WORD_PATTERN
            )
        )
        lines = arrays.concat_texts(chunks.filter(is_word), before=b"\n", padding=0)[
            0
        ].decode()
        tokenize = self._opened.model.tokenize
        ids = []
        sizes = []
        for word in lines.translate(self._as_the_model_sees).split("\n")[1:]:
            tokens = tokenize(word)
            ids += [token.id for token in tokens]
            sizes.append(len(tokens))
        word_ids = arrays.list_array(sizes, np.array(ids, np.int32))
        all_ids = pa.concat_arrays(
            [self._encode_each(chunks.filter(~is_word)), word_ids]
        )
        return all_ids.take(np.argsort(is_word, stable=True).argsort(stable=True))

    @cached_property
    def _as_the_model_sees(self) -> dict[int, str]:
        """Translation table that normalizes and pre-tokenizes Latin letters and a leading space."""

        def preprocess(text: str) -> str:
            if normalizer := self._opened.normalizer:
                text = normalizer.normalize_str(text)
            if pre_tokenizer := self._opened.pre_tokenizer:
                text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            return text

        letter_table = {ord(letter): preprocess(letter) for letter in _LATIN_LETTERS}
        return letter_table | {_SPACE: preprocess(" a").removesuffix(preprocess("a"))}

    def _spellings(self) -> list[bytes]:
        """Decode a byte-level vocabulary, which maps invisible bytes to U+0100 and up."""
        invisible_bytes = [
            byte for byte in range(256) if byte == _SPACE or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(invisible_bytes, start=256))
        tokens = map(
            self._opened.id_to_token, range(max(self._opened.get_vocab().values()) + 1)
        )
        return [
            (token or "").translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]


class _SentencePieceTokenizer(Tokenizer):
    before = b" "

    @cached_property
    def _opened(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def _encode(self, chunks: Sequence[bytes]) -> list[list[int]]:
        """Prepend a newline to absorb SentencePiece's dummy space prefix, then strip those ids."""
        texts = [f"\n{chunk.decode(errors='replace')}" for chunk in (b"", *chunks)]
        prefix_ids, *encoded = self._opened.encode(texts, num_threads=1)
        return [ids[len(prefix_ids) :] for ids in encoded]

    def _spellings(self) -> list[bytes]:
        pieces = map(self._opened.id_to_piece, range(self._opened.vocab_size()))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._opened.is_byte(i)
                else piece.replace("▁", " ").encode()
            )
            for i, piece in enumerate(pieces)
        ]
