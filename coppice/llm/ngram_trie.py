"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The trigram (v, u, w) is stored under the path u, w, v. Each level consists of two monotone
sequences: pointers from the parent level, and word ids, made increasing by adding the last value of
the previous context. Child lookup is a successor search relative to the context's base value.

Smoothing interpolates each order with the next lower one under a Dirichlet prior (MacKay and Peto,
1995), where m is the prior's strength::

    P(w | u)    = (c(u w)   + m P(w))     / (c(u)   + m)
    P(w | v u)  = (c(v u w) + m P(w | u)) / (c(v u) + m)

A pair's node stores P(w | u) and its back-off weight m / (c(u w) + m). A trigram's node stores its
probability divided by its context's back-off weight. That weight is applied one word earlier, when
the context is the current pair. Scoring a word therefore needs only one path lookup, and the pair
alone is the shard key. The exception is a :class:`CommonPairs` entry, whose trigrams are spread
across all shards.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from coppice.llm import arrays
from coppice.llm.elias_fano import EliasFano, encode

# Quantisation codebooks: each maps a one-byte code to one of 256 log10 values.
_PROBABILITY_CODEBOOK = np.linspace(-12.75, 0, 256)
_BACKOFF_CODEBOOK = -12 * np.linspace(1, 0, 256) ** 2
_SMOOTHED_COUNT_CODEBOOK = np.linspace(0, 12.75, 256)
_NUM_SECTIONS = 9
_ID_BITS = np.uint64(32)

NGRAM_DTYPE = np.dtype([("u", "<u4"), ("w", "<u4"), ("v", "<u4"), ("n", "<u8")])


@dataclass(frozen=True)
class Unigrams:
    """Word counts stored as a step function of the word ids, which are in descending frequency.

    There are fewer than sqrt(2 N) steps for N tokens. The id ``size`` is reserved for
    out-of-vocabulary words.
    """

    first_ids: np.ndarray
    step_counts: np.ndarray
    size: int
    tokens: int
    end_id: int
    prior: float

    def counts(self, ids: np.ndarray) -> np.ndarray:
        return self.step_counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, with one pseudocount for unknown words."""
        return (self.counts(ids) + 1) / (self.tokens + self.size + 1)


@dataclass(frozen=True)
class CommonPairs:
    """Word pairs too frequent for one shard, as sorted :func:`pair_keys` with global counts.

    Every shard has these counts, so it can score such a pair from any subset of its trigrams.
    """

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, counts: Iterable[tuple[int, int]] = ()) -> CommonPairs:
        return cls(
            *np.array(sorted(map(tuple, counts)), np.int64).reshape(-1, 2).T.copy()
        )

    def find(self, u: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows that match a common pair, and their indices in ``keys``."""
        lookup_keys = pair_keys(u, w)
        key_indices = np.searchsorted(self.keys, lookup_keys)
        rows = np.flatnonzero(key_indices < len(self.keys))
        rows = rows[self.keys[key_indices[rows]] == lookup_keys[rows]]
        return rows, key_indices[rows]


def pair_keys(u: np.ndarray, w: np.ndarray) -> np.ndarray:
    return (u.astype(np.uint64) << _ID_BITS | w).view(np.int64)


def distinct_ngrams(
    u: np.ndarray, w: np.ndarray, v: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams sorted by trie path, and each input row's index into them."""
    pairs, pair_indices = np.unique(
        u.astype(np.uint64) << _ID_BITS | w, return_inverse=True
    )
    keys, key_indices = np.unique(
        pair_indices.view(np.uint64) << _ID_BITS | v, return_inverse=True
    )
    ngrams = np.zeros(len(keys), NGRAM_DTYPE)
    pairs = pairs[keys >> _ID_BITS]
    ngrams["u"], ngrams["w"], ngrams["v"] = pairs >> _ID_BITS, pairs, keys
    return ngrams, key_indices


def build_trie(
    records: np.ndarray, unigrams: Unigrams, common: CommonPairs = CommonPairs.of()
) -> bytes:
    """Build a serialised trie from ``NGRAM_DTYPE`` records, summing the counts of duplicates.

    A record with an unknown ``v`` has no trigram context and counts only towards its pair.
    """
    ngrams, ngram_indices = distinct_ngrams(records["u"], records["w"], records["v"])
    counts = np.bincount(ngram_indices, records["n"], len(ngrams))
    is_pair_start = arrays.run_start_mask(ngrams["u"], ngrams["w"])
    pairs = ngrams.compress(is_pair_start)
    pair_indices = np.cumsum(is_pair_start) - 1
    is_root_start = arrays.run_start_mask(pairs["u"])
    pair_counts = np.bincount(pair_indices, counts)
    common_rows, key_indices = common.find(pairs["u"], pairs["w"])
    pair_counts[common_rows] = common.counts[key_indices]
    pair_probs, back_offs = _smooth_pairs(pairs, pair_counts, unigrams)
    has_context = ngrams["v"] != unigrams.size
    smoothed_counts = (
        counts[has_context] + unigrams.prior * pair_probs[pair_indices[has_context]]
    )
    n_roots = int(is_root_start.sum())
    sections = [
        *_encode_level(np.zeros(n_roots, int), pairs["u"][is_root_start], 1),
        *_encode_level(np.cumsum(is_root_start) - 1, pairs["w"], n_roots),
        *_encode_level(pair_indices[has_context], ngrams["v"][has_context], len(pairs)),
        _quantise(pair_probs, _PROBABILITY_CODEBOOK).tobytes(),
        _quantise(back_offs, _BACKOFF_CODEBOOK).tobytes(),
        _quantise(smoothed_counts, _SMOOTHED_COUNT_CODEBOOK).tobytes(),
    ]
    ends = np.cumsum([len(section) for section in sections], dtype="<i8")
    return b"".join([ends.tobytes(), *sections])


def _smooth_pairs(
    pairs: np.ndarray, counts: np.ndarray, unigrams: Unigrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's smoothed P(w | u) and back-off weight."""
    prior = unigrams.prior
    smoothed_counts = counts + prior * unigrams.probabilities(pairs["w"])
    return smoothed_counts / (unigrams.counts(pairs["u"]) + prior), prior / (
        counts + prior
    )


def _encode_level(
    parents: np.ndarray, ids: np.ndarray, n_parents: int
) -> tuple[bytes, bytes]:
    pointers = arrays.counts_to_offsets(np.bincount(parents, minlength=n_parents))
    is_last_child = np.roll(arrays.run_start_mask(parents), -1)
    bases = arrays.counts_to_offsets(
        np.where(is_last_child, ids.astype(np.int64) + 1, 0)
    )[:-1]
    return encode(pointers), encode(bases + ids + 1)


def _quantise(values: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    bin_edges = 10 ** ((codebook[:-1] + codebook[1:]) / 2)
    return np.searchsorted(bin_edges, values).astype(np.uint8)


class Trie:
    """Queries :func:`build_trie` output in place; ``buffer`` may be a memory-mapped file."""

    def __init__(
        self, buffer, unigrams: Unigrams, common: CommonPairs = CommonPairs.of()
    ) -> None:
        ends = np.frombuffer(buffer, "<i8", _NUM_SECTIONS)
        sections = np.split(
            np.frombuffer(buffer, np.uint8, offset=ends.nbytes), ends[:-1]
        )
        sequences = [EliasFano(section) for section in sections[:6]]
        self._levels = list(zip(sequences[::2], sequences[1::2]))
        self._probabilities, self._back_offs, self._smoothed = sections[6:]
        self._unigrams, self._common = unigrams, common

    @classmethod
    def mapped(cls, content: bytes, unigrams: Unigrams, common: CommonPairs) -> Trie:
        """Load a shard read from a table row into an anonymous memory map, avoiding local disk."""
        buffer = mmap.mmap(-1, len(content))
        buffer.write(content)
        return cls(buffer, unigrams, common)

    def scores(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each trigram's contribution to the log10 probability of its text."""
        unigrams = self._unigrams
        rows = np.arange(len(ngrams))
        nodes = np.zeros(len(ngrams), int)
        back_off = unigrams.prior / (unigrams.counts(ngrams["u"]) + unigrams.prior)
        scores = np.log10(back_off * unigrams.probabilities(ngrams["w"]))
        next_back_offs = np.zeros(len(ngrams))
        common_rows, counts = self._counted_elsewhere(ngrams)
        pair_probs, back_offs = _smooth_pairs(ngrams[common_rows], counts, unigrams)
        scores[common_rows] = _PROBABILITY_CODEBOOK[
            _quantise(pair_probs, _PROBABILITY_CODEBOOK)
        ]
        next_back_offs[common_rows] = _BACKOFF_CODEBOOK[
            _quantise(back_offs, _BACKOFF_CODEBOOK)
        ]
        rows, nodes = self._children(0, rows, nodes, ngrams["u"])
        rows, nodes = self._children(1, rows, nodes, ngrams["w"])
        scores[rows] = _PROBABILITY_CODEBOOK[self._probabilities[nodes]]
        next_back_offs[rows] = _BACKOFF_CODEBOOK[self._back_offs[nodes]]
        rows, nodes = self._children(2, rows, nodes, ngrams["v"])
        scores[rows] = _SMOOTHED_COUNT_CODEBOOK[self._smoothed[nodes]] - np.log10(
            unigrams.prior
        )
        return scores + next_back_offs * (ngrams["w"] != unigrams.end_id)

    def _counted_elsewhere(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and global counts of common pairs seen in training.

        These pairs may have no node in this shard.
        """
        rows, key_indices = self._common.find(ngrams["u"], ngrams["w"])
        counts = self._common.counts[key_indices]
        return rows[counts > 0], counts[counts > 0]

    def _children(self, level: int, rows, nodes, ids) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows whose node has a child matching their word id, and those child nodes."""
        pointers, values = self._levels[level]
        if not values.count:
            return rows[:0], nodes[:0]
        start, end = pointers[nodes], pointers[nodes + 1]
        targets = (
            np.where(start > 0, values[np.maximum(start - 1, 0)], 0) + ids[rows] + 1
        )
        child = values.successor(targets)
        found = (child < end) & (values[np.minimum(child, values.count - 1)] == targets)
        return rows[found], child[found]
