"""NumPy views of Arrow batches, for the work that tasks do on many texts at once."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN_BYTES = 128

# Which bytes belong to words: all but ASCII white space, or letters, digits and non-ASCII.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_byte_view(data: bytes | np.ndarray, dtype) -> np.ndarray:
    """A view with one overlapping value of ``dtype`` for every offset of ``data``."""
    dtype = np.dtype(dtype)
    return np.ndarray((len(data) - dtype.itemsize + 1,), dtype, data, strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes. ``data`` must go on for 8 bytes after every span."""
    eights = sliding_byte_view(data, "<u8")
    hashes = eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_SPAN_BYTES, 8):
        if not len(longer):
            break
        left = lengths[longer] - done
        more = eights[starts[longer] + done] & LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[longer] = mix64(hashes[longer] ^ more)
        longer = longer[left > 8]
    for span in longer:
        digest = hashlib.blake2b(
            data[starts[span] : starts[span] + lengths[span]], digest_size=8
        )
        hashes[span] = int.from_bytes(digest.digest())
    return hashes


def concat_texts(
    texts: pa.Array, before: bytes = b"", padding: int = 8
) -> tuple[bytes, np.ndarray]:
    """All texts as one UTF-8 buffer that ends in spaces, and their offsets; null is empty.

    ``before`` is put in front of every text and counts as part of it.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if before:
        lead, glue = (pa.scalar(part, pa.large_binary()) for part in (before, b""))
        texts = pc.binary_join_element_wise(lead, texts, glue)
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return b" " * padding, offsets
    start = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]
    return (
        b"".join([texts.buffers()[2].slice(start, offsets[-1]), b" " * padding]),
        offsets,
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts. Text ``i`` owns the words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes, lower: bool = True) -> Words:
        data, text_offsets = concat_texts(texts, before=b" ")
        inside = np.frombuffer(data.translate(word_bytes), np.bool_)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2].copy(), edges[1::2]
        offsets = np.searchsorted(starts, text_offsets)
        return cls(data.lower() if lower else data, starts, ends - starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def strings(self) -> pa.Array:
        spans = zip(self.starts.tolist(), (self.starts + self.lengths).tolist())
        return pa.array(
            [self.data[a:b].decode(errors="replace") for a, b in spans], pa.string()
        )

    def remaining(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))


def shingle_hashes(words: np.ndarray, remaining: np.ndarray, size: int) -> np.ndarray:
    """For each word, a hash of the ``size`` words from it on, or of as many as its text has."""
    hashes = words.copy()
    for step in range(1, min(size, len(words))):
        head = hashes[:-step]
        np.copyto(
            head, head * GOLDEN_RATIO_64 + words[step:], where=remaining[:-step] > step
        )
    return mix64(hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of these lengths, its run and its place in the run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - counts_to_offsets(counts)[runs]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]`` on, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and every row that differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def deal(hashes: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """Each shard that gets any of the ``hashes``, with their places in ascending order."""
    homes = (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(homes, kind="stable")
    starts = np.flatnonzero(run_start_mask(homes[order]))
    return list(zip(homes[order[starts]].tolist(), np.split(order, starts[1:])))


def duplicate_mask(values: pa.Array) -> np.ndarray:
    """Marks the values that equal an earlier one."""
    codes = values.dictionary_encode().indices.to_numpy()
    return ~run_start_mask(np.maximum.accumulate(codes))


def list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def pack(records: np.ndarray) -> bytes:
    """Compress an array; like bytes of its elements are stored together."""
    rows = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
    )
    return len(records).to_bytes(8) + pa.compress(
        rows.T.tobytes(), "zstd", asbytes=True
    )


def unpack(packed: bytes, dtype) -> np.ndarray:
    dtype = np.dtype(dtype)
    count = int.from_bytes(packed[:8])
    planes = pa.decompress(memoryview(packed)[8:], count * dtype.itemsize, "zstd")
    rows = np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, count).T
    return rows.copy().reshape(-1).view(dtype)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut a column into runs of whole texts of about ``max_bytes`` each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    cuts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // max_bytes))
    return itertools.starmap(slice, itertools.pairwise([*cuts.tolist(), len(texts)]))


def split_batches(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` fits the processor's cache."""
    for batch in batches:
        for part in text_slices(batch["text"], max_bytes):
            yield batch[part]


def group_sorted_rows(batches: Batches) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows sorted by their first column, as each of its values with the rest of its rows."""
    columns = ([column.to_pylist() for column in batch.columns] for batch in batches)
    rows = itertools.chain.from_iterable(zip(*batch) for batch in columns)
    for key, group in itertools.groupby(rows, lambda row: row[0]):
        yield key, (row[1:] for row in group)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that no value of it spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last = int(np.flatnonzero(run_start_mask(keys))[-1])
        if last:
            yield pa.concat_batches([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pa.concat_batches(held)
