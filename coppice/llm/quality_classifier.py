"""A quality classifier built on random-indexing word vectors.

Each word and each word shape (e.g. "uppercase, ending in two exclamation marks") has a sparse
random index vector. Its context vector is the sum of its neighbours' index vectors over the whole
corpus (Kanerva, Kristoferson and Holst, 2000; Sahlgren, 2005). Document features are computed by
pooling word vectors. A two-layer network is trained on those features, and its probabilities are
calibrated by temperature scaling on held-out examples (Guo et al., 2017).

Vectors are stored in a table with one row per word, so vocabulary size is unbounded. The most
frequent words are broadcast, which keeps hot keys out of the join that looks up the rare words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_set,
    lit,
    pmod,
    xxhash64,
)

from coppice.llm import arrays
from coppice.llm.network import Network, train_network
from coppice.llm.runtime import (
    Workspace,
    deduplicate_by_doc_id,
    map_batches,
    configure_session,
    unused_column_name,
    workspace,
)

_SLICE_BYTES = 256 << 10
_WORDS_AT_ONCE = 1 << 13
_WORDS_PER_AGGREGATION = 1 << 20
# Vectors are quantised to int8, scaled to a norm whose halves and quarters are exact integers.
_LENGTH = 120
_SPARSE_ENTRY_DTYPE = np.dtype([("place", "<u2"), ("sum", "<i4")])
# Byte classes for word shapes: one each for lowercase, uppercase, digits and non-ASCII bytes.
_KINDS = np.arange(256, dtype=np.uint64)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = (
    ord("a"),
    ord("A"),
    ord("0"),
    128,
)


@dataclass(frozen=True)
class VectorSpace:
    """The vector space for words and word shapes, each identified by a 64-bit key.

    Args:
        common_words: Maximum number of vectors to broadcast. Does not affect results.
        passes: Number of passes to split the large shuffles into. Only one pass's shuffle files
            are on disk at a time, but each pass rereads the texts. Does not affect results.
    """

    dimensions: int = 32
    common_words: int = 1 << 19
    passes: int = 4
    seed: int = 42

    @property
    def entry(self) -> np.dtype:
        return np.dtype([("key", "<i8"), ("vector", "i1", (self.dimensions,))])

    def keys_of(self, words: arrays.Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word key and the shape key of each word."""
        data = np.frombuffer(words.data, np.uint8)
        ends = words.starts + words.lengths
        shapes = np.minimum(words.lengths // 2, 7).astype(np.uint64)
        for offsets in (words.starts, np.maximum(ends - 2, words.starts), ends - 1):
            shapes = shapes << np.uint64(8) | _KINDS[data[offsets]]
        return words.hashes().view(np.int64), arrays.mix64(shapes).view(np.int64)

    def index_vectors(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices (always distinct) and signs of each key's two non-zero components."""
        hashes = arrays.mix64((keys ^ self.seed).view(np.uint64)).view(np.int64)
        first = (hashes >> 32) % self.dimensions
        second = (
            first + 1 + (hashes >> 2 & 0x3FFFFFFF) % (self.dimensions - 1)
        ) % self.dimensions
        signs = np.stack([hashes & 1, hashes >> 1 & 1]) * 2 - 1
        return np.stack([first, second]), signs.astype(np.int32)

    def vectors(self, keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Combine context and index vectors into quantised word vectors.

        Adding a word's own index vector distinguishes it from words with similar contexts.
        """
        dense_index = np.zeros(contexts.shape)
        for indices, signs in zip(*self.index_vectors(keys)):
            dense_index[np.arange(len(keys)), indices] = signs
        return np.rint(
            _l2_normalise(_l2_normalise(contexts) + _l2_normalise(dense_index))
            * _LENGTH
        ).astype(np.int8)


@dataclass(frozen=True)
class Lexicon:
    """An in-memory lookup table of word vectors, sorted by key."""

    space: VectorSpace
    keys: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, space: VectorSpace, entries: pa.Array) -> Lexicon:
        records = np.frombuffer(
            arrays.concat_texts(entries)[0], space.entry, len(entries)
        )
        keys, first_indices = np.unique(records["key"], return_index=True)
        return cls(space, keys, records["vector"][first_indices])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys present in this lexicon, and the indices of the matches."""
        indices = np.searchsorted(self.keys, keys)
        found = indices < len(self.keys)
        found[found] = self.keys[indices[found]] == keys[found]
        return found, indices[found]

    def look_up(self, keys: np.ndarray, extra_lexicon: Lexicon) -> np.ndarray:
        """Look up vectors in this lexicon and ``extra_lexicon``.

        Out-of-vocabulary words fall back to their index vector.
        """
        embeddings = np.zeros((len(keys), self.space.dimensions), np.int8)
        is_oov = np.ones(len(keys), bool)
        for lexicon in (self, extra_lexicon):
            found, indices = lexicon.find(keys)
            embeddings[found] = lexicon.vectors[indices]
            is_oov &= ~found
        embeddings[is_oov] = self.space.vectors(keys[is_oov], embeddings[is_oov])
        return embeddings / np.float32(_LENGTH)

    def pool(self, texts: pa.Array, entries: pa.ListArray) -> np.ndarray:
        """Return one feature row per text, using ``entries`` for words not in this lexicon.

        For both words and shapes, the features are the mean vector, its norm, and the mean cosine
        similarity of adjacent words. The last feature is the log word count. All features are zero
        for a text with no words.
        """
        slices = list(arrays.text_slices(texts, _SLICE_BYTES)) or [slice(0)]
        return np.concatenate(
            [self._pool(texts[chunk], entries[chunk]) for chunk in slices]
        )

    def _pool(self, texts: pa.Array, entries: pa.ListArray) -> np.ndarray:
        rare_lexicon = Lexicon.of(self.space, entries.flatten())
        words = arrays.Words.of(texts, arrays.NON_WHITESPACE_TABLE, lower=False)
        text_indices = arrays.expand_runs(words.counts)[0]
        has_next = words.remaining() > 1
        counts, features = np.maximum(words.counts, 1), []
        for keys, inverse in map(_unique_with_inverse, self.space.keys_of(words)):
            embeddings = self.look_up(keys, rare_lexicon)
            sums = np.zeros((len(texts), self.space.dimensions))
            similarity = np.zeros(len(inverse))
            for offset in range(0, len(inverse), _WORDS_AT_ONCE):
                vectors = embeddings.take(
                    inverse[offset : offset + _WORDS_AT_ONCE + 1], axis=0
                )
                dot_products = np.einsum("ij,ij->i", vectors[:-1], vectors[1:])
                similarity[offset : offset + len(dot_products)] = dot_products
                chunk_text_indices = text_indices[offset : offset + _WORDS_AT_ONCE]
                starts = np.flatnonzero(arrays.run_start_mask(chunk_text_indices))
                sums[chunk_text_indices[starts]] += np.add.reduceat(
                    vectors[: len(chunk_text_indices)], starts, dtype=float
                )
            means = sums / counts[:, None]
            similarity = (
                np.bincount(text_indices, similarity * has_next, len(texts)) / counts
            )
            features += [means, np.linalg.norm(means, axis=1), similarity]
        return np.column_stack([*features, np.log1p(words.counts)])


@dataclass(frozen=True)
class WordVectors:
    """A broadcast :class:`Lexicon` and an optional ``(key, entry)`` table of the rare words."""

    common: Broadcast
    rare: DataFrame | None

    def attach(self, texts: DataFrame) -> DataFrame:
        """Add each text's rare-word ``entries`` to ``texts(row, text)``, or null if it has none."""
        if self.rare is None:
            return texts.withColumn("entries", lit(None).cast("array<binary>"))
        keyed_texts = texts.select("row", "text")
        rare_keys = map_batches(
            keyed_texts, _rare_words, "row long, key long", self.common
        )
        matches_by_row = rare_keys.join(self.rare, "key").groupBy("row")
        return texts.join(
            matches_by_row.agg(collect_set("entry").alias("entries")), "row", "left"
        )


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network


def learn_word_vectors(
    docs: DataFrame, space: VectorSpace = VectorSpace()
) -> WordVectors:
    """Aggregate context vectors over the ``text`` column into a table on shared storage."""
    spark = docs.sparkSession
    texts = docs.select("text")
    scratch = Workspace(spark, "word-vectors")

    def learn_partition(part: int) -> DataFrame:
        partial_sums = map_batches(
            texts, _context_sums, "key long, n long, cells binary", space, part
        )
        sorted_sums = partial_sums.repartition("key").sortWithinPartitions("key")
        schema = "key long, octave int, entry binary"
        return scratch.table(map_batches(sorted_sums, _add_sums, schema, space))

    vectors_df = _union_all(map(learn_partition, range(space.passes)))
    # Broadcast whole log2 frequency buckets ("octave"), most frequent first, while they fit.
    capacity, max_rare_bucket = space.common_words, -1
    for bucket, num_words in sorted(
        vectors_df.groupBy("octave").count().collect(), reverse=True
    ):
        capacity -= num_words
        if capacity < 0:
            max_rare_bucket = bucket
            break
    is_rare = col("octave") <= max_rare_bucket
    entries = (
        vectors_df.filter(~is_rare).select("entry").toArrow()["entry"].combine_chunks()
    )
    rare_df = (
        vectors_df.filter(is_rare).select("key", "entry") if capacity < 0 else None
    )
    return WordVectors(
        spark.sparkContext.broadcast(Lexicon.of(space, entries)), rare_df
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    space: VectorSpace = VectorSpace(),
    max_examples: int = 20_000,
) -> QualityModel:
    """Train word vectors on ``docs(doc_id, text)`` and a classifier on ``labels(doc_id, quality)``.

    Labels other than 0 and 1 and labels with no matching document are ignored. If an id has
    several labels, the minimum is used. With no labels, every text scores 0.5.

    Args:
        max_examples: Maximum number of labelled documents used to fit the network on the driver,
            sampled using ``space.seed``.
    """
    vectors = learn_word_vectors(docs, space)
    valid_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").cast("int").alias("quality"))
    sample_df = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_df = sample_df.withColumn("row", xxhash64("doc_id", lit(space.seed)))
    sample_df = sample_df.orderBy("row", "doc_id").limit(max_examples)
    examples = deduplicate_by_doc_id(docs.select("doc_id", "text")).join(
        broadcast(sample_df), "doc_id"
    )
    schema = "row long, quality int, features array<double>"
    with workspace(docs.sparkSession, "quality-examples") as scratch:
        examples = vectors.attach(scratch.table(examples))
        pooled = scratch.table(
            map_batches(examples, _pool_examples, schema, vectors.common)
        )
        pooled = pooled.toArrow().sort_by("row")
    num_features = 2 * (space.dimensions + 2) + 1
    features = (
        pooled["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return QualityModel(
        vectors, train_network(features, pooled["quality"].to_numpy(), space.seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from ``text`` only.

    Null text is treated as empty, and an existing ``score`` column is overwritten. Identical texts
    get the same score, and empty input gives empty output. Each text is pooled in full, so memory
    use grows with its length. If the vocabulary is not fully broadcast, scores are computed
    eagerly and joined back on a 64-bit hash of ``text`` and, if present, ``doc_id``.
    """
    configure_session(docs.sparkSession)
    vectors = model.vectors
    common = model.vectors.common
    network = model.network

    @arrow_udf("double")
    def predict_proba(texts: pa.Array, entries: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(common.value.pool(texts, entries)))

    # Prevent predicate pushdown of a downstream filter from evaluating the UDF twice.
    predict_proba = predict_proba.asNondeterministic()
    if vectors.rare is None:
        return docs.withColumn(
            "score", predict_proba("text", lit(None).cast("array<binary>"))
        )

    # Include doc_id in the hash to spread duplicate texts across tasks and avoid skew.
    row_hash = xxhash64(
        *(column for column in ("doc_id", "text") if column in docs.columns)
    )
    texts = docs.select(row_hash.alias("row"), "text")
    passes = common.value.space.passes
    scratch = Workspace(docs.sparkSession, "quality-scores")

    def score_partition(part: int) -> DataFrame:
        partition_df = vectors.attach(texts.filter(pmod("row", lit(passes)) == part))
        return scratch.table(
            partition_df.select("row", predict_proba("text", "entries").alias("score"))
        )

    join_key = unused_column_name(docs)
    score_col = unused_column_name(docs) + "score"
    scores = (
        _union_all(map(score_partition, range(passes)))
        .groupBy("row")
        .min("score")
        .toDF(join_key, score_col)
    )
    scored_df = docs.withColumn(join_key, row_hash).join(scores, join_key, "left")
    return scored_df.withColumn("score", col(score_col)).drop(join_key, score_col)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the index of each input key among them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _to_binary_array(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialise ``records`` into binary values, with ``counts[i]`` records in value ``i``."""
    offsets = (arrays.counts_to_offsets(counts) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _context_sums(
    batches: arrays.Batches, space: VectorSpace, part: int
) -> Iterator[list]:
    """Yield partial counts and context sums for the keys in ``part``, about every million words."""
    buffer, num_words = [], 0
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        words = arrays.Words.of(batch["text"], arrays.NON_WHITESPACE_TABLE, lower=False)
        has_next = words.remaining() > 1
        buffer += [(keys, has_next) for keys in space.keys_of(words)]
        num_words += len(has_next)
        if num_words >= _WORDS_PER_AGGREGATION:
            yield _sum_neighbours(*map(np.concatenate, zip(*buffer)), space, part)
            buffer, num_words = [], 0
    if num_words:
        yield _sum_neighbours(*map(np.concatenate, zip(*buffer)), space, part)


def _sum_neighbours(
    keys: np.ndarray, has_next: np.ndarray, space: VectorSpace, part: int
) -> list:
    """Sum neighbours' index vectors per key, rotating left and right ones in opposite directions."""
    keys, inverse = _unique_with_inverse(keys)
    (indices, signs), num_dims = space.index_vectors(keys), space.dimensions
    bigram_starts = np.flatnonzero(has_next)
    left = inverse[bigram_starts]
    right = inverse[bigram_starts + 1]
    in_partition = keys % space.passes == part
    output_rows = np.cumsum(in_partition) - 1
    num_keys = int(in_partition.sum())
    sums = np.zeros(num_keys * num_dims, np.int32)
    for shift, target, neighbour in ((1, left, right), (-1, right, left)):
        selected = np.flatnonzero(in_partition[target])
        target = output_rows[target[selected]] * num_dims
        neighbour = neighbour[selected]
        for index, sign in zip((indices + shift) % num_dims, signs):
            np.add.at(sums, target + index[neighbour], sign[neighbour])
    nonzero = np.flatnonzero(sums)
    sparse_entries = np.empty(len(nonzero), _SPARSE_ENTRY_DTYPE)
    sparse_entries["place"], sparse_entries["sum"] = nonzero % num_dims, sums[nonzero]
    entry_counts = np.bincount(nonzero // num_dims, minlength=num_keys)
    return [
        keys[in_partition],
        np.bincount(inverse)[in_partition],
        _to_binary_array(sparse_entries, entry_counts),
    ]


def _add_sums(batches: arrays.Batches, space: VectorSpace) -> Iterator[list]:
    """Merge partial sums, sorted by key, into final vectors.

    Only the running total of the last key is carried between batches.
    """
    keys = np.zeros(0, np.int64)
    totals = np.zeros((0, space.dimensions + 1), np.int64)
    for batch in filter(len, batches):
        data, offsets = arrays.concat_texts(batch["cells"])
        sparse_entries = np.frombuffer(
            data, _SPARSE_ENTRY_DTYPE, offsets[-1] // _SPARSE_ENTRY_DTYPE.itemsize
        )
        sums = np.zeros((len(batch), space.dimensions + 1), np.int64)
        sums[
            arrays.expand_runs(np.diff(offsets) // _SPARSE_ENTRY_DTYPE.itemsize)[0],
            sparse_entries["place"],
        ] = sparse_entries["sum"]
        sums[:, -1] = batch["n"].to_numpy()
        keys = np.concatenate([keys[-1:], batch["key"].to_numpy()])
        starts = np.flatnonzero(arrays.run_start_mask(keys))
        keys = keys[starts]
        totals = np.add.reduceat(np.concatenate([totals[-1:], sums]), starts)
        yield _encode_entries(keys[:-1], totals[:-1], space)
    yield _encode_entries(keys[-1:], totals[-1:], space)


def _encode_entries(keys: np.ndarray, totals: np.ndarray, space: VectorSpace) -> list:
    records = np.empty(len(keys), space.entry)
    records["key"], records["vector"] = keys, space.vectors(keys, totals[:, :-1])
    return [
        keys,
        np.log2(totals[:, -1]).astype(np.int32),
        _to_binary_array(records, np.ones_like(keys)),
    ]


def _rare_words(batches: arrays.Batches, common: Broadcast) -> Iterator[list]:
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        words = arrays.Words.of(batch["text"], arrays.NON_WHITESPACE_TABLE, lower=False)
        text_indices = arrays.expand_runs(words.counts)[0]
        for keys, inverse in map(
            _unique_with_inverse, common.value.space.keys_of(words)
        ):
            is_rare = ~common.value.find(keys)[0][inverse]
            text_idx, key_idx = np.divmod(
                np.unique(text_indices[is_rare] * len(keys) + inverse[is_rare]),
                len(keys),
            )
            yield [batch["row"].to_numpy()[text_idx], keys[key_idx]]


def _pool_examples(batches: arrays.Batches, common: Broadcast) -> Iterator[list]:
    for batch in batches:
        features = common.value.pool(batch["text"], batch["entries"])
        feature_lists = arrays.list_array(
            np.full(len(features), features.shape[1]), features.ravel()
        )
        yield [batch["row"], batch["quality"], feature_lists]
