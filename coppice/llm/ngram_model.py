"""Train and apply a trigram language model that is sharded across the cluster.

The model is unpruned and grows with the corpus, so it is never broadcast; the n-grams are shuffled
to it instead. Texts are stored as blocks of word ids. Each block deduplicates and packs its n-grams
and sends each one to the shard that owns its last two words. The shard's trie returns a score, and
the block sums the scores by document. Frequent words and passages are thus aggregated before any
shuffle. During training, the same rows carry the counts used to build the tries. To avoid skew,
word pairs too frequent for one shard are counted up front and their n-grams are partitioned by all
three words. With many shards, messages go through the relays in :mod:`coppice.llm.ngram_routes`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    when,
)

from coppice.llm import arrays
from coppice.llm.arrays import Batches
from coppice.llm.ngram_routes import (
    FAN_OUT,
    MESSAGES_SCHEMA,
    ShardRouter,
    decode_message,
    encode_messages,
)
from coppice.llm.ngram_trie import (
    CommonPairs,
    Trie,
    Unigrams,
    build_trie,
    distinct_ngrams,
    pair_keys,
)
from coppice.llm.runtime import (
    Workspace,
    map_batches,
    delete_owned_folder,
    workspace,
    write_table,
)
from coppice.operators.ordered import with_row_number
from coppice.session import checkpoint
from coppice.sources import files
from coppice.sources.frames import create_empty_df

_DOCUMENTS_SCHEMA = (
    "block long, doc_ids array<long>, learn array<boolean>, lengths array<int>"
)
_WORD_BLOCKS_SCHEMA = (
    f"{_DOCUMENTS_SCHEMA}, codes binary, words array<long>, counts array<int>"
)
_ID_BLOCKS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, ids binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Hash of the end-of-text token, which also serves as the start-of-text token.
_END_TOKEN = 0
_SLICE_BYTES = 1 << 20
_BLOCK_TOKENS = 1_000_000
_SHARD_TOKENS = 750_000
# Common pairs are sent to every task, so cap them at 1 MiB. They affect partitioning, not scores.
_MAX_COMMON_PAIRS = 1 << 16
_PAIR_COUNTS_SCHEMA = "pair long, n long"
_QUERY_BATCH_SIZE = 1 << 15
_SCORE_UNIT = 1 / 1024


@dataclass(frozen=True)
class NgramModel:
    """A model stored in ``folder`` as a vocabulary table, one trie per shard, and a manifest."""

    spark: SparkSession
    folder: str
    unigrams: Unigrams
    common: CommonPairs
    shards: int
    fan_out: int = FAN_OUT

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, fan_out: int = FAN_OUT
    ) -> NgramModel:
        manifest = json.loads(files.read_bytes(spark, f"{folder}/model.json"))
        steps = {
            name: np.array(manifest["unigrams"][name])
            for name in ("first_ids", "step_counts")
        }
        unigrams = Unigrams(**manifest["unigrams"] | steps)
        common = manifest.get("common_pairs", ())
        return cls(
            spark, folder, unigrams, CommonPairs.of(common), manifest["shards"], fan_out
        )

    @property
    def vocabulary(self) -> DataFrame:
        """The vocabulary table, with columns ``word`` (a 64-bit hash), ``n`` and ``id``."""
        return _read_vocabulary(self.spark, self.folder)

    @property
    def routes(self) -> ShardRouter:
        return ShardRouter(self.shards, self.common, self.fan_out)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents. See :func:`train_and_score` for the output columns."""
        with workspace(self.spark, "ngram-scores") as work:
            with workspace(self.spark, "ngram-words") as scratch:
                blocks = _build_word_blocks(docs, lit(False), scratch)
                blocks = _build_id_blocks(
                    blocks, self.vocabulary, self.unigrams.size, scratch, work
                )
            responses, index_maps = self._exchange(
                blocks, self._shard_rows("tries"), work
            )
            return self._add_up(blocks, work.table(responses, packed=True), index_maps)

    def _train(self, blocks: DataFrame, work: Workspace) -> DataFrame:
        """Build the tries and score ``blocks`` in one exchange, then delete the shard responses."""
        rows, index_maps = self._exchange(blocks, None, work)
        kind = when(col("block").isNull(), "tries").otherwise("answers")
        rows = rows.withColumn("kind", kind)
        write_table(rows, f"{self.folder}/shards", packed=True, partition_by=["kind"])
        scores = self._add_up(blocks, self._shard_rows("answers"), index_maps)
        delete_owned_folder(self.spark, self._part("answers"))
        manifest = {
            "unigrams": asdict(self.unigrams),
            "common_pairs": np.column_stack([self.common.keys, self.common.counts]),
            "shards": self.shards,
        }
        content = json.dumps(manifest, default=np.ndarray.tolist).encode()
        files.write_bytes(self.spark, f"{self.folder}/model.json", content)
        return scores

    def _part(self, kind: str) -> str:
        return f"{self.folder}/shards/kind={kind}"

    def _shard_rows(self, kind: str) -> DataFrame:
        if not files.exists(self.spark, self._part(kind)):
            return create_empty_df(self.spark, MESSAGES_SCHEMA)
        return self.spark.read.schema(MESSAGES_SCHEMA).parquet(self._part(kind))

    def _exchange(
        self, blocks: DataFrame, tries: DataFrame | None, work: Workspace
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return shard responses and relay index maps. Rows with a null ``block`` hold tries."""
        router, train = self.routes, tries is None
        requests = map_batches(blocks, _ask, MESSAGES_SCHEMA, self.unigrams, router)
        requests, index_maps = router.forward(requests, work)
        sorted_rows = router.deliver(requests if train else requests.union(tries))
        return (
            map_batches(
                sorted_rows, _answer, MESSAGES_SCHEMA, self.unigrams, self.common, train
            ),
            index_maps,
        )

    def _add_up(
        self, blocks: DataFrame, responses: DataFrame, index_maps: list[DataFrame]
    ) -> DataFrame:
        sorted_payloads = sort_array(collect_list(struct("shard", "payload")))[
            "payload"
        ]
        by_block = (
            self.routes.back(responses, index_maps)
            .repartition("block")
            .groupBy("block")
        )
        joined = blocks.join(by_block.agg(sorted_payloads.alias("answers")), "block")
        return checkpoint(
            map_batches(joined, _sum_scores, _SCORES_SCHEMA, self.unigrams, self.routes)
        )


def train_and_score(
    docs: DataFrame,
    train_filter: Column,
    folder: str,
    prior: float = 2_000.0,
    crowd: int = _SHARD_TOKENS // 16,
    shard_tokens: int = _SHARD_TOKENS,
    fan_out: int = FAN_OUT,
) -> tuple[NgramModel, DataFrame]:
    """Train on the rows of ``docs(doc_id, text)`` that match ``train_filter``, and score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended; a null text
    yields only the end token. Rows where ``train_filter`` is null are excluded from training.
    Duplicate rows and rows with a null id are counted and scored like any other, and extra columns
    are ignored. With no training rows, every score is 0. A long text is never split across blocks,
    and a block takes about 100 bytes of memory per token.

    Args:
        folder: A new output folder for the model.
        prior: Smoothing strength: the number of observations of a context that carry the same
            weight as the next lower order.
        crowd: Approximate count at which a word pair is treated as skewed and spread across all
            shards. Does not affect scores.
        shard_tokens: Target number of corpus tokens per shard. Does not affect scores.
        fan_out: Maximum number of messages a block or relay sends. Does not affect scores.

    Returns:
        The model, and one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
        in training), ``base_score`` (log10 probability under add-one unigrams) and ``score``
        (under the trigram model).
    """
    spark = docs.sparkSession
    folder = folder.rstrip("/")
    with workspace(spark, "ngram-scores") as work:
        with workspace(spark, "ngram-words") as scratch:
            blocks = _build_word_blocks(docs, train_filter, scratch)
            write_table(_assign_word_ids(blocks, scratch), f"{folder}/vocabulary")
            vocabulary = _read_vocabulary(spark, folder)
            unigrams = _unigrams(vocabulary, prior)
            blocks = _build_id_blocks(blocks, vocabulary, unigrams.size, scratch, work)
        n_tokens = blocks.select(explode("lengths")).agg(F.sum("col")).first()[0] or 0
        n_shards = max(
            math.ceil(n_tokens / shard_tokens), spark.sparkContext.defaultParallelism
        )
        model = NgramModel(
            spark,
            folder,
            unigrams,
            _find_common_pairs(blocks, crowd),
            n_shards,
            fan_out,
        )
        return model, model._train(blocks, work)


def _read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("word long, n long, id long").parquet(
        f"{folder}/vocabulary"
    )


def _build_word_blocks(
    docs: DataFrame, train_filter: Column, work: Workspace
) -> DataFrame:
    rows = docs.select(
        col("doc_id").cast("long"), "text", train_filter.eqNullSafe(True).alias("learn")
    )
    return work.table(map_batches(rows, _cut_blocks, _WORD_BLOCKS_SCHEMA), packed=True)


def _assign_word_ids(blocks: DataFrame, work: Workspace) -> DataFrame:
    """Assign dense ids by descending frequency, so tries stay small and ids determine counts."""
    block_counts = (
        blocks.select(inline(arrays_zip("words", "counts")))
        .toDF("word", "n")
        .filter("n > 0")
    )
    totals = work.table(block_counts.groupBy("word").agg((-F.sum("n")).alias("rarity")))
    ranked = with_row_number(totals, [], ["rarity", "word"], "place")
    return ranked.selectExpr("word", "-rarity AS n", "place - 1 AS id")


def _unigrams(vocabulary: DataFrame, prior: float) -> Unigrams:
    end_id_expr = F.max(when(col("word") == _END_TOKEN, col("id")))
    steps = vocabulary.groupBy("n").agg(F.min("id"), count("*"), end_id_expr).collect()
    steps.sort(reverse=True)
    vocab_size = sum(step[2] for step in steps)
    n_tokens = sum(step[0] * step[2] for step in steps)
    if vocab_size >= 1 << 32:
        raise ValueError("word ids have 32 bits")
    first_ids = np.array([step[1] for step in steps] + [vocab_size])
    counts = np.array([step[0] for step in steps] + [0])
    end_id = next((step[3] for step in steps if step[3] is not None), vocab_size)
    return Unigrams(first_ids, counts, vocab_size, n_tokens, end_id, prior)


def _find_common_pairs(blocks: DataFrame, crowd: int) -> CommonPairs:
    """Select the top pairs from per-block candidates, then count them over all training text."""
    min_count = min(crowd, math.ceil(_BLOCK_TOKENS / _MAX_COMMON_PAIRS))
    candidates = map_batches(
        blocks.select("ids"), _frequent_pairs, _PAIR_COUNTS_SCHEMA, min_count
    )
    totals = (
        candidates.groupBy("pair").agg(F.sum("n").alias("n")).filter(col("n") >= crowd)
    )
    top_pairs = CommonPairs.of(
        totals.orderBy(desc("n"), "pair").take(_MAX_COMMON_PAIRS)
    )
    if not len(top_pairs.keys):
        return top_pairs
    partial_counts = map_batches(blocks, _count_pairs, _PAIR_COUNTS_SCHEMA, top_pairs)
    return CommonPairs.of(partial_counts.groupBy("pair").sum("n").collect())


def _build_id_blocks(
    blocks: DataFrame,
    vocabulary: DataFrame,
    unknown: int,
    scratch: Workspace,
    work: Workspace,
) -> DataFrame:
    """Map block-local dictionary codes to vocabulary ids, looking up each word once per block."""
    slots = blocks.select("block", posexplode("words").alias("slot", "word"))
    matches = slots.join(
        vocabulary.select("word", "id").hint("shuffle_hash"), "word"
    ).select(
        "block", (shiftleft(col("slot").cast("long"), 32) + col("id")).alias("found")
    )
    by_block = matches.repartition("block").groupBy("block")
    ids = scratch.table(by_block.agg(collect_list("found").alias("found")), packed=True)
    joined = blocks.drop("words", "counts").join(ids, "block", "left")
    return work.table(
        map_batches(joined, _translate, _ID_BLOCKS_SCHEMA, unknown), packed=True
    )


def _cut_blocks(batches: Batches) -> Iterator[list]:
    def build_block(block_index: int, chunks: list[tuple]) -> list:
        doc_ids, is_training, lengths, tokens = (
            pa.concat_arrays(column) for column in zip(*chunks)
        )
        encoded = tokens.dictionary_encode()
        codes = encoded.indices.to_numpy()
        words = encoded.dictionary
        train_mask = np.repeat(
            is_training.to_numpy(zero_copy_only=False), lengths.to_numpy()
        )
        counts = np.bincount(codes[train_mask], minlength=len(words)).astype(np.int32)
        list_columns = [
            arrays.list_array([len(v)], v)
            for v in (doc_ids, is_training, lengths, words, counts)
        ]
        block_id = TaskContext.get().partitionId() << 32 | block_index
        return [[block_id], *list_columns[:3], [arrays.pack(codes)], *list_columns[3:]]

    chunks, n_buffered, block_index = [], 0, 0
    for batch in arrays.split_batches(batches, _SLICE_BYTES):
        words = arrays.Words.of(batch["text"], arrays.NON_WHITESPACE_TABLE)
        tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN)
        lengths = pa.array(words.counts + 1, pa.int32())
        chunks.append((batch["doc_id"], batch["learn"], lengths, pa.array(tokens)))
        n_buffered += len(tokens)
        if n_buffered >= _BLOCK_TOKENS:
            yield build_block(block_index, chunks)
            chunks, n_buffered, block_index = [], 0, block_index + 1
    if chunks:
        yield build_block(block_index, chunks)


def _iter_single_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _translate(batches: Batches, unknown: int) -> Iterator[list]:
    for row in _iter_single_rows(batches):
        codes = arrays.unpack(row["codes"][0].as_py(), np.int32)
        matches = row["found"].flatten().to_numpy()
        ids = np.full(codes.max() + 1, unknown, np.uint32)
        ids[matches >> 32] = matches & 0xFFFFFFFF
        yield [*row.columns[:4], [arrays.pack(ids[codes])]]


def _training_mask(row: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the block's training tokens."""
    is_training = row["learn"].flatten().to_numpy(zero_copy_only=False)
    return np.repeat(is_training, row["lengths"].flatten().to_numpy())


def _frequent_pairs(batches: Batches, least: int) -> Iterator[list]:
    for row in _iter_single_rows(batches):
        ids = arrays.unpack(row["ids"][0].as_py(), np.uint32)
        pairs, counts = np.unique(pair_keys(np.roll(ids, 1), ids), return_counts=True)
        yield [pairs[counts >= least], counts[counts >= least]]


def _count_pairs(batches: Batches, pairs: CommonPairs) -> Iterator[list]:
    counts = np.zeros(len(pairs.keys), np.int64)
    for row in _iter_single_rows(batches):
        ids = arrays.unpack(row["ids"][0].as_py(), np.uint32)
        train_mask = _training_mask(row)
        _, pair_indices = pairs.find(np.roll(ids, 1)[train_mask], ids[train_mask])
        counts += np.bincount(pair_indices, minlength=len(counts))
    yield [pairs.keys, counts]


def _extract_block_ngrams(
    row: pa.RecordBatch, unigrams: Unigrams, routes: ShardRouter
) -> tuple:
    """Return a block's ids, distinct n-grams, per-token n-gram indices and receiver assignments."""
    ids = arrays.unpack(row["ids"][0].as_py(), np.uint32)
    prev_ids = np.roll(ids, 1)
    prev2_ids = np.roll(ids, 2)
    # The previous text's end token acts as the start token, so mask any context before it.
    prev2_ids[prev_ids == unigrams.end_id] = unigrams.size
    ngrams, ngram_indices = distinct_ngrams(prev_ids, ids, prev2_ids)
    return ids, ngrams, ngram_indices, routes.deal(ngrams, row["block"][0].as_py())


def _ask(batches: Batches, unigrams: Unigrams, routes: ShardRouter) -> Iterator[list]:
    for row in _iter_single_rows(batches):
        _, ngrams, ngram_indices, assignments = _extract_block_ngrams(
            row, unigrams, routes
        )
        ngrams["n"] = np.bincount(
            ngram_indices[_training_mask(row)], minlength=len(ngrams)
        )
        yield encode_messages(ngrams, assignments, row["block"][0].as_py())


def _answer(
    batches: Batches, unigrams: Unigrams, common: CommonPairs, train: bool
) -> Iterator[list]:
    """Build or load each shard's trie, and score every block's n-grams in request order."""
    for shard, rows in arrays.group_sorted_rows(batches):
        stored_trie, requests = None, {}
        for block, payload in rows:
            if block is None:
                stored_trie = payload
            else:
                requests[block] = decode_message(payload)
        if not requests:
            continue
        blocks, ends = list(requests), np.cumsum(
            [len(request) for request in requests.values()]
        )
        ngrams = np.concatenate([requests.pop(block) for block in blocks])
        trie_bytes = stored_trie or build_trie(
            ngrams.compress(ngrams["n"] > 0), unigrams, common
        )
        if train:
            yield [[shard], [None], [trie_bytes]]
        trie = Trie.mapped(trie_bytes, unigrams, common)
        chunks = np.split(
            ngrams, range(_QUERY_BATCH_SIZE, len(ngrams), _QUERY_BATCH_SIZE)
        )
        scores = np.concatenate([trie.scores(chunk) for chunk in chunks])
        responses = np.split(np.rint(scores / _SCORE_UNIT).astype(np.int16), ends[:-1])
        yield [
            [shard] * len(blocks),
            blocks,
            [arrays.pack(response) for response in responses],
        ]


def _sum_scores(
    batches: Batches, unigrams: Unigrams, routes: ShardRouter
) -> Iterator[list]:
    for row in _iter_single_rows(batches):
        ids, ngrams, ngram_indices, assignments = _extract_block_ngrams(
            row, unigrams, routes
        )
        scores = np.empty(len(ngrams))
        for (_, indices), response in zip(
            assignments, row["answers"][0].as_py(), strict=True
        ):
            scores[indices] = arrays.unpack(response, np.int16) * _SCORE_UNIT
        lengths = row["lengths"].flatten()
        starts = arrays.counts_to_offsets(lengths.to_numpy())[:-1]
        base_scores = np.log10(unigrams.probabilities(ngrams["w"]))
        terms = (
            (ids != unigrams.size).astype(np.int64),
            base_scores[ngram_indices],
            scores[ngram_indices],
        )
        sums = [np.add.reduceat(term, starts) for term in terms]
        yield [row["doc_ids"].flatten(), lengths.cast(pa.int64()), *sums]
