"""Route n-grams from text blocks to their shards, and scores back, with bounded fan-out.

If every block sent to every shard, the message count would grow quadratically with the corpus, and
a common trigram would reach its shard once per block. Instead, each sender has at most ``fan_out``
receivers. When there are more shards than that, the receivers are relays: each serves a range of
shards for a subset of the senders, sums the counts of duplicate n-grams, and forwards them to
narrower ranges. Every hop has about as many receivers as there are shards, so a relay is no larger
than a shard.

Each relay stores index maps from incoming to outgoing n-gram positions, so scores can be routed
back without resending the n-grams.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from coppice.llm import arrays
from coppice.llm.arrays import Batches
from coppice.llm.ngram_trie import NGRAM_DTYPE, CommonPairs, distinct_ngrams
from coppice.llm.runtime import Workspace, map_batches

# ``block`` identifies the requester and ``shard`` the responder; either may be a relay.
MESSAGES_SCHEMA = "shard int, block long, payload binary"
FAN_OUT = 256

ReceiverAssignments = list[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class ShardRouter:
    """Hash-partitions n-grams into shards and routes them there through relays."""

    shards: int
    common: CommonPairs
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def spans(self) -> list[int]:
        """The number of shards per receiver at each hop. The final receivers are the shards."""
        n_hops = next(n for n in itertools.count(1) if self.fan_out**n >= self.shards)
        base = next(base for base in itertools.count(1) if base**n_hops >= self.shards)
        return [base**remaining_hops for remaining_hops in reversed(range(n_hops))]

    def deal(
        self, ngrams: np.ndarray, sender: int, hop: int = 0
    ) -> ReceiverAssignments:
        """Partition a sender's n-grams into ``(receiver, indices)`` pairs, sorted by receiver."""
        hashes = arrays.mix64(
            ngrams["u"].astype(np.uint64) * arrays.GOLDEN_RATIO_64 + ngrams["w"]
        )
        skewed_rows, _ = self.common.find(ngrams["u"], ngrams["w"])
        hashes[skewed_rows] = arrays.mix64(
            hashes[skewed_rows] + ngrams["v"][skewed_rows]
        )
        span = self.spans[hop]
        relay_offset = int(arrays.mix64(np.array([sender], np.uint64))[0]) % span
        ranges = arrays.deal(
            hashes % np.uint64(self.shards) // np.uint64(span), self.shards
        )
        return [
            (range_index * span + relay_offset, indices)
            for range_index, indices in ranges
        ]

    def forward(
        self, requests: DataFrame, work: Workspace
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Relay block requests; return the requests for the shards and each hop's index maps."""
        index_maps = []
        for hop in range(len(self.spans) - 1):
            sorted_rows = self._gather(requests, hop, "shard", "block")
            relayed = map_batches(
                sorted_rows, _relay, f"{MESSAGES_SCHEMA}, kind string", self, hop + 1
            )
            stored = work.table(relayed, packed=True, partition_by=["kind"])
            requests = stored.filter("kind = 'onward'").drop("kind")
            index_maps.append(stored.filter("kind = 'note'").drop("kind"))
        return requests, index_maps

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Repartition messages by shard and sort each shard's messages by sender."""
        return self._gather(messages, -1, "shard", "block")

    def back(self, responses: DataFrame, index_maps: list[DataFrame]) -> DataFrame:
        """Route shard responses back through the relays to match the blocks' original requests."""
        for hop, hop_maps in reversed(list(enumerate(index_maps))):
            relay_responses = responses.selectExpr(
                "int(block) AS relay",
                "false AS is_note",
                "bigint(shard) AS peer",
                "payload",
            )
            rows = relay_responses.union(
                hop_maps.select("shard", lit(True), "block", "payload")
            )
            sorted_rows = self._gather(rows, hop, "relay", "is_note", "peer")
            responses = map_batches(sorted_rows, _reply, MESSAGES_SCHEMA)
        return responses

    def _gather(
        self, rows: DataFrame, hop: int, receiver_col: str, *sort_cols: str
    ) -> DataFrame:
        span = self.spans[hop]
        n_receivers = math.ceil(self.shards / span) * span
        return rows.repartitionById(n_receivers, receiver_col).sortWithinPartitions(
            receiver_col, *sort_cols
        )


def encode_messages(
    ngrams: np.ndarray, assignments: ReceiverAssignments, sender: int
) -> list:
    """Encode ``ngrams``, which must be sorted by trie path, as ``MESSAGES_SCHEMA`` columns."""
    payloads = []
    for _, indices in assignments:
        chunk = ngrams.take(indices)
        chunk["u"] = np.diff(chunk["u"], prepend=0)
        payloads.append(arrays.pack(chunk))
    return [
        [receiver for receiver, _ in assignments],
        [sender] * len(assignments),
        payloads,
    ]


def decode_message(payload: bytes) -> np.ndarray:
    ngrams = arrays.unpack(payload, NGRAM_DTYPE)
    ngrams["u"] = np.cumsum(ngrams["u"])
    return ngrams


def _relay(batches: Batches, routes: ShardRouter, next_hop: int) -> Iterator[list]:
    for relay, rows in arrays.group_sorted_rows(batches):
        requests = {sender: decode_message(payload) for sender, payload in rows}
        senders, ends = list(requests), np.cumsum(
            [len(request) for request in requests.values()]
        )
        incoming = np.concatenate([requests.pop(sender) for sender in senders])
        ngrams, ngram_indices = distinct_ngrams(
            incoming["u"], incoming["w"], incoming["v"]
        )
        ngrams["n"] = np.bincount(ngram_indices, incoming["n"], len(ngrams))
        assignments = routes.deal(ngrams, relay, next_hop)
        yield [
            *encode_messages(ngrams, assignments, relay),
            ["onward"] * len(assignments),
        ]
        out_positions = np.empty(len(ngrams), np.int32)
        out_positions[np.concatenate([indices for _, indices in assignments])] = (
            np.arange(len(ngrams))
        )
        index_maps = [
            arrays.pack(index_map)
            for index_map in np.split(out_positions[ngram_indices], ends[:-1])
        ]
        yield [[relay] * len(senders), senders, index_maps, ["note"] * len(senders)]


def _reply(batches: Batches) -> Iterator[list]:
    """Map scores back to senders. Each relay expects responses in request order, then index maps."""
    for relay, rows in arrays.group_sorted_rows(batches):
        rows = list(rows)
        responses = [
            arrays.unpack(payload, np.int16)
            for is_map, _, payload in rows
            if not is_map
        ]
        scores, map_rows = np.concatenate(responses), rows[len(responses) :]
        payloads = [
            arrays.pack(scores[arrays.unpack(index_map, np.int32)])
            for _, _, index_map in map_rows
        ]
        yield [[relay] * len(map_rows), [sender for _, sender, _ in map_rows], payloads]
