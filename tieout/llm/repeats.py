"""Exact substring deduplication: remove passages that occur more than once in a corpus, using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so every window contains a complete block. The
blocks form an index that is probed with every n-gram of the same length. A probe that matches a block at any position
other than its own is an anchor. Each anchor is extended by sliding a window over it one word at a time, and a window
is confirmed if another anchor extends to an identical one. Confirmed windows are merged into maximal exact repeats.
Extending against a single copy of the block is not enough: two other copies may keep matching where that one diverges.

Documents are partitioned into shards and hashes into buckets, both of bounded size. Hashes are packed into rows
(packets), and a shard sends each hash at most twice, so even a passage found in a third of all documents does not
create a hot key. Each shard or bucket has a fixed maximum fan-out. Beyond it, packets are routed through relays that
merge and split them, which keeps the packet count linear in the corpus size. Responses contain hashes rather than
positions, so no step depends on row order and any task can safely be retried.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tieout.llm.batches import (
    Words,
    to_string_array,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    mix_hash64,
)
from tieout.llm.frames import null_to_empty
from tieout.sizing import shuffle_partitions, task_count

SHARD_BYTES = 2 << 20
# With a larger fan-out, the per-row overhead would exceed the size of the hashes a shard sends.
FAN_OUT = 1 << 15
_SHARDS_PER_BUCKET, _SHARDS_PER_TASK = 4, 16
_PACKET_SCHEMA = "node int, addresses binary, senders binary, hashes binary"
_REPORT_SCHEMA = "copies long, n_words long, n_removed long, repeats array<struct<start:long,end:long>>, kept string"


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs elsewhere, even in the same document.

    Words are split on ASCII whitespace and compared without normalization. Every occurrence of a repeated passage is
    removed, so no tie-breaking is needed. The result has one row per input row, with ``key``, ``n_words``,
    ``n_removed``, ``repeats`` (word ranges) and ``kept`` (the remaining words joined by single spaces). A null text has
    no words. Keys may be null or non-unique, and duplicate rows count as repeats. Empty input gives empty output. Other
    columns are ignored.

    Windows are compared by 64-bit hash within buckets chosen by a second hash. Bucket size does not grow with the
    corpus, so the probability of a false match for a window stays below one in 10**12 at any scale.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    spark = docs.sparkSession
    rows, corpus_bytes = _cap_duplicate_rows(
        docs.select(F.col(key).alias("id"), null_to_empty(text).alias("text"))
    )
    shard_count = max(ceil(corpus_bytes / shard_bytes), shuffle_partitions(spark))
    num_partitions = task_count(
        spark, max(shard_count / _SHARDS_PER_TASK, shuffle_partitions(spark))
    )
    search = _RepeatSearch(
        window, ceil(shard_count / _SHARDS_PER_BUCKET), _spans(shard_count, fan_out)
    )

    def partition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)

    def route(packets: DataFrame, router: _HashRouter) -> GroupedData:
        for span in router.spans[1:]:
            packets = partition_and_group(packets, "node").applyInArrow(
                router.relay(span), _PACKET_SCHEMA
            )
        return partition_and_group(packets, "node")

    def find_repeated_hashes(packets: DataFrame, router: _HashRouter) -> GroupedData:
        return route(
            route(packets, router).applyInArrow(
                lambda bucket: router.answer(bucket), _PACKET_SCHEMA
            ),
            router,
        )

    shards = partition_and_group(
        rows.withColumn(
            "shard", F.pmod(F.xxhash64("id", "text"), F.lit(shard_count)).cast("int")
        ),
        "shard",
    )
    anchors = find_repeated_hashes(
        shards.applyInArrow(
            lambda shard: search.blocks_and_probes(shard), _PACKET_SCHEMA
        ),
        search.anchor_post,
    )
    candidates = shards.cogroup(anchors).applyInArrow(
        lambda left, right: search.extend(left, right), _PACKET_SCHEMA
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {_REPORT_SCHEMA}"
    report = shards.cogroup(
        find_repeated_hashes(candidates, search.window_post)
    ).applyInArrow(lambda left, right: search.cut(left, right), schema)
    exploded = report.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded.drop("copies").withColumnRenamed("id", key)


def _cap_duplicate_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """Collapse identical rows to at most two, weighted by ``copies``, and return them with their estimated byte size.

    Rows with the same id and text would skew a single shard, and two are enough to detect the repeat.
    """
    row_counts = rows.groupBy(
        F.xxhash64("id", "text"), (F.octet_length("text") + 16).alias("size")
    ).count()
    total_bytes, max_copies = row_counts.agg(F.sum("size"), F.max("count")).first()
    if (max_copies or 0) <= 2:
        return rows.withColumn("copies", F.lit(1).cast("long")), total_bytes or 0
    copy_counts = F.expr("explode(array_remove(array(1L, count - 1), 0L))")
    return (
        rows.groupBy("id", "text")
        .count()
        .select("id", "text", copy_counts.alias("copies")),
        total_bytes,
    )


def _spans(num_nodes: int, fan_out: int) -> list[int]:
    """Return, for each routing hop, the number of possible destination nodes that remain after it."""
    if fan_out < 2:
        raise ValueError(f"a node has to write to at least two others, not {fan_out}")
    num_hops = next(hops for hops in count(1) if fan_out**hops >= num_nodes)
    return [
        min(ceil(num_nodes ** (1 / num_hops)), fan_out) ** hop
        for hop in reversed(range(num_hops))
    ]


@dataclass(frozen=True)
class _HashRouter:
    """Routes hashes between shards and buckets. An n-gram's first hash selects the bucket; its second is the payload.

    Each packet goes to one ``node`` and holds a destination address and a sender id for every hash. A shard's sender id
    is twice its shard id, plus one if the hash is indexed.
    """

    buckets: int
    spans: list[int]
    dtype: type

    def send(self, shard_id: int, ngram_hashes: np.ndarray, indexed: bool) -> pa.Table:
        """Build the packets that route n-gram hashes to their buckets, keeping at most two copies of each."""
        buckets, hashes = self._address(ngram_hashes)
        order = np.argsort(buckets << 32 | hashes.astype(np.uint32))
        buckets, hashes = buckets[order], hashes[order]
        is_duplicate = (buckets[1:] == buckets[:-1]) & (hashes[1:] == hashes[:-1])
        keep = np.ones(len(order), bool)
        keep[2:] = ~(is_duplicate[1:] & is_duplicate[:-1])
        return self._pack(
            shard_id,
            self.spans[0],
            buckets[keep],
            np.full(keep.sum(), 2 * shard_id + indexed),
            hashes[keep],
        )

    def relay(self, span: int) -> Callable[[pa.Table], pa.Table]:
        """Return a function that forwards a node's in-transit packets to their next hop."""
        return lambda packets: self._pack(
            packets["node"][0].as_py(), span, *self._unpack(packets)
        )

    def answer(self, packets: pa.Table) -> pa.Table:
        """Process one bucket, returning to each shard its hashes that are indexed and occur more than once."""
        bucket_ids, senders, hashes = self._unpack(packets)
        sorted_hashes = np.sort(hashes)
        repeated = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        index = hashes[senders & 1 == 1]
        hits = _is_in(hashes, index[_is_in(index, repeated)])
        return self._pack(
            int(bucket_ids[0]),
            self.spans[0],
            senders[hits] >> 1,
            bucket_ids[hits],
            hashes[hits],
        )

    def answered(self, ngram_hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return a boolean mask of the n-grams that appear in ``responses``."""
        _, buckets, hashes = self._unpack(responses)
        local_buckets, local_hashes = self._address(ngram_hashes)
        return _is_in(
            mix_hash64(local_buckets) ^ local_hashes,
            mix_hash64(buckets.astype(np.uint64)) ^ hashes,
        )

    def _address(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ngram_hashes[0] % np.uint64(self.buckets), ngram_hashes[1].astype(
            self.dtype
        )

    @staticmethod
    def _pack(
        node: int,
        span: int,
        addresses: np.ndarray,
        senders: np.ndarray,
        hashes: np.ndarray,
    ) -> pa.Table:
        """Build one packet per range of ``span`` addresses. The receiver in a range depends on ``node``, to balance load."""
        targets = (addresses // span * span + node % span).astype(np.int32)
        order = np.argsort(targets, kind="stable")
        starts = np.flatnonzero(np.diff(targets[order], prepend=-1))
        columns = {
            "addresses": addresses.astype(np.uint32),
            "senders": senders.astype(np.uint32),
            "hashes": hashes,
        }
        offsets = np.append(starts, len(order))
        packed = {
            name: to_string_array(values[order], offsets * values.itemsize).view(
                "binary"
            )
            for name, values in columns.items()
        }
        return pa.table({"node": targets[order[starts]], **packed})

    def _unpack(self, packets: pa.Table) -> list[np.ndarray]:
        dtypes = {"addresses": np.uint32, "senders": np.uint32, "hashes": self.dtype}
        return [
            to_byte_buffer(packets[name].combine_chunks())[0].view(dtype)
            for name, dtype in dtypes.items()
        ]


class _RepeatSearch:
    """The three passes over a shard: index and probe blocks, extend anchors, and remove confirmed repeats."""

    def __init__(self, window: int, num_buckets: int, spans: list[int]):
        self.window = window
        self.block = (window + 1) // 2
        # A false-positive anchor only costs a failed extension, so 32-bit hashes are enough for anchors.
        self.anchor_post = _HashRouter(num_buckets, spans, np.uint32)
        self.window_post = _HashRouter(num_buckets, spans, np.uint64)

    def blocks_and_probes(self, shard: pa.Table) -> pa.Table:
        """Emit the blocks as index entries that double as probes, and the n-grams at all other positions as probes."""
        words = Words.of(shard["text"].combine_chunks())
        shard_id = shard["shard"][0].as_py()
        starts = words.window_starts(self.block)
        is_block = (starts - words.first[words.text_of(starts)]) % self.block == 0
        ngram_hashes = _compute_window_hashes(words.hashes(), self.block)
        blocks = self.anchor_post.send(
            shard_id, ngram_hashes[:, starts[is_block]], indexed=True
        )
        return pa.concat_tables(
            [
                blocks,
                self.anchor_post.send(
                    shard_id, ngram_hashes[:, starts[~is_block]], indexed=False
                ),
            ]
        )

    def extend(self, shard: pa.Table, anchors: pa.Table) -> pa.Table:
        """Emit the hash of every window that contains an anchor, once per window position."""
        words = Words.of(shard["text"].combine_chunks())
        hashes = words.hashes()
        starts = words.window_starts(self.block)
        anchor_starts = starts[
            self.anchor_post.answered(
                _compute_window_hashes(hashes, self.block)[:, starts], anchors
            )
        ]
        is_candidate = words.covered(
            np.maximum(anchor_starts - (self.window - self.block), 0), anchor_starts + 1
        )
        starts = words.window_starts(self.window)
        window_hashes = _compute_window_hashes(hashes, self.window)[
            :, starts[is_candidate[starts]]
        ]
        return self.window_post.send(
            shard["shard"][0].as_py(), window_hashes, indexed=True
        )

    def cut(self, shard: pa.Table, confirmed: pa.Table) -> pa.Table:
        """Merge the confirmed windows into maximal repeats and remove them from the text."""
        words = Words.of(shard["text"].combine_chunks())
        starts = words.window_starts(self.window)
        starts = starts[
            self.window_post.answered(
                _compute_window_hashes(words.hashes(), self.window)[:, starts],
                confirmed,
            )
        ]
        is_removed = words.covered(starts, starts + self.window)
        kept_indices = np.flatnonzero(~is_removed)
        doc_offsets = np.searchsorted(kept_indices, words.first)
        sizes = np.diff(words.starts)[kept_indices]
        sizes[doc_offsets[1:][np.diff(doc_offsets) > 0] - 1] -= 1
        return pa.table(
            {
                "id": shard["id"],
                "copies": shard["copies"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(doc_offsets),
                "repeats": words.stretches(is_removed),
                "kept": to_string_array(
                    words.data[concat_ranges(words.starts[kept_indices], sizes)],
                    sizes_to_offsets(sizes)[doc_offsets],
                ),
            }
        )


def _compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word window at each position by repeatedly combining two shorter, possibly overlapping ones."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix_hash64(3 * hashes[:, :-step] + hashes[:, step:])
        current_width += step
    return hashes


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
