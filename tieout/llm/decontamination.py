"""Detect benchmark contamination in a corpus using word-level multi-pattern search (Wu and Manber, 1994).

A cursor points at the last word of a potential match and hashes the block of words ending there. The shift table
gives how far the cursor can advance before any pattern can end. When the shift is zero, the block hash selects a bucket
of patterns, a hash of the preceding words narrows it, and the words are then compared exactly. The scan is vectorised
over many cursors, each covering its own segment of text.

Only the shift table and a bucket bitmap are broadcast, and both are bounded in size. The patterns stay in a
DataFrame, which is joined to the candidate matches in non-empty buckets. The corpus is therefore read once and never
shuffled, and a larger benchmark only produces more candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import (
    Words,
    to_list_array,
    to_struct_array,
    to_string_array,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    mix_hash64,
    iter_slices,
)
from tieout.llm.frames import (
    null_to_empty,
    pack_rows,
    unpack_rows,
    with_column_evaluated_once,
)
from tieout.operators.skew import lookup_join, salted_join
from tieout.scratch import stage, stage_with_metrics

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Each slot holds a one-byte shift and eight bucket bits, so the broadcast never exceeds 64 MiB.
MOST_SLOTS = 1 << 25

_SLOTS_PER_PATTERN, _SLOTS_PER_PAGE = 64, 1 << 16
_BLOCK_WORDS = 2
_STRETCH_WORDS = 256
_NO_BLOCK = 255
_SLICE_BYTES = 1 << 20
_SCAN = "struct<n_words:long,stops:array<struct<start:int,length:int,bucket:long,words:string>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    output: str = "contamination",
) -> DataFrame:
    """Replace the ``text`` column with the struct ``output``, describing its overlap with the ``benchmark`` texts.

    A pattern is an n-gram of ``window`` words from a benchmark item, or the whole item if shorter; A to Z are lowercased.
    The struct holds ``n_words``, ``hit_words`` (the sorted positions of words inside any match) and ``items`` (the
    matched ``item_id`` values, as sorted strings). A pattern shared by several items counts for all of them.
    Null text has no words. Duplicate item ids are listed once; a null item id is omitted, but its matches still count.
    Duplicate documents and null ids are preserved, and empty input gives empty output. Other columns are kept, except
    an existing ``output`` column; they are materialised once, so drop any you do not need.
    """
    tables, patterns = index_benchmark(benchmark, window)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(vars(tables))
    scan = apply_text_udf(
        lambda texts: SearchTables(**broadcast_tables.value).scan(texts),
        _SCAN,
        F.col("row")[text],
        _SLICE_BYTES,
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != text.lower()
    ]
    row_struct = F.struct(*passthrough_cols or [F.lit(0).alias(output)])
    row_id = F.monotonically_increasing_id()
    scanned = with_column_evaluated_once(pack_rows(docs), "scan", scan).select(
        row_struct.alias("row"), row_id.alias("id"), "scan.*"
    )
    scanned = stage(scanned, "stops")
    matches = salted_join(
        scanned.select("id", F.inline("stops")), patterns, "bucket"
    ).filter("words = pattern")
    hits = (
        matches.selectExpr(
            "id", "item", "explode(sequence(start, start + length - 1)) as word"
        )
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_set("word")).alias("hit_words"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )
    hit_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "items")
    )
    return unpack_rows(
        scanned.drop("stops").join(hits, "id", "left"),
        output,
        F.struct("n_words", *hit_cols),
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text"
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match. Null texts and all columns are kept.

    The input is read a second time, and shuffled only if there are too many contaminated digests to broadcast.
    """
    packed = pack_rows(
        docs, digest=F.unhex(F.sha2(null_to_empty(text), 256)), text=F.col(text)
    )
    contamination = find_contamination(packed.drop("row"), benchmark, window)
    contaminated_digests = stage(
        contamination.filter("size(contamination.hit_words) > 0")
        .select("digest")
        .distinct(),
        "contaminated",
    )
    return lookup_join(
        packed.drop("text"), contaminated_digests, "digest", "anti"
    ).select("row.*")


def index_benchmark(
    benchmark: DataFrame, window: int
) -> tuple["SearchTables", DataFrame]:
    """Return the search tables, built page by page on executors, and the staged ``(item, bucket, pattern)`` rows."""
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    items = benchmark.select(
        F.col("item_id").cast("string"), null_to_empty("text").alias("text")
    ).distinct()
    schema = "item string, length int, bucket long, pattern string, blocks array<long>"
    patterns = items.mapInArrow(
        lambda batches: _extract_patterns(batches, window), schema
    )
    patterns, (pattern_count, lengths) = stage_with_metrics(
        patterns, "patterns", F.count("*"), F.collect_set("length")
    )
    slots = min(_SLOTS_PER_PATTERN << pattern_count.bit_length(), MOST_SLOTS)
    page_slots = min(slots, _SLOTS_PER_PAGE)

    def build_page(entries: pa.Table) -> pa.Table:
        page = _create_empty_table(page_slots)
        page[:, entries["slot"].to_numpy() % page_slots] = (
            entries["shift"],
            entries["bits"],
        )
        return pa.table({"number": entries["number"][:1], "content": [page.tobytes()]})

    shifts = patterns.select(F.posexplode("blocks")).selectExpr(
        f"col & {slots - 1}", "pos", "0"
    )
    bucket_bits = patterns.selectExpr(
        f"(bucket >> 3) & {slots - 1}", f"{_NO_BLOCK}", "1 << int(bucket & 7)"
    )
    entries = (
        shifts.union(bucket_bits)
        .toDF("slot", "shift", "bits")
        .withColumn("number", F.expr(f"slot div {page_slots}"))
    )
    entries = entries.groupBy("number", "slot").agg(
        F.min("shift").alias("shift"), F.bit_or("bits").alias("bits")
    )
    tables = _create_empty_table(slots).reshape(2, -1, page_slots)
    for page_number, content in (
        entries.groupBy("number")
        .applyInArrow(build_page, "number long, content binary")
        .collect()
    ):
        tables[:, page_number] = np.frombuffer(content, np.uint8).reshape(2, -1)
    return SearchTables(*tables.reshape(2, -1), sorted(lengths)), patterns.select(
        "item", "bucket", "pattern"
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts into the lowercased words used for matching."""
    return Words.of(texts, SEPARATORS, lower=True)


@dataclass
class SearchTables:
    """The ``shifts`` table indexed by block hash, the bitmap of ``filled`` buckets, and the pattern ``lengths``.

    Block hashes are seeded with the pattern length, so short items do not reduce the shifts for long ones.
    """

    shifts: np.ndarray
    filled: np.ndarray
    lengths: list[int]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and the candidate n-grams to verify against their bucket's patterns."""
        words = split_words(texts)
        hashes = words.hashes()[0]
        candidates = [np.zeros((3, 0), np.int64)]
        for length in self.lengths:
            starts = self.stops(hashes, length) - length + 1
            starts = starts[starts + length <= words.first[words.text_of(starts) + 1]]
            buckets = _compute_buckets(hashes, starts, length)
            is_filled = (
                self.filled[buckets >> 3 & len(self.filled) - 1] >> (buckets & 7) & 1
            )
            candidates.append(
                np.compress(
                    is_filled, [starts, np.full(len(starts), length), buckets], axis=1
                )
            )
        candidates = np.concatenate(candidates, axis=1)
        starts, lengths, buckets = candidates[
            :, np.argsort(candidates[0], kind="stable")
        ]
        candidate_structs = to_struct_array(
            start=(starts - words.first[words.text_of(starts)]).astype(np.int32),
            length=lengths.astype(np.int32),
            bucket=buckets,
            words=_extract_ngram_texts(words, starts, lengths),
        )
        return to_struct_array(
            n_words=words.counts,
            stops=to_list_array(
                candidate_structs, np.searchsorted(starts, words.first)
            ),
        )

    def stops(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return the word positions where, according to the shift table, a pattern of ``length`` words may end."""
        max_shift = min(max(length - _BLOCK_WORDS + 1, 1), _NO_BLOCK)
        cursors = np.arange(length - 1, len(hashes), _STRETCH_WORDS)
        limits = np.minimum(cursors + _STRETCH_WORDS, len(hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _blocks(hashes, cursors, length) & len(self.shifts) - 1
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.clip(shifts, 1, max_shift)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)


def _extract_patterns(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each pattern with its item, bucket and block hashes. Blocks run last to first, so index equals shift."""
    for items in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES // window)
    ):
        words = split_words(items["text"])
        hashes = words.hashes()[0]
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                words.first[:-1],
                np.where(lengths == length, words.counts - length + 1, 0),
            )
            item_indices = words.text_of(starts)
            # An item's later patterns need only their last block: earlier patterns give the others smaller shifts.
            block_counts = np.where(
                starts == words.first[item_indices],
                min(max(length - _BLOCK_WORDS + 1, 1), _NO_BLOCK),
                1,
            )
            ends = np.repeat(starts + length - 1, block_counts) - concat_ranges(
                np.zeros_like(block_counts), block_counts
            )
            yield pa.record_batch(
                {
                    "item": items["item_id"].take(item_indices),
                    "length": np.full(len(starts), length, np.int32),
                    "bucket": _compute_buckets(hashes, starts, length),
                    "pattern": _extract_ngram_texts(words, starts, length),
                    "blocks": to_list_array(
                        _blocks(hashes, ends, length), sizes_to_offsets(block_counts)
                    ),
                }
            )


def _create_empty_table(slots: int) -> np.ndarray:
    return np.repeat(np.array([[_NO_BLOCK], [0]], np.uint8), slots, axis=1)


def _extract_ngram_texts(
    words: Words, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    sizes = words.starts[starts + lengths] - words.starts[starts]
    return to_string_array(
        words.data[concat_ranges(words.starts[starts], sizes)], sizes_to_offsets(sizes)
    )


def _blocks(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of the block ending at each position in ``ends``."""
    return _combine_hashes(
        np.full(len(ends), length),
        hashes,
        ends,
        range(0, -min(_BLOCK_WORDS, length), -1),
    )


def _compute_buckets(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return each n-gram's bucket: the hash of its last block combined with the hashes of the preceding words."""
    return _combine_hashes(
        _blocks(hashes, starts + length - 1, length),
        hashes,
        starts,
        range(length - _BLOCK_WORDS),
    )


def _combine_hashes(
    seeds: np.ndarray, hashes: np.ndarray, positions: np.ndarray, offsets: range
) -> np.ndarray:
    combined = seeds.view(np.uint64)
    for offset in offsets:
        combined = mix_hash64(combined + hashes[positions + offset])
    return combined.view(np.int64)
