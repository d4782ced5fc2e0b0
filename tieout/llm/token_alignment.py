"""Align two tokenizations of each text to transfer labels or logits between vocabularies.

Tokenizer A is a byte-level BPE and tokenizer B is a SentencePiece model. Both encode the text with a leading space, so
every token ends at a byte offset in the same string. A's end offsets are looked up in a hash table of B's end offsets.
The shared offsets split both id sequences into groups, and each group is expanded into links: pairs of an A token and
a B token whose byte ranges overlap.

No token in either vocabulary extends from a word into the following space, so each task aligns the distinct words of a
batch once and reassembles the results per text. An id pair is packed into one integer, ``a * 2**32 + b``.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tieout.llm.batches import (
    SPACE,
    to_list_array,
    to_struct_array,
    to_string_array,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
)
from tieout.llm.frames import (
    null_to_empty,
    pack_rows,
    unpack_rows,
    with_column_evaluated_once,
)
from tieout.scratch import stage

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Maximum number of frequent pairs to broadcast. The rest use a shuffle join, which then has no hot keys.
COMMON_PAIRS = 1 << 19

_ALIGNMENT = "struct<n_a:long,n_b:long,n_groups:long,groups:string,pairs:array<long>,times:array<int>>"
# Large batches have proportionally fewer distinct words. Word alignment and per-text assembly run in smaller chunks.
_BATCH_BYTES = 8 << 20
_WORD_BYTES = 128 << 10
_LAYOUT_BYTES = 512 << 10
_WORDS_PER_CALL = 64
# Final UTF-8 bytes of all whitespace characters. A space is only guaranteed to start a token after any other byte.
_MAY_END_BLANK = np.zeros(256, bool)
_MAY_END_BLANK[
    [
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace() or codepoint == 0x180E
    ]
] = True


def load_tokenizers(
    spark: SparkSession, byte_path: str | None = None, piece_path: str | None = None
) -> "Aligner":
    """Load and broadcast the two tokenizer files, by default from the ``TOKENIZER_DIR`` directory.

    The files only need to exist on the driver. Tokenizers whose tokens may span words are rejected.
    """
    byte_path = byte_path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    piece_path = piece_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    tokenizer_json = Path(byte_path).read_text("utf-8")
    model_proto = Path(piece_path).read_bytes()
    config = json.loads(tokenizer_json)
    is_byte_level = {"type": "ByteLevel", "use_regex": True}.items() <= (
        config["pre_tokenizer"] or {}
    ).items()
    if (
        config["normalizer"]
        or not is_byte_level
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(f"{byte_path} is not a plain byte-level tokenizer")
    if any(
        re.search(b"[^ ] ", piece)
        for piece in _piece_bytes(SentencePieceProcessor(model_proto=model_proto))
    ):
        raise ValueError(f"{piece_path} has pieces that span words")
    return Aligner(spark.sparkContext.broadcast((tokenizer_json, model_proto)))


def align_tokens(
    docs: DataFrame, aligner: "Aligner", text: str = "text", output: str = "alignment"
) -> DataFrame:
    """Add an ``output`` struct column with the token alignment of each full text, without a shuffle.

    The struct holds the token counts ``n_a`` and ``n_b``, the group count ``n_groups``, the ``groups`` formatted as
    ``a1,a2|b1;a3|b2,b3``, the distinct linked id ``pairs`` in ascending order, and each pair's link count in ``times``.
    Special token strings are treated as plain text. Text that is null, empty or does not round-trip through B has no
    tokens. Duplicate rows, null ids and other columns are preserved; an existing ``output`` column is replaced. Empty
    input produces empty output.
    """

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, _BATCH_BYTES):
                yield from aligner.align(batch[chunk])

    return with_column_evaluated_once(
        docs, output, F.arrow_udf(align, _ALIGNMENT)(null_to_empty(text))
    )


def link_counts(aligned_df: DataFrame, pairs: str = "alignment.pairs") -> DataFrame:
    """Return each linked ``pair`` with its ids ``a`` and ``b``, document frequency ``documents`` and ``is_best`` flag.

    ``is_best`` marks the most frequent pair for each ``a``, including ties. Duplicate rows count as separate documents.
    """
    counts = (
        aligned_df.select(F.explode(pairs).alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("documents"))
    )
    counts = counts.selectExpr(
        "pair",
        "int(shiftright(pair, 32)) as a",
        "int(pair & 4294967295) as b",
        "documents",
    )
    return counts.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a")),
    )


def score_links(
    aligned_df: DataFrame, alignment: str = "alignment", output: str = "links"
) -> DataFrame:
    """Add an ``output`` struct column that scores each row's links against the corpus-wide :func:`link_counts`.

    ``n_links`` counts the links, ``n_best`` counts those flagged ``is_best``, and ``count_sum`` sums the document
    frequencies of all links. All are 0 for text without tokens. The input is materialized once, so drop unneeded
    columns first.
    """
    packed_df = stage(
        pack_rows(aligned_df, number=F.monotonically_increasing_id()), "alignments"
    )
    pairs_df = packed_df.select(
        "number",
        *(F.col("row")[alignment][name].alias(name) for name in ("pairs", "times")),
    )
    counts = stage(
        link_counts(pairs_df, "pairs").select("pair", "documents", "is_best"),
        "link-counts",
    )
    is_common = (
        F.col("documents")
        > (counts.agg(F.sum("documents")).first()[0] or 0) // COMMON_PAIRS
    )

    def build_agg_exprs(n_best_fallback: str, count_sum_fallback: str) -> list[Column]:
        return [
            F.expr("sum(times) as times"),
            F.expr(f"sum(if(is_best, times, {n_best_fallback})) as n_best"),
            F.expr(
                f"sum(coalesce(times * documents, {count_sum_fallback})) as count_sum"
            ),
        ]

    # Pre-aggregate common pairs map-side. Each row's partial sum is shuffled under a negative key that matches no pair.
    scores = (
        pairs_df.select("number", "times", F.posexplode("pairs").alias("place", "pair"))
        .selectExpr("number", "pair", "times[place] as times")
        .join(F.broadcast(counts.filter(is_common)), "pair", "left")
        .groupBy("number", F.expr("if(documents is null, pair, -1 - number) as pair"))
        .agg(*build_agg_exprs("0", "0"))
        .join(counts.filter(~is_common), "pair", "left")
        .groupBy("number")
        .agg(*build_agg_exprs("n_best", "count_sum"))
    )
    aliases = {"times": "n_links", "n_best": "n_best", "count_sum": "count_sum"}
    score_struct = F.struct(
        *(F.zeroifnull(column).alias(name) for column, name in aliases.items())
    )
    return unpack_rows(packed_df.join(scores, "number", "left"), output, score_struct)


@dataclass
class Aligner:
    """Aligns the output of two tokenizers, which each task builds lazily from the broadcast files."""

    files: Broadcast

    def align(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Return an iterator over the alignments of ``texts``, in chunks. The batch must not contain nulls."""
        words, offsets = _words(texts)
        encoded = words.dictionary_encode()
        chunks = [
            self._align_words(encoded.dictionary[chunk])
            for chunk in iter_slices(encoded.dictionary, _WORD_BYTES)
        ]
        word_alignments = pa.concat_arrays(chunks or [self._align_words(words)])
        word_ids = encoded.indices.to_numpy()
        # If any word fails to round-trip through B, its entire text gets no tokens.
        is_valid = (
            np.diff(
                sizes_to_offsets(
                    (word_alignments.field("n_b").to_numpy() == 0)[word_ids]
                )[offsets]
            )
            == 0
        )
        word_ids, offsets = word_ids[
            np.repeat(is_valid, np.diff(offsets))
        ], sizes_to_offsets(np.diff(offsets) * is_valid)
        offset_chunks = (
            offsets[chunk.start : chunk.stop + 1]
            for chunk in iter_slices(texts, _LAYOUT_BYTES)
        )
        return _aggregate_by_text(word_alignments, word_ids, offset_chunks)

    def _align_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token and group counts, formatted groups and links; empty if B cannot round-trip it."""
        processor, piece_bytes = self._pieces
        piece_ids = processor.encode(
            [word[1:] for word in words.to_pylist()], num_threads=1
        )
        piece_ids = pa.array(piece_ids, pa.list_(pa.int32()))
        decoded = pc.binary_join(
            to_list_array(piece_bytes.take(piece_ids.values), piece_ids.offsets), b""
        )
        is_lossless = pc.equal(decoded, words.cast(pa.binary()))
        data, word_offsets = to_byte_buffer(pc.if_else(is_lossless, words, ""))
        ids_a = self._byte_tokens(data, word_offsets)
        ids_b = piece_ids.filter(is_lossless).flatten().to_numpy()
        ends_a = np.cumsum(self._bytes[1][ids_a])
        ends_b = np.cumsum(
            pc.binary_length(piece_bytes).to_numpy()[ids_b], dtype=np.int64
        )

        index_b = pc.index_in(pa.array(ends_a), value_set=pa.array(ends_b))
        last_a = np.flatnonzero(index_b.is_valid())
        last_b = index_b.drop_null().to_numpy()
        sides = (
            _join_as_strings(ids, np.append(0, last + 1), ",")
            for ids, last in ((ids_a, last_a), (ids_b, last_b))
        )
        groups = pc.binary_join_element_wise(*sides, "|")
        # Tokens only share an end offset at a group boundary, so each distinct end offset maps to exactly one link.
        link_ends = np.sort(np.concatenate([ends_a, np.delete(ends_b, last_b)]))
        links = (
            ids_a[np.searchsorted(ends_a, link_ends)] << 32
            | ids_b[np.searchsorted(ends_b, link_ends)]
        )

        offsets_a, offsets_b, group_offsets, link_offsets = (
            np.searchsorted(ends, word_offsets, "right")
            for ends in (ends_a, ends_b, ends_a[last_a], link_ends)
        )
        return to_struct_array(
            n_a=np.diff(offsets_a),
            n_b=np.diff(offsets_b),
            n_groups=np.diff(group_offsets),
            groups=_join_as_strings(groups, group_offsets, ";"),
            links=to_list_array(links, link_offsets),
        )

    def _byte_tokens(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return A's token ids for concatenated words, batching words wherever that cannot change their tokens."""
        ends = word_offsets[word_offsets > 0]
        splits = np.unique(
            np.concatenate(
                [
                    word_offsets[::_WORDS_PER_CALL],
                    ends[-1:],
                    ends[_MAY_END_BLANK[data[ends - 1]]],
                ]
            )
        )
        encodings = self._bytes[0].encode_batch_fast(
            to_string_array(data, splits).to_pylist(), add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )

    @cached_property
    def _bytes(self) -> tuple[Tokenizer, np.ndarray]:
        """Tokenizer A, limited to the task's single core, and token byte lengths (one byte per vocabulary character)."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.files.value[0])
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer, np.array(
            [
                len(tokenizer.id_to_token(token_id))
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )

    @cached_property
    def _pieces(self) -> tuple[SentencePieceProcessor, pa.Array]:
        processor = SentencePieceProcessor(model_proto=self.files.value[1])
        return processor, pa.array(_piece_bytes(processor), pa.binary())


def _piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    token_ids = list(range(len(processor)))
    return [
        bytes.fromhex(piece[3:5]) if is_byte else piece.replace("\u2581", " ").encode()
        for piece, is_byte in zip(
            processor.id_to_piece(token_ids), processor.is_byte(token_ids)
        )
    ]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offset into them.

    Each non-empty text is prefixed with a space and split before the spaces that follow a word.
    """
    data, offsets = to_byte_buffer(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], SPACE)
    offsets = offsets + sizes_to_offsets(non_empty)
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == SPACE)
    is_word_start[spaces[~_MAY_END_BLANK[data[spaces - 1]]]] = True
    # Words are passed to B without their leading space, so a trailing space must not become its own word.
    is_word_start[offsets[1:][non_empty] - 1] = False
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    return to_string_array(data, starts), np.searchsorted(starts, offsets)


def _aggregate_by_text(
    word_alignments: pa.Array, words: np.ndarray, offset_chunks: Iterable[np.ndarray]
) -> Iterator[pa.Array]:
    """Aggregate word alignments per text. In each chunk, text ``t`` covers ``words[offsets[t]:offsets[t + 1]]``."""
    sizes = {
        name: word_alignments.field(name).to_numpy()
        for name in ("n_a", "n_b", "n_groups")
    }
    pairs, pair_indices = np.unique(
        word_alignments.field("links").values.to_numpy(), return_inverse=True
    )
    link_offsets = word_alignments.field("links").offsets.to_numpy()
    for offsets in offset_chunks:
        word_ids, offsets = words[offsets[0] : offsets[-1]], offsets - offsets[0]
        link_sizes = link_offsets[word_ids + 1] - link_offsets[word_ids]
        text_keys = np.repeat(
            np.arange(len(offsets) - 1) << 32,
            np.diff(sizes_to_offsets(link_sizes)[offsets]),
        )
        text_pair_keys, counts = np.unique(
            text_keys | pair_indices[concat_ranges(link_offsets[word_ids], link_sizes)],
            return_counts=True,
        )
        pair_offsets = np.searchsorted(text_pair_keys, np.arange(len(offsets)) << 32)
        yield to_struct_array(
            **{
                name: np.diff(sizes_to_offsets(size[word_ids])[offsets])
                for name, size in sizes.items()
            },
            groups=_join_as_strings(
                word_alignments.field("groups").take(word_ids), offsets, ";"
            ),
            pairs=to_list_array(pairs[text_pair_keys & 0xFFFFFFFF], pair_offsets),
            times=to_list_array(counts.astype(np.int32), pair_offsets),
        )


def _join_as_strings(
    items: np.ndarray | pa.Array, offsets: np.ndarray, separator: str
) -> pa.Array:
    return pc.binary_join(
        to_list_array(pc.cast(items, pa.string()), offsets), separator
    )
