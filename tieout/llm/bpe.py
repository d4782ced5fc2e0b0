"""Encode texts to token ids and decode them, using a byte-pair encoding (BPE) vocabulary with end-of-word suffixes.

The ids match those of the ``tokenizers`` library for the same file, without added special tokens, truncation or
padding. Within a slice of texts, each distinct word is encoded once, by :mod:`tieout.llm.merges`.
"""

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tieout.llm.batches import (
    Words,
    to_list_array,
    to_struct_array,
    to_byte_buffer,
    sizes_to_offsets,
    apply_text_udf,
)
from tieout.llm.frames import with_column_evaluated_once
from tieout.llm.merges import WORD_END, MergeTable

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# The normalisation and pre-tokenization steps this encoder supports, as they appear in a tokenizer file.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT = {"type": "Split", "behavior": "Removed", "invert": True}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def load_tokenizer(spark: SparkSession, path: str | None = None) -> "WordTokenizer":
    """Broadcast a tokenizer file, by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.

    Only the machine that submits the job needs the file. One with steps that this encoder lacks is refused.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    content = Path(path).read_text("utf-8")
    if not _is_supported(json.loads(content)):
        raise ValueError(
            f"{path} is not a lower-casing byte-pair tokenizer with word ends"
        )
    return WordTokenizer(spark.sparkContext.broadcast(content))


def encode(text: Column | str, tokenizer: "WordTokenizer") -> Column:
    """Encode the full text to token ids. Null, empty or blank text yields an empty array."""
    return apply_text_udf(tokenizer.encode, "array<int>", text)


def decode(ids: Column | str, tokenizer: "WordTokenizer") -> Column:
    """Decode an array of ids to space-separated tokens, including special tokens. Null and unknown ids are skipped."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(tokenizer.decode, batches)

    return F.arrow_udf(decode_batches, "string")(ids)


def tokenize(
    docs: DataFrame,
    tokenizer: "WordTokenizer",
    text: str = "text",
    output: str = "tokens",
) -> DataFrame:
    """Add the struct column ``output`` with the token ``ids`` of each full text and their ``decoded`` form, in one pass.

    Null text is treated as empty. Ties between merges are broken leftmost first. Rows are encoded independently, so
    duplicate rows and null ids are preserved. Other columns are kept, but an existing ``output`` column is replaced.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return to_struct_array(ids=ids, decoded=tokenizer.decode(ids))

    return with_column_evaluated_once(
        docs,
        output,
        apply_text_udf(round_trip, "struct<ids:array<int>,decoded:string>", text),
    )


class WordTokenizer:
    """A BPE tokenizer backed by a broadcast tokenizer file. Each task builds its lookup tables lazily."""

    def __init__(self, content: Broadcast):
        self._content = content

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to ids. No step crosses ASCII whitespace, so each distinct chunk is pre-tokenized once."""
        chunks = Words.of(texts)
        chunk_dict = chunks.spellings().dictionary_encode()
        words_per_chunk = list(
            map(
                self._splitter.words,
                chunk_dict.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        word_dict = pa.array(
            list(chain.from_iterable(words_per_chunk)), pa.string()
        ).dictionary_encode()
        ids_per_word = self._encode_words(word_dict.dictionary).take(word_dict.indices)
        ids_per_chunk = _concat_lists(
            ids_per_word, sizes_to_offsets(list(map(len, words_per_chunk)))
        ).take(chunk_dict.indices)
        return _concat_lists(ids_per_chunk, chunks.first)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to space-separated tokens."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = sizes_to_offsets(in_vocab)[
            sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            to_list_array(self._spellings.take(flat_ids[in_vocab]), offsets), " "
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word to ids. A special token maps to its own id, overriding the BPE result for its bytes."""
        merge_table, vocab_ids = self._merges
        data, offsets = to_byte_buffer(words)
        symbols = data.astype(np.int64)
        symbols[offsets[1:] - 1] += WORD_END
        tokens, sizes = merge_table.encode(symbols, np.diff(offsets))
        bpe_ids = to_list_array(vocab_ids[tokens], sizes_to_offsets(sizes))
        special_ids = pa.array(
            [[token_id] for token_id in self._added_tokens.values()], bpe_ids.type
        )
        special_indices = pc.index_in(
            words, pa.array(list(self._added_tokens), pa.string())
        )
        return pc.coalesce(special_ids.take(special_indices), bpe_ids)

    @cached_property
    def _file(self) -> dict:
        return json.loads(self._content.value)

    @cached_property
    def _added_tokens(self) -> dict[str, int]:
        return {token["content"]: token["id"] for token in self._file["added_tokens"]}

    @cached_property
    def _splitter(self) -> "_Splitter":
        return _Splitter(
            self._file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            list(self._added_tokens),
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_token = {
            token_id: token
            for token, token_id in (
                self._file["model"]["vocab"] | self._added_tokens
            ).items()
        }
        return pa.array([id_to_token[token_id] for token_id in range(len(id_to_token))])

    @cached_property
    def _merges(self) -> tuple[MergeTable, np.ndarray]:
        """The merge table, and the mapping from its token indices to vocabulary ids."""
        model = self._file["model"]
        alphabet = _bytes_to_unicode()
        word_end_tokens = [char + model["end_of_word_suffix"] for char in alphabet]
        tokens = [*alphabet, *word_end_tokens, *map("".join, model["merges"])]
        token_to_index = {token: index for index, token in enumerate(tokens)}
        pairs = np.array(
            [token_to_index[part] for pair in model["merges"] for part in pair],
            np.int64,
        ).reshape(-1, 2)
        return MergeTable(pairs), np.array(
            [model["vocab"][token] for token in tokens], np.int32
        )


class _Splitter:
    """Pre-tokenizer that splits a chunk of text into special tokens and normalised words."""

    def __init__(self, pattern: str, special_tokens: list[str]):
        self._find_words = regex.compile(pattern).findall
        self._special = regex.compile(
            "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._library_split = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        )

    def words(self, chunk: str) -> list[str]:
        if not self._special.search(chunk):
            return self._plain_words(chunk)
        leading_words, *segments = map(self._plain_words, self._special.split(chunk))
        return leading_words + [
            word
            for token, segment in zip(self._special.findall(chunk), segments)
            for word in (token, *segment)
        ]

    def _plain_words(self, chunk: str) -> list[str]:
        if (
            chunk.isprintable()
            and "Σ" not in chunk
            and unicodedata.is_normalized("NFC", chunk)
        ):
            return self._find_words(chunk.lower())
        # Fall back to tokenizers, which differs from Python on control characters, final sigma and Unicode version.
        return [
            word
            for word, _ in self._library_split.pre_tokenize_str(
                self._normalizer.normalize_str(chunk)
            )
        ]


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the ``lists`` between each pair of consecutive offsets into a single list."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(fallback_chars)
        for byte in range(256)
    ]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and len(steps) == 2
        and all(
            expected.items() <= step.items()
            for expected, step in zip((_SPLIT, _BYTE_LEVEL), steps)
        )
        and config["decoder"] is None
        and bool(model.get("end_of_word_suffix"))
        and not any(map(model.get, _MODEL_OPTIONS))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        )
        and len(set(map("".join, model["merges"]))) == len(model["merges"])
    )
