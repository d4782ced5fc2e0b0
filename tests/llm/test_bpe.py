"""Tests for BPE encoding and decoding against the tokenizers library and a naive pair-by-pair merge."""

import hashlib
import os
import random
import time
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.samples import create_df, read_table
from tieout.llm.batches import sizes_to_offsets
from tieout.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    decode,
    encode,
    load_tokenizer,
    tokenize,
)
from tieout.llm.merges import NUM_BASE_SYMBOLS, WORD_END, MergeTable
from tieout.llm.queries import document_tokens


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture
def tokenizer(spark):
    return load_tokenizer(spark)


def encode_and_decode(
    reference_tokenizer: Tokenizer, texts: list[str | None]
) -> list[tuple]:
    encodings = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (
            encoding.ids,
            reference_tokenizer.decode(encoding.ids, skip_special_tokens=False),
        )
        for encoding in encodings
    ]


def reference_bpe_merge(word: list[int], pairs: list[tuple]) -> list[int]:
    while candidates := [
        (pairs.index(pair), pos)
        for pos, pair in enumerate(pairwise(word))
        if pair in pairs
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], NUM_BASE_SYMBOLS + rank, *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(20))
def test_speculative_encoding_is_accepted_iff_it_matches_reference(seed):
    rng = random.Random(seed)
    inner_symbols = [0, 1]
    end_symbols = [WORD_END, WORD_END + 1]
    pairs = []
    while len(pairs) < 25:
        pair = rng.choice(inner_symbols[: len(inner_symbols) // 2 + 2]), rng.choice(
            inner_symbols + end_symbols
        )
        if pair not in pairs:
            (inner_symbols if pair[1] in inner_symbols else end_symbols).append(
                NUM_BASE_SYMBOLS + len(pairs)
            )
            pairs.append(pair)
    words = [
        [*rng.choices([0, 1], k=rng.randrange(12)), WORD_END + rng.randrange(2)]
        for _ in range(300)
    ]
    merges = MergeTable(np.array(pairs))
    symbols = np.concatenate(words)
    sizes = np.array(list(map(len, words)))
    expected_encodings = [reference_bpe_merge(word, pairs) for word in words]

    speculative_tokens, word_indices = merges.speculate(
        symbols, sizes_to_offsets(sizes)
    )
    for word_index, expected in enumerate(expected_encodings):
        tokens = speculative_tokens[word_indices == word_index]
        assert merges.compatible(tokens[:-1], tokens[1:]).all() == (
            tokens.tolist() == expected
        )
    tokens, counts = merges.encode(symbols, sizes)
    assert [
        word_tokens.tolist() for word_tokens in np.split(tokens, np.cumsum(counts)[:-1])
    ] == expected_encodings
    assert [
        merges.merge_long_word(np.array(word)).tolist() for word in words
    ] == expected_encodings


def test_encodes_million_character_word_within_time_limit(library, tokenizer):
    word = "".join(random.Random(0).choices(ascii_lowercase, k=1_000_000))
    start = time.process_time()
    [ids] = tokenizer.encode(pa.array([word])).to_pylist()
    assert (
        time.process_time() - start < 20
        and ids == encode_and_decode(library, [word])[0][0]
    )


def test_tokenize_matches_library_on_edge_cases(spark, library, tokenizer):
    rng = random.Random(0)
    fragments = [*"ab'sStT 1.!<|\n\x1c\x85\u00a0İΣςẞ😀漢", "e\u0301", "\u1100\u1161"]
    fragments += ["'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    rows = with_edge_case_rows(
        [
            *texts,
            generate_text(rng, 450_000),
            "a" * 100_001,
            generate_text(rng, 5000).replace(" ", ""),
        ]
    )
    docs = documents(spark, rows)
    tokenized_df = tokenize(docs, tokenizer)
    assert_preserves_columns(tokenized_df, docs, "tokens")
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        tokenized_df.select("doc_id", "tokens"),
        zip(doc_ids, encode_and_decode(library, texts)),
    )
    assert tokenize(docs.limit(0), tokenizer).collect() == []


def test_encode_matches_library_across_unicode_code_points(library, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        " ".join(f"a{chr(code_point)}!" for code_point in code_points[i : i + 50])
        for i in range(0, len(code_points), 50)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        ids for ids, _ in encode_and_decode(library, texts)
    ]


def test_decode_works_as_standalone_expression(spark, library, tokenizer):
    ids_df = create_df(
        spark, [(None,), ([],), ([49406, None, 320, 10**6],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(decode("ids", tokenizer)).collect()] == [
        "",
        "",
        "<|startoftext|> a</w>",
    ]
    round_trip_df = documents(spark, [(1, "It's 42")]).select(
        decode(encode("text", tokenizer), tokenizer)
    )
    assert round_trip_df.first()[0] == "it</w> 's</w> 4</w> 2</w>"


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        load_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_document_tokens_matches_library_on_realistic_documents(
    spark, exports, library
):
    doc_ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in read_table(exports, "documents"))
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), decoded)
            ),
        )
        for doc_id, (ids, decoded) in zip(doc_ids, encode_and_decode(library, texts))
    ]
    assert_same_rows(document_tokens(spark, exports), expected)
