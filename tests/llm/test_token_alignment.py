"""Tests for token alignment against a reference that runs both tokenizers on full texts and finds all overlaps."""

import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.samples import create_df, read_table
from tieout.llm import token_alignment
from tieout.llm.queries import aligned_tokens
from tieout.llm.token_alignment import (
    BYTE_VOCABULARY,
    PIECE_MODEL,
    Aligner,
    align_tokens,
    load_tokenizers,
    score_links,
)

TEXT_FRAGMENTS = [
    *"ab1.é😀語 \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u180e",
    "  ",
    "'s",
    "the",
    "à ",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@cache
def libraries() -> tuple:
    byte_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    )
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def reference_alignment(text: str | None) -> tuple[int, int, list[str], Counter]:
    byte_tokenizer, sp_tokenizer = libraries()
    ids_b = sp_tokenizer.encode(text or "")
    pieces = [
        (
            sp_tokenizer.id_to_piece(token).replace("\u2581", " "),
            sp_tokenizer.is_byte(token),
        )
        for token in ids_b
    ]
    piece_bytes = [
        bytes([int(piece[1:5], 16)]) if is_byte else piece.encode()
        for piece, is_byte in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return 0, 0, [], Counter()
    ids_a = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    token_lengths = [
        [len(byte_tokenizer.id_to_token(token)) for token in ids_a],
        list(map(len, piece_bytes)),
    ]
    byte_to_token_maps = [
        [i for i, length in enumerate(lengths) for _ in range(length)]
        for lengths in token_lengths
    ]
    shared_boundaries = sorted(
        set(accumulate(token_lengths[0])) & set(accumulate(token_lengths[1]))
    )
    groups = [
        "|".join(
            ",".join(map(str, ids[byte_to_token[start] : byte_to_token[end - 1] + 1]))
            for ids, byte_to_token in zip((ids_a, ids_b), byte_to_token_maps)
        )
        for start, end in zip([0, *shared_boundaries], shared_boundaries)
    ]
    return (
        len(ids_a),
        len(ids_b),
        groups,
        Counter((ids_a[i], ids_b[j]) for i, j in set(zip(*byte_to_token_maps))),
    )


def reference_alignment_report(rows: list[tuple]) -> list[tuple]:
    alignments = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    doc_freqs = Counter(pair for *_, links in alignments for pair in links)
    max_doc_freqs = Counter()
    for (token_a, _), doc_freq in doc_freqs.items():
        max_doc_freqs[token_a] = max(max_doc_freqs[token_a], doc_freq)
    return [
        (
            *(doc_id, n_a, n_b, len(groups), links.total()),
            sum(
                count
                for pair, count in links.items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            sum(count * doc_freqs[pair] for pair, count in links.items()),
            sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, n_a, n_b, groups, links in alignments
    ]


@pytest.fixture(scope="module")
def aligner(spark):
    return Aligner(SimpleNamespace(value=load_tokenizers(spark).files.value))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS * 2, "\u2581"]), max_size=12).map(
            "".join
        ),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_alignment_matches_full_text_alignment(aligner, texts):
    for text, actual in zip(
        texts, pa.chunked_array(aligner.align(pa.array(texts))).to_pylist(), strict=True
    ):
        n_a, n_b, groups, links = reference_alignment(text)
        assert list(actual.values())[:4] == [n_a, n_b, len(groups), ";".join(groups)]
        assert (
            dict(
                zip((divmod(pair, 2**32) for pair in actual["pairs"]), actual["times"])
            )
            == links
        )


@pytest.mark.parametrize("common_pairs", [1, 2000])
def test_edge_case_rows_match_reference_for_any_broadcast_size(
    spark, tmp_path, monkeypatch, common_pairs
):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common_pairs)
    rng = random.Random(0)
    texts = [
        *(generate_text(rng, 30) for _ in range(20)),
        "a \u2581 b",
        " ",
        "x" * 50_000,
        generate_text(rng, 30_000),
    ]
    rows = with_edge_case_rows(texts)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        aligned_tokens(spark, str(tmp_path)), reference_alignment_report(rows)
    )


def test_preserves_input_columns_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "some text")])
    tokenizers = load_tokenizers(spark)
    assert_preserves_columns(
        score_links(align_tokens(docs, tokenizers)), docs, "alignment", "links"
    )
    assert (
        score_links(
            align_tokens(create_df(spark, [], "text string"), tokenizers)
        ).collect()
        == []
    )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizers(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_matches_reference_report(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")]
    assert_same_rows(aligned_tokens(spark, data_dir), reference_alignment_report(rows))
