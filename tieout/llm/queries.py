"""Entry points that run the corpus operators on a folder of tables, each callable as ``query(spark, folder)``.

Each query returns a result for every row of its input table. Large values, such as the cleaned text or token ids, are
reported as SHA-256 digests, so runs or implementations can be compared without storing another copy of the corpus.
The ``..._SQL`` constants are DuckDB reference implementations that the tests compare against.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import pii, secret_scan
from tieout.llm.bpe import load_tokenizer, tokenize
from tieout.llm.decontamination import find_contamination
from tieout.llm.frames import read_table
from tieout.llm.language import fit_language_model, identify_languages
from tieout.llm.main_text import extract_main_text
from tieout.llm.repeats import remove_repeats
from tieout.llm.simhash import find_near_duplicate_groups
from tieout.llm.spans import format_spans, filter_spans_by_kind
from tieout.llm.token_alignment import align_tokens, load_tokenizers, score_links
from tieout.llm.warc_reader import assemble_captures, read_records
from tieout.llm.warc_writer import write_archives
from tieout.scratch import new_scratch_location


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    docs = docs.select(
        "doc_id", "text", "lang", F.expr("crc32(string(doc_id)) % 4 <=> 2 as held_out")
    )
    return identify_languages(
        docs, fit_language_model(docs.filter("not held_out"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "language.lang as lang_pred",
        "language.score",
        "language.bits_per_byte",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts per known format, and spans of both those and random-looking tokens."""
    return _build_span_report(
        secret_scan.find_secrets(_read_document_texts(spark, folder), output="found"),
        list(secret_scan.SECRET_PATTERNS),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 or more words that occur more than once in the corpus, and summarize each document."""
    cleaned = remove_repeats(_read_document_texts(spark, folder), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents),
windows AS (
    SELECT doc_id, place, words[place] AS word, place + 34 <= len(words) AS whole,
        array_to_string(words[place : place + 34], ' ') AS content
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts)),
marked AS (
    SELECT doc_id, place, word, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, whole AND count(*) OVER (PARTITION BY content) > 1 AS repeated FROM windows))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def archived_pages(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new folder ``location``, then read them back and report each capture."""
    location = location or new_scratch_location(spark, "archives")
    pages = read_table(spark, folder, "pages")
    write_archives(pages, location, min_revisit_bytes=1000)

    def extract_page_id(metadata_col: str) -> Column:
        return F.col(metadata_col)["fields"]["page-id"].cast(
            pages.schema["page_id"].dataType
        )

    return assemble_captures(read_records(spark, location, payloads=False)).select(
        extract_page_id("metadata").alias("page_id"),
        F.col("payload.size").alias("payload_bytes"),
        F.col("payload.sha1").alias("payload_digest"),
        "record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        F.col("request.start_line").alias("request_line"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < last, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last, NULL) AS refers_to,
    concat('GET /', regexp_extract(url, '://[^/?#]*/?([^#]*)', 1), ' HTTP/1.1') AS request_line
FROM (SELECT *, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS last FROM pages)
"""


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII: counts per known format, and spans of both those and learned identifiers."""
    return _build_span_report(
        pii.find_personal_data(_read_document_texts(spark, folder), output="found"),
        list(pii.PII_PATTERNS),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document are covered by a benchmark 10-gram, and which items matched."""
    annotated = find_contamination(
        _read_document_texts(spark, folder),
        read_table(spark, folder, "benchmark"),
        window=10,
    )
    return annotated.select("doc_id", "contamination.*").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) as n_hit",
        "bigint(size(items)) as n_items",
        "sha2(array_join(items, ','), 256) as items_sha256",
        "size(hit_words) > 0 as contaminated",
    )


_WORDS_EXPR = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_EXPR} AS words, least(len(words), 10) AS width FROM benchmark),
patterns AS MATERIALIZED (
    SELECT item, width, array_to_string(words[place : place + width - 1], ' ') AS content
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)),
windows AS (
    SELECT doc_id, place, width, array_to_string(words[place : place + width - 1], ' ') AS content
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS place
        FROM texts, (SELECT DISTINCT width FROM patterns))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM windows NATURAL JOIN patterns)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 2 per edge)."""
    groups = find_near_duplicate_groups(
        _read_document_texts(spark, folder), shingle=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    return tokenize(
        _read_document_texts(spark, folder), load_tokenizer(spark, tokenizer_path)
    ).selectExpr(
        "doc_id",
        "bigint(size(tokens.ids)) as n_tokens",
        "sha2(concat_ws(' ', cast(tokens.ids as array<string>)), 256) as ids_sha256",
        "sha2(tokens.decoded, 256) as decoded_sha256",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    extracted = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) as n_chars"
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document and score the token links by how common they are in the corpus."""
    count_cols = ("n_a", "n_b", "n_groups")
    aligned = align_tokens(
        _read_document_texts(spark, folder), load_tokenizers(spark)
    ).select(
        "doc_id",
        *(f"alignment.{name}" for name in count_cols),
        F.struct("alignment.pairs", "alignment.times").alias("alignment"),
        F.expr(
            "if(alignment.n_groups = 0, '', sha2(alignment.groups, 256)) as groups_sha256"
        ),
    )
    return score_links(aligned).select(
        "doc_id", *count_cols, "links.*", "groups_sha256"
    )


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _build_span_report(docs: DataFrame, known_kinds: Sequence[str]) -> DataFrame:
    spans = F.col("found")
    return docs.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, known_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
