"""Turn raw documents into training tokens: language filtering, deduplication, decontamination, redaction and encoding.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but
the last preserve their input columns, including any extra ones, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.bpe import encode, load_tokenizer
from tieout.llm.decontamination import without_contaminated
from tieout.llm.frames import read_table, unique_column_name, with_column_evaluated_once
from tieout.llm.language import fit_language_model, has_letter, identify_languages
from tieout.llm.pii import redact_personal_data
from tieout.llm.secret_scan import find_credential_spans
from tieout.llm.simhash import drop_near_duplicates
from tieout.scratch import restage
from tieout.session import build_session

# Below this score the prediction is ambiguous: three or more languages are about equally likely.
MIN_LANGUAGE_SCORE = 0.35
# At 8 bits per byte the model does not compress the text at all, so the language is not a match.
MAX_BITS_PER_BYTE = 8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop texts with no letters or an unknown or ambiguous language.

    Null texts are dropped, but a null ``lang`` alone does not exclude a row. Duplicate rows are kept or dropped
    together. If no document is labelled, only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    prediction_col = unique_column_name(docs, "language")
    if not model.languages:
        return docs.filter(has_letter(F.col("text")))
    is_confident = (F.col(prediction_col)["score"] >= MIN_LANGUAGE_SCORE) & (
        F.col(prediction_col)["bits_per_byte"] < MAX_BITS_PER_BYTE
    )
    return (
        identify_languages(docs, model, output=prediction_col)
        .filter(is_confident)
        .drop(prediction_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the lowest ``doc_id``, even if ids are duplicated or null."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or all of a shorter item. Null texts are kept."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders and recompute ``n_chars``. All rows and nulls are preserved."""
    redacted_df = redact_personal_data(docs, also=find_credential_spans(F.col("text")))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens`` per row. A null text has no tokens."""
    encoded_df = with_column_evaluated_once(
        docs, "token_ids", encode("text", load_tokenizer(spark))
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("pii_redaction", redact),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in PIPELINE_STAGES:
        docs = restage(docs, stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    """Run the pipeline from the command line, or with ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--result", required=True, help="a new folder for the tokens, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.result)


if __name__ == "__main__":
    main()
