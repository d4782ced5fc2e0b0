"""Compare split-based reads of multiline CSV with whole-file reads, using synthetic data."""

import csv
import gzip
import io
import random

import pytest

from tests.comparing import assert_same_rows
from tieout.sources.csv_splits import read_csv
from tieout.sources.formats import CSV_DIALECT

HEADERS = ["No.", "two\nlines", "back`tick"]


@pytest.fixture(autouse=True)
def tiny_splits_and_batches(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def generate_edge_case_rows(seed: int, count: int = 150) -> list[tuple]:
    rng, tokens = random.Random(seed), [
        *'\n\n",\\é😀 #',
        '""',
        "\n\n",
        '",\n"',
        "007",
        "word",
    ]

    def random_value() -> str | None:
        return "".join(rng.choices(tokens, k=rng.randrange(8))) or None

    return [
        *((str(i), random_value(), random_value()) for i in range(count)),
        ("long", "a,b\n" * 600, "\n" * 1500),
    ]


def to_csv_text(rows: list[tuple], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows(
        [HEADERS, *rows]
    )
    return buffer.getvalue()


def read_multiline_csv(spark, path):
    return spark.read.options(**CSV_DIALECT).csv(str(path), multiLine=True)


@pytest.mark.parametrize(
    "dialect", [{}, {"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL}]
)
def test_split_read_matches_whole_file_read(spark, tmp_path, dialect):
    rows = generate_edge_case_rows(len(dialect))
    path = tmp_path / "export.csv"
    path.write_bytes(to_csv_text(rows, **dialect).encode())
    actual_df = read_csv(spark, str(path))
    assert actual_df.columns == HEADERS and len(actual_df.inputFiles()) > 8
    assert_same_rows(actual_df, rows)
    if not dialect:
        assert_same_rows(actual_df, read_multiline_csv(spark, path))


def test_reads_directory_with_edge_case_files_and_unescaped_quotes(
    spark, tmp_path, caplog
):
    files = {
        "marked.csv": (
            "\ufeff"
            + to_csv_text(generate_edge_case_rows(1, 9))
            + "\n\nshort\n1,2,3,too many\nno,line,end"
        ).encode(),
        "with space %41.csv.gz": gzip.compress(
            to_csv_text(generate_edge_case_rows(2, 9)).encode()
        ),
        "stray.csv": (
            to_csv_text(generate_edge_case_rows(3, 9))
            + 'x,5" disk,y\n1,2,3\nx,3" disk,y\n'
        ).encode(),
        "only headers.csv": to_csv_text([]).encode(),
        "empty.csv": b"",
        "latin.csv": to_csv_text([]).encode() + b"caf\xe9,b,c\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        read_csv(spark, str(tmp_path)), read_multiline_csv(spark, tmp_path)
    )
    assert "1 files" in caplog.text


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path))
