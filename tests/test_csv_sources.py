"""Test reading CSV from files on disk and from string columns. The malformed files are synthetic."""

import csv
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.errors import ColumnMismatchError
from tallyhouse.sources import csv_text, raw
from tallyhouse.sources.schemas import ENCOUNTERS, JOB_POSTINGS, PAYERS, SALES_EXTRACTS
from tests.awkward_data import rows_of
from tests.support import collect_multiset, create_df, session_settings, collect_tuples

PAYER_HEADER = "Id,PAY_NAME,ADDRESS,CITY,STATE_HEADQUARTERED,ZIP,PHONE"
SALES_HEADER = (
    "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address"
)
BYTE_ORDER_MARKS = ["", "\N{ZERO WIDTH NO-BREAK SPACE}", "ï»¿"]


def write(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("mark", BYTE_ORDER_MARKS)
def test_reads_csv_columns_as_strings(spark, tmp_path, mark):
    write(
        tmp_path / "payers.csv",
        f'{mark}{PAYER_HEADER}\r\n1,"A ""B"", C", x ,,,00123,\r\n',
    )
    payers_df = raw.read_raw(spark, tmp_path, PAYERS)
    assert payers_df.schema == PAYERS.schema
    assert collect_tuples(payers_df) == [
        ("1", 'A "B", C', " x ", None, None, "00123", None)
    ]


def test_derives_extract_month_from_filename(spark, tmp_path):
    for month in ("2019-01", "2019-02"):
        write(
            tmp_path / "sales_extracts.csv" / f"{month}.csv",
            f"{SALES_HEADER}\n1,TV,1,2,,\n",
        )
    extracts_df = raw.read_raw(spark, tmp_path, SALES_EXTRACTS).select(
        "product", "extract_month"
    )
    assert collect_multiset(extracts_df) == Counter(
        [("TV", "2019-01"), ("TV", "2019-02")]
    )


def test_columns_are_matched_by_header(spark, tmp_path):
    reversed_header = ",".join(reversed(PAYER_HEADER.split(",")))
    paths = [
        write(tmp_path / "a.csv", f"{PAYER_HEADER}\n1,2,3,4,5,6,7"),
        write(tmp_path / "b.csv", f"{reversed_header}\n7,6,5,4,3,2,1"),
    ]
    assert (
        collect_tuples(raw.ingest_csv(spark, paths, PAYERS)) == [tuple("1234567")] * 2
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        raw.ingest_csv(spark, [tmp_path], PAYERS).collect()


def test_rejects_missing_input_and_column_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        raw.read_raw(spark, tmp_path, PAYERS)
    write(tmp_path / "payers.csv", "Id,PAY_NAME\n1,2")
    with pytest.raises(ColumnMismatchError):
        raw.check_columns(spark, tmp_path, PAYERS)
    spark.range(1).write.parquet(str(tmp_path / "payers.parquet"))
    with pytest.raises(ColumnMismatchError):
        raw.check_columns(spark, tmp_path, PAYERS)


def parse_csv_texts(spark, *texts):
    files_df = create_df(spark, enumerate(texts), "file int, text string")
    lines_df = csv_text.split_numbered_lines(files_df, "text", ["Id", "Name"])
    rejected_df = csv_text.rejected_lines(lines_df).drop("line")
    return sorted(collect_tuples(csv_text.records(lines_df, ["id", "name"]))), sorted(
        collect_tuples(rejected_df)
    )


@pytest.mark.parametrize("mark", BYTE_ORDER_MARKS)
def test_lines_are_numbered_and_parsed_or_rejected(spark, mark):
    lines = [
        f"{mark}ID,name",
        '007," a,""b"""',
        "",
        "id,NAME",
        '"",',
        "1",
        "1,2,3",
        '1,a"b',
    ]
    records, rejected = parse_csv_texts(spark, "\r\n".join([*lines, "2,x\r"]))
    assert records == [(0, 2, "007", ' a,"b"'), (0, 5, None, None), (0, 9, "2", "x\r")]
    assert rejected == [
        (0, 6, "wrong_field_count"),
        (0, 7, "wrong_field_count"),
        (0, 8, "stray_quote"),
    ]


def test_rejects_empty_files_and_files_with_bad_headers(spark):
    records, rejected = parse_csv_texts(
        spark, None, "", "Name,Id\n1,2", "\nId,Name\n1,2", "Id,Name"
    )
    assert records == []
    assert [reason for _, _, reason in rejected] == ["empty_file"] * 2 + [
        "bad_header"
    ] * 2


def test_long_field_is_not_truncated(spark):
    records, _ = parse_csv_texts(spark, 'Id,Name\n1,"' + 'a,""' * 200_000 + '"')
    assert records == [(0, 2, "1", 'a,"' * 200_000)]


@pytest.mark.parametrize("table", [SALES_EXTRACTS, ENCOUNTERS, JOB_POSTINGS])
def test_edge_case_values_round_trip_through_csv(spark, tmp_path, table):
    rows = rows_of(table)
    with open(
        tmp_path / f"{table.name}.csv", "w", newline="", encoding="utf-8-sig"
    ) as csv_file:
        csv.writer(csv_file).writerows([table.columns, *rows])
    expected = Counter(tuple(value or None for value in row) for row in rows)
    assert collect_multiset(raw.read_raw(spark, tmp_path, table)) == expected


def test_only_multiline_files_are_read_unsplit(spark, tmp_path):
    lines = [PAYER_HEADER, *(f'{n},"Fund",,,,,' for n in range(500))]
    write(tmp_path / "payers.csv" / "plain.csv", "\n".join(lines))
    write(
        tmp_path / "payers.csv" / "with break.csv",
        f'{PAYER_HEADER}\n0,"Two\nlines",,,,,',
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        payers_df = raw.read_raw(spark, tmp_path, PAYERS)
        assert collect_multiset(payers_df.select("pay_name")) == {
            ("Fund",): 500,
            ("Two\nlines",): 1,
        }
        assert (
            max(collect_multiset(payers_df.select(spark_partition_id())).values()) < 100
        )
