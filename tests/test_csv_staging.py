"""Tests for parsing and staging CSV text as typed rows. The malformed lines are synthetic."""

import gzip
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from strongroom.operators.csv_lines import parse_lines
from strongroom.retail.model import CSV_SCHEMA, DELIVERY_LINES
from strongroom.retail.staging import (
    FILE_CONTROL,
    REFUSED_LINES,
    REJECTED_LINES,
    STAGED_LINES,
    stage_files,
)
from strongroom.session import settings
from strongroom.sources.csv_files import read_csv
from strongroom.sources.records import from_records
from tests.sales import HEADER, NOVEMBER, OCTOBER, csv_line, listed
from tests.support import tuples

GOOD_FIELDS = [
    ("city", '"Salem, ""Old"" Town"', 'Salem, "Old" Town'),
    ("city", " Salem ", " Salem "),
    ("city", '""', None),
    ("city", "\U0001f31f" * 100, "\U0001f31f" * 100),
    ("postal_code", "00501", "00501"),
    ("sales", "0.00005", Decimal("0.0001")),
    ("sales", "-0.00005", Decimal("-0.0001")),
    ("sales", '"+007"', Decimal(7)),
    ("quantity", "-2147483648", -2147483648),
    ("profit", "", None),
]
BAD_LINES = [
    (csv_line() + ",", "fields", None),
    (csv_line().replace(",", ";"), "fields", None),
    (csv_line(city='Sa"lem'), "fields", None),
    (csv_line(city='"Salem'), "fields", None),
    (csv_line(region="x" * 101, city="x" * 101, sales="ten"), "too_long", "city"),
    (csv_line(city='"' + 'x""' * 20_000 + '"'), "too_long", "city"),
    (HEADER, "not_a_number", "sales"),
    (csv_line(sales="1e3"), "not_a_number", "sales"),
    (csv_line(quantity="1.0"), "not_a_number", "quantity"),
    (csv_line(sales="9" * 13, profit='"1,5"'), "not_a_number", "profit"),
    (csv_line(discount="99.995"), "out_of_range", "discount"),
    (csv_line(quantity="2147483648"), "out_of_range", "quantity"),
]


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


def land(
    landing_dir: Path, relative_path: str, *lines: str, line_break: str = "\n"
) -> None:
    path = landing_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + line_break for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def parse_and_collect(spark, lines):
    records = ({"line_no": n, "raw_line": line} for n, line in enumerate(lines, 2))
    parsed_df = parse_lines(
        from_records(spark, records, DELIVERY_LINES.schema), CSV_SCHEMA
    )
    return sorted(parsed_df.collect(), key=lambda row: row.line_no)


def test_parses_valid_fields(spark):
    rows = parse_and_collect(
        spark, [csv_line(**{name: text}) for name, text, _ in GOOD_FIELDS]
    )
    actual = [
        (row.reason, row[name])
        for row, (name, *_) in zip(rows, GOOD_FIELDS, strict=True)
    ]
    assert actual == [(None, value) for *_, value in GOOD_FIELDS]


def test_invalid_lines_report_first_validation_error(spark):
    rows = parse_and_collect(spark, [line for line, *_ in BAD_LINES])
    assert [(row.raw_line, row.reason, row.column_name) for row in rows] == BAD_LINES


def test_line_numbers_are_contiguous_across_splits_and_part_files(
    spark, warehouse, landing
):
    lines = [csv_line(quantity=line_no) for line_no in range(2, 201)]
    land(
        landing, "delivery_id=1/file_id=1.csv", "﻿" + HEADER, *lines, line_break="\r\n"
    )
    land(landing, "delivery_id=1/file_id=2.csv.gz", HEADER, *lines)
    land(landing, "delivery_id=1/file_id=3/first_line=1/head", HEADER, *lines[:99])
    land(landing, "delivery_id=1/file_id=3/first_line=101/tail", *lines[99:])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        stage_files(warehouse, str(landing), listed(spark, [1]))
    expected = [(file_id, n, n) for file_id in (1, 2, 3) for n in range(2, 201)]
    assert (
        tuples(warehouse.read(STAGED_LINES), "file_id", "line_no", "quantity")
        == expected
    )


def test_every_data_line_is_staged_or_quarantined(spark, warehouse, landing):
    land(
        landing,
        "delivery_id=1/file_id=7.csv",
        HEADER,
        csv_line(),
        "",
        "cut,off",
        csv_line(),
    )
    stage_files(warehouse, str(landing), listed(spark, [1]))
    assert tuples(warehouse.read(STAGED_LINES), "line_no") == [(2,), (5,)]
    assert tuples(warehouse.read(REJECTED_LINES)) == [
        (7, 4, 1, "fields", None, "cut,off")
    ]
    assert tuples(warehouse.read(FILE_CONTROL)) == [(7, 1, 2, 2, 1, 20, False)]


def test_control_totals_sum_across_splits_and_runs_excluding_header(
    spark, warehouse, landing
):
    land(landing, "delivery_id=1/file_id=1/first_line=1/head", *[csv_line()] * 101)
    land(landing, "delivery_id=1/file_id=2.csv", csv_line())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        stage_files(warehouse, str(landing), listed(spark, [1]))
    land(
        landing,
        "delivery_id=1/file_id=1/first_line=102/tail",
        csv_line(),
        "",
        "cut,off",
    )
    stage_files(warehouse, str(landing), listed(spark, [1]))
    records = tuples(warehouse.read(FILE_CONTROL))
    assert records == [(1, 1, 2, 101, 1, 1010, False), (2, 1, 1, 0, 0, None, True)]


def test_rerun_stages_only_new_files_and_preserves_report_periods(
    spark, warehouse, landing
):
    land(landing, "delivery_id=1/file_id=1.csv", HEADER, csv_line())
    stage_files(warehouse, str(landing), listed(spark, [1], report_period=OCTOBER))
    land(landing, "delivery_id=2/file_id=2.csv", HEADER, csv_line())
    land(landing, "delivery_id=3/file_id=3.csv", HEADER, csv_line())
    for _ in range(2):
        stage_files(warehouse, str(landing), listed(spark, [1, 2]))
    report_periods = tuples(
        warehouse.read(STAGED_LINES), "delivery_id", "report_period"
    )
    assert report_periods == [(1, OCTOBER), (2, NOVEMBER), (3, None)]


def test_strict_staging_rejects_entire_delivery_until_corrected(
    spark, warehouse, landing
):
    land(landing, "delivery_id=1/file_id=1.csv", HEADER, csv_line())
    land(landing, "delivery_id=2/file_id=2.csv", HEADER, csv_line())
    land(landing, "delivery_id=2/file_id=3.csv", HEADER, csv_line(sales="ten"))
    assert stage_files(warehouse, str(landing), listed(spark, [1, 2]), strict=True) == [
        2
    ]
    assert tuples(warehouse.read(STAGED_LINES), "file_id") == [(1,)]
    assert tuples(warehouse.read(REFUSED_LINES), "file_id", "reason") == [
        (3, "not_a_number")
    ]

    land(landing, "delivery_id=2/file_id=3.csv", HEADER, csv_line())
    assert (
        stage_files(warehouse, str(landing), listed(spark, [1, 2]), strict=True) == []
    )
    assert tuples(warehouse.read(STAGED_LINES), "file_id") == [(1,), (2,), (3,)]


def test_landing_path_can_contain_spaces(spark, warehouse, tmp_path):
    land(tmp_path / "new files", "delivery_id=1/file_id=1.csv", HEADER, csv_line())
    stage_files(warehouse, str(tmp_path / "new files"), listed(spark, [1]))
    assert warehouse.read(STAGED_LINES).count() == 1


def test_staging_fails_on_invalid_file_name(spark, warehouse, landing):
    land(landing, "november.csv", HEADER, csv_line())
    with pytest.raises(Exception, match="not named as a delivered file"):
        stage_files(warehouse, str(landing), listed(spark, [1]))


def test_read_csv_matches_delivery_parsing(spark, landing):
    lines = [csv_line(**{name: text}) for name, text, _ in GOOD_FIELDS]
    land(landing, "export.csv", HEADER, *lines)
    rows = read_csv(spark, str(landing / "export.csv"), CSV_SCHEMA).collect()
    actual = [row[name] for row, (name, *_) in zip(rows, GOOD_FIELDS, strict=True)]
    assert actual == [value for *_, value in GOOD_FIELDS]


@pytest.mark.parametrize(
    ("name", "text"), [("city", "x" * 101), ("sales", "ten"), ("sales", 1e12)]
)
def test_read_csv_error_reports_invalid_column_and_value(spark, landing, name, text):
    land(landing, "export.csv", HEADER, csv_line(**{name: text}))
    with pytest.raises(SparkRuntimeException, match=f"{name} can't hold {text}"):
        read_csv(spark, str(landing / "export.csv"), CSV_SCHEMA).collect()
