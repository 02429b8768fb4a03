"""Rating-line validation, the strict legacy parser and catalogue parsing.

All lines below are made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from cinerank.sources import catalogue, rating_lines

ARRIVED = dt.datetime(2020, 1, 2, 2, 0, 0)

# (value, expected reason) pairs; None means the line is valid.
LINES = [
    ("1::10::5::1577836800", None),
    ("1::20::3.5", None),
    ("  2::10::4::1577836800\r", None),
    ("3::20::4.5::1577836800::extra", None),
    ("007::010::2.::1577836800", None),
    ("", "blank"),
    (" \t ", "blank"),
    ("1::2", "too_few_fields"),
    ("user::item::rating::time", "bad_user"),
    ("0::10::3", "bad_user"),
    ("2147483648::10::3", "bad_user"),
    ("1::x1::3", "bad_item"),
    ("1::１２::3", "bad_item"),
    ("1::10::NA::1577836800", "bad_rating"),
    ("1::10::::1577836800", "bad_rating"),
    ("1::10::-1", "bad_rating"),
    ("1::10::4.25", "off_scale"),
    ("1::10::0", "off_scale"),
    ("1::10::5.5", "off_scale"),
    ("1;10;3;1577836800", "too_few_fields"),
    ("1::10::3::15778368OO", "bad_time"),
    ("1::10::3::", "bad_time"),
    ("1::10::3::1893456000", "future_time"),
    ("1::10::3::99999999999999999999", "future_time"),
    ("1.0::10::3", "bad_user"),
    ("+1::10::3", "bad_user"),
    ("1:: 10::3", "bad_item"),
    ("1::10::3::1577836800.0", "bad_time"),
    ("1::10::3:: 1577836800", "bad_time"),
    ("1::10::.5::1577836800", None),
    ("1::10::3::0000", None),
    ("99999999999999999999999::10::3", "bad_user"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [Row(source="f.dat", line_no=i + 1, value=v, arrived_at=ARRIVED) for i, (v, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, rating_lines.RAW_LINES_DDL)


def test_first_failing_rule(lines):
    got = {r["line_no"]: r["reason"] for r in rating_lines.with_validation(lines).collect()}
    assert got == {i + 1: reason for i, (_, reason) in enumerate(LINES)}


def test_valid_lines_are_typed(lines):
    valid = {r["line_no"]: r for r in rating_lines.valid_lines(lines).collect()}
    assert valid[1]["user_id"] == 1 and valid[1]["item_id"] == 10 and valid[1]["rating"] == 5.0
    assert valid[1]["rated_at"] == dt.datetime(2020, 1, 1)
    assert valid[2]["rated_at"] is None
    assert (valid[5]["user_id"], valid[5]["item_id"], valid[5]["rating"]) == (7, 10, 2.0)


def test_quarantine_keeps_value_untrimmed(lines):
    rows = rating_lines.quarantine(lines).collect()
    assert {r["value"] for r in rows} >= {" \t ", "1::10::3::"}
    assert len(rows) == sum(1 for _, reason in LINES if reason)


def test_clean_ratings_drop_repeats(spark):
    rows = [
        Row(source="a.dat", line_no=1, value="1::10::4::1577836800", arrived_at=ARRIVED),
        Row(source="a.dat", line_no=1, value="1::10::4::1577836800", arrived_at=ARRIVED),
        Row(source="resend.dat", line_no=9, value="1::10::4::1577836800", arrived_at=ARRIVED),
        Row(source="b.dat", line_no=1, value="1::10::3::1577836900", arrived_at=ARRIVED),
    ]
    df = spark.createDataFrame(rows, rating_lines.RAW_LINES_DDL)
    clean = rating_lines.clean_ratings(df).collect()
    assert sorted(r["rating"] for r in clean) == [3.0, 4.0]
    report = {r["source"]: r for r in rating_lines.file_report(df).collect()}
    assert report["a.dat"]["n_lines"] == 2 and report["a.dat"]["n_redelivered"] == 1


def test_strict_parser_reads_good_lines(spark):
    rows = [Row(source="f", line_no=1, value="1::10::5::1000", arrived_at=ARRIVED),
            Row(source="f", line_no=2, value=" 3 :: 20 :: 4.5 ::1005::extra", arrived_at=ARRIVED),
            Row(source="f", line_no=3, value="3::10::3", arrived_at=ARRIVED)]
    df = spark.createDataFrame(rows, rating_lines.RAW_LINES_DDL)
    got = sorted(tuple(r) for r in rating_lines.parse_strict(df).collect())
    assert got == [(1, 10, 5.0), (3, 10, 3.0), (3, 20, 4.5)]


@pytest.mark.parametrize("bad", ["1::2", "x::2::3", ""])
def test_strict_parser_fails_on_unreadable_line(spark, bad):
    rows = [Row(source="f", line_no=1, value="1::10::5", arrived_at=ARRIVED),
            Row(source="f", line_no=2, value=bad, arrived_at=ARRIVED)]
    df = spark.createDataFrame(rows, rating_lines.RAW_LINES_DDL)
    with pytest.raises(PySparkException):
        rating_lines.parse_strict(df).collect()


CATALOGUE = [
    '10::"Quoted" Tale (1991)::Drama',
    "20::Alpha: One, The (1990)::Drama|Comedy",
    "30::Café (1992)",
    "40::Left::Right::Drama",
    "50::::Drama",
    " 60 :: Blank Lead (2000)::(no genres listed)",
    "20::Alpha: One, The (1990)::Drama|Comedy",
    "20::Alpha Two (1991)::Drama",
]


@pytest.fixture(scope="module")
def catalogue_lines(spark):
    return spark.createDataFrame([Row(value=v) for v in CATALOGUE], "value string")


def test_titles_keep_text_as_written(catalogue_lines):
    got = sorted(tuple(r) for r in catalogue.parse_titles(catalogue_lines).collect())
    assert got == sorted([
        (10, '"Quoted" Tale (1991)'), (20, "Alpha: One, The (1990)"), (30, "Café (1992)"),
        (40, "Left"), (50, ""), (60, " Blank Lead (2000)"),
        (20, "Alpha: One, The (1990)"), (20, "Alpha Two (1991)"),
    ])


def test_titles_fail_on_unreadable_line(spark):
    df = spark.createDataFrame([Row(value="10::A::B"), Row(value="x::Title")], "value string")
    with pytest.raises(PySparkException):
        catalogue.parse_titles(df).collect()


def test_genres_follow_the_third_field(catalogue_lines):
    got = {(r["item_id"], r["genre"]) for r in catalogue.item_genres(catalogue_lines).collect()}
    assert (20, "Comedy") in got and (40, "Right") in got
    assert not any(item == 60 or item == 30 for item, _ in got)


def test_quality_report_lists_each_issue(catalogue_lines):
    rows = {(r["item_id"], r["issue"]) for r in catalogue.quality_report(catalogue_lines).collect()}
    assert {(20, "duplicate_line"), (20, "duplicate_id"), (50, "empty_title"),
            (40, "title_has_separator"), (30, "no_genres"), (60, "no_genres"),
            (60, "untrimmed")} <= rows
    assert not any(item == 10 for item, _ in rows)


def test_strict_parser_fails_even_when_only_counting(spark):
    rows = [Row(source="f", line_no=1, value="1::10::5", arrived_at=ARRIVED),
            Row(source="f", line_no=2, value="1::2", arrived_at=ARRIVED)]
    df = spark.createDataFrame(rows, rating_lines.RAW_LINES_DDL)
    with pytest.raises(PySparkException):
        rating_lines.parse_strict(df).count()
