"""Tests for date parsing, formatting and arithmetic."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from idlemast.functions.dates import (
    format_report_date,
    lookback_cutoff,
    parse_mixed_date,
    vacancy_duration_columns,
)
from idlemast.operators.conform import parse_dates
from tests.comparing import assert_rows_equal
from tests.export_files import parse_date


def test_parse_mixed_date_matches_stdlib(spark):
    choice = random.Random(0).choice
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2023-2-01",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "3/10/2024",
        "03/9/2024",
    ]
    dates += [
        "13/1/2024",
        "2/30/2023",
        "4/5/22",
        "0/1/2024",
        "12/31/9999",
        "1/1/12024",
        "١/١/٢٠٢٤",
    ]
    hours = ["0", "00", "2", "02", "11", "12", "13", "23", "24"]
    minutes_or_seconds = [":00", ":30", ":59", ":60", ":5"]
    date_strings = {
        choice(["", "", "", " ", "\t"])
        + choice(dates)
        + choice(
            [
                "",
                choice([" ", " ", " ", "T", "  "])
                + choice(hours)
                + choice(minutes_or_seconds)
                + choice(["", choice(minutes_or_seconds)]),
            ]
        )
        + choice(["", "", "", " AM", " PM", " AM", " PM", " pm", "Z", " ", "\n"])
        for _ in range(20_000)
    }
    parsed_df = spark.createDataFrame(list(zip(date_strings)), "text string").select(
        "*", parse_mixed_date(F.col("text"))
    )
    assert sum(parse_date(text) is not None for text in date_strings) > 100
    assert_rows_equal(parsed_df, [(text, parse_date(text)) for text in date_strings])


def test_lookback_cutoff_clamps_to_end_of_shorter_month(spark):
    cutoffs = [
        lookback_cutoff(as_of, 18)
        for as_of in (date(2024, 9, 13), date(2024, 8, 31), date(2024, 5, 31))
    ]
    expected = (datetime(2023, 3, 13), datetime(2023, 2, 28), datetime(2022, 11, 30))
    assert_rows_equal(spark.range(1).select(cutoffs), [expected])


def test_report_dates_are_month_first_and_omit_time_at_midnight(spark):
    literals = [
        "DATE '2024-03-09'",
        "TIMESTAMP_NTZ '2024-03-09 00:00:00'",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00'",
    ]
    formatted_df = spark.range(1).select(
        [format_report_date(F.expr(literal)) for literal in literals]
    )
    assert_rows_equal(
        formatted_df, [("03/09/2024", "03/09/2024", "03/10/2024 02:30:00")]
    )


def test_vacancy_months_and_years_truncate_toward_zero(spark):
    start_dates = [date(2024, 10, 28), date(2023, 9, 15), date(2023, 9, 14)]
    df = spark.createDataFrame(list(zip(start_dates)), "vacant_since date")
    assert_rows_equal(
        df.select(*vacancy_duration_columns(date(2024, 9, 13)).values()),
        [(-45, -1, 0), (364, 12, 0), (365, 12, 1)],
    )


def test_parse_dates_accepts_dates_and_strings_and_raises_on_invalid_values(spark):
    row = (date(2020, 1, 2), "1/2/2020 3:04 PM", " ", "soon")
    df = spark.createDataFrame([row], "a date, b string, c string, d string")
    assert_rows_equal(
        parse_dates(df, "abc"),
        [(datetime(2020, 1, 2), datetime(2020, 1, 2, 15, 4), None, "soon")],
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable date in d: soon"):
        parse_dates(df, "d").collect()
