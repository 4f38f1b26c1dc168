"""Unit tests for column functions on hand-picked values. All email addresses are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, timestamp_micros

from searchtrail.functions import text, times
from searchtrail.session import create_local_dataframe, settings
from tests.support import parse_timestamp


def assert_function_results(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    input_df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def test_fold_normalizes_only_case_and_ascii_whitespace(spark):
    cases = {
        " The\t\r\n  END ": "the end",
        "a\vb\fc": "a b c",
        "НОЧЬ": "ночь",
        "a\xa0": "a\xa0",
        " \n": "",
        None: None,
    }
    assert_function_results(spark, text.fold, cases)
    assert_function_results(
        spark,
        text.has_words,
        {value: bool(normalized) for value, normalized in cases.items() if value},
    )


def test_capitalize_first_preserves_remaining_characters(spark):
    assert_function_results(
        spark,
        text.capitalize_first,
        {"tv": "Tv", "TV": "TV", "box set": "Box set", "": "", None: None},
    )


def test_length_counts_utf16_code_units(spark):
    assert_function_results(spark, text.utf16_length, {"": 0, "é": 1, "🌙a": 3})


def test_validates_email_format(spark):
    valid = ["a@b.c", "a.b@c.d.e", "a@..c", "a@b..", "ü@ö.ß"]
    invalid = [
        "a@b",
        "@b.c",
        "a@.c",
        "a@b.",
        "a@b@c.d",
        "a@b.c\n",
        "a\xa0@b.c",
        "\N{BOM}a@b.c",
        f"a@{'.' * 50_000} ",
    ]
    assert_function_results(
        spark,
        text.is_email,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parses_iso_timestamps_strictly_in_any_session_time_zone(spark, zone):
    valid = {
        "2024-03-10 02:30:00": parse_timestamp("2024-03-10 02:30"),
        "2024-09-01T01:02:03.4Z": parse_timestamp("2024-09-01 01:02:03.400"),
        "2024-09-01T01:02:03+07:00": parse_timestamp("2024-08-31 18:02:03"),
        "2024-12-31 23:45:00.000001-00:30": parse_timestamp(
            "2025-01-01 00:15:00.000001"
        ),
    }
    invalid = [
        *(
            None,
            "",
            "NaT",
            "2024-09-01",
            "2024-09-01 10:00",
            "2024-9-01 10:00:00",
            "2024-09-31 10:00:00",
        ),
        *(
            "2024-09-01 24:00:00",
            "2024-09-01 10:00:60",
            "2024-09-01 10:00:00.1234567",
            "2024-09-01 10:00:00\n",
        ),
        *(
            "2024-09-01 10:00:00+0700",
            "2024-09-01 10:00:00+07:60",
            "2024-09-01 10:00:00+25:00",
        ),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_function_results(
            spark, times.parse_iso, {**valid, **dict.fromkeys(invalid)}
        )
        epoch_cases = {
            1_725_152_523_000_001: parse_timestamp("2024-09-01 01:02:03.000001"),
            None: None,
        }
        assert_function_results(
            spark,
            lambda micros: times.to_utc_ntz(timestamp_micros(micros)),
            epoch_cases,
            "long",
        )


def test_parses_utc_offset_from_time_zone_label(spark):
    cases = {
        "K (UTC+8)": timedelta(hours=8),
        "D (UTC-3:30)": timedelta(hours=-3.5),
        "(UTC+1) x": None,
        "local": None,
    }
    assert_function_results(spark, times.zone_label_offset, cases)


def test_classifies_time_of_day_and_weekends(spark):
    periods = {
        "05:59:59.999999": "Night",
        "06:00": "Morning",
        "12:00": "Afternoon",
        "18:00": "Evening",
    }
    cases = {
        parse_timestamp(f"2024-03-04 {time_of_day}"): period
        for time_of_day, period in periods.items()
    }
    assert_function_results(
        spark, times.time_period, {**cases, None: "Evening"}, "timestamp_ntz"
    )
    weekend_cases = {
        parse_timestamp("2024-03-08 23:59"): False,
        parse_timestamp("2024-03-09"): True,
        parse_timestamp("2024-03-10 23:59"): True,
        None: False,
    }
    assert_function_results(spark, times.is_weekend, weekend_cases, "timestamp_ntz")


def test_activeness_can_exceed_100_percent(spark):
    assert_function_results(
        spark,
        times.activeness,
        {0: "0.00", 2: "6.67", 30: "100.00", 31: "103.33", 300: "1,000.00"},
        "long",
    )


def test_month_arithmetic_parsing_and_validation():
    assert times.previous_month("2025-01") == "2024-12"
    assert times.parse_month("2024-09") == (2024, 9)
    with pytest.raises(ValueError, match="yyyy-MM"):
        times.validate_month("2024-09' OR 1=1")
