from __future__ import annotations

import hashlib
import hmac
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, settings, collect_tuples
from txlake.functions import dates, money, text
from txlake.functions.hashing import make_hmac_hasher


def evaluate(spark, column_func, values, data_type="string"):
    df = create_df(spark, enumerate(values), f"at int, value {data_type}")
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("at", column_func(F.col("value")))),
            key=lambda row: row[0],
        )
    ]


def check(spark, column_func, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_func, list(cases), data_type))) == cases
    )


def test_whitespace_matches_unicode_white_space_property(spark):
    # Python also treats the four information separators as whitespace; Unicode does not.
    python_whitespace = {c for c in map(chr, range(sys.maxunicode)) if c.isspace()}
    assert set(text.WHITESPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")
    padded_names = [f"{c}a{c}b{c}{c}c{c}" for c in text.WHITESPACE]
    assert set(evaluate(spark, text.clean_name, padded_names)) == {"A B C"}


def test_clean_name_is_idempotent(spark):
    cases = {
        " peña\t sur ": "PEÑA SUR",
        "straße": "STRASSE",
        " ": None,
        "a​b": "A​B",
        None: None,
    }
    check(spark, text.clean_name, cases)
    check(spark, lambda col: text.clean_name(text.clean_name(col)), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_accepts_only_supported_formats(spark, ansi):
    cases = {
        "2022/3/6": datetime(2022, 3, 6),
        "2022-04-03 2:30": datetime(2022, 4, 3, 2, 30),
        "2022-03-16T23:59:59.99999999": datetime(2022, 3, 16, 23, 59, 59, 999999),
        **dict.fromkeys(
            [
                "2022-02-29",
                "2022-03/16",
                "0000-01-01",
                "2022",
                "2022-03-16 24:00",
                "2022-03-16\n",
                None,
            ]
        ),
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(spark, dates.parse_timestamp, cases)


def test_repair_date_reports_detected_format(spark):
    day = date(2022, 3, 4)
    cases = {
        "2022/3/4 23:00Z\r": (day, "year_first"),
        "20220304": (day, "compact"),
        "04-03-2022": (day, "day_first"),
        "03/16/2022": (None, "unreadable"),
        "\r": (None, "missing"),
    }
    repaired = evaluate(spark, dates.repair_date, list(cases))
    assert [tuple(result.values()) for result in repaired] == list(cases.values())


def test_converts_offset_and_local_timestamps_to_utc(spark):
    offset_cases = {
        "2022-01-01T01:00:00+05:30": datetime(2021, 12, 31, 19, 30),
        "2022-06-01 00:10:00-00:30": datetime(2022, 6, 1, 0, 40),
        "2022-06-01 00:10:00": None,
    }
    check(spark, dates.offset_text_to_utc, offset_cases)
    time_zone = "America/Mexico_City"
    dst_gap_time = datetime(2022, 4, 3, 2, 30)
    dst_overlap_time = datetime(2022, 10, 30, 1, 30)
    utc_cases = {
        dst_gap_time: datetime(2022, 4, 3, 8, 30),
        dst_overlap_time: datetime(2022, 10, 30, 6, 30),
    }
    check(
        spark,
        lambda col: dates.local_time_to_utc(col, time_zone),
        utc_cases,
        "timestamp_ntz",
    )
    classification_cases = {
        dst_gap_time: "skipped",
        dst_overlap_time: "ambiguous",
        datetime(2022, 10, 30, 2): "ok",
    }
    check(
        spark,
        lambda col: dates.classify_local_time(col, time_zone),
        classification_cases,
        "timestamp_ntz",
    )
    check(
        spark,
        dates.hour_start,
        {dst_gap_time: datetime(2022, 4, 3, 2)},
        "timestamp_ntz",
    )


def test_parse_amount_accepts_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(["1e3", "12,50", "1.234", "9" * 17, "NaN", ""])
    check(
        spark,
        money.parse_amount,
        {" -7.5\t": Decimal("-7.50"), "9" * 16: Decimal("9" * 16), **invalid_cases},
    )


def test_normalizes_only_unambiguous_amounts(spark):
    cases = {
        "$12.50": "12.50",
        " -12,5\t": "-12.5",
        "$1,200.00": "1200.00",
        "1,200": None,
        "12e3": None,
        None: None,
    }
    check(spark, money.plain_amount_text, cases)


# Both secrets are dummy test values; the second is longer than the SHA-256 block size.
@pytest.mark.parametrize("secret", ["not-a-real-secret", "long-made-up-secret" * 9])
def test_hasher_matches_hmac_and_does_not_leak_key_in_query_plan(spark, secret, capsys):
    expected = hmac.new(secret.encode(), "peña".encode(), hashlib.sha256).hexdigest()
    check(spark, make_hmac_hasher(spark, secret), {"peña": expected, None: None})
    spark.range(1).select(
        make_hmac_hasher(spark, secret)(F.col("id").cast("string"))
    ).explain(extended=True)
    plan = capsys.readouterr().out
    assert secret not in plan and "0x" not in plan and "X'" not in plan
