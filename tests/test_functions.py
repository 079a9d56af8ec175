"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from farehouse.functions.amounts import (
    to_amount,
    exact_difference,
    percent,
    rounded_mean,
    rounded_sum,
    total,
)
from farehouse.functions.csv_text import split_line
from farehouse.functions.labels import (
    standard_city,
    standard_payment_method,
    standard_status,
)
from farehouse.functions.parsing import read_flag, read_id, read_number, read_time
from farehouse.plans.cleaning import clean_versions
from farehouse.sources.extract import read_feed
from tests.compare import get_query_plan, collect_rows
from tests.made_up import EDGE_CASE_STRINGS, format_csv_line, make_df


def assert_function_results(spark, column_fn, expected: dict) -> None:
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_rows(df.select("text", column_fn(F.col("text"))))) == expected


def test_parses_supported_timestamp_formats(spark):
    timestamp = dt.datetime(2024, 2, 26, 8, 5, 9)
    expected = {
        "2024-02-26 08:05:09": timestamp,
        "2024-02-26T08:05:09": timestamp,
        " 2024-2-26 8:5:9\t": timestamp,
        "2024-02-26T08:05:09Z": timestamp,
        "2024-02-26 13:35:09+05:30": timestamp,
        "2024-02-26 13:35:09 Asia/Kolkata": timestamp,
        "2024-02-26 08:05:09.25": timestamp.replace(microsecond=250_000),
        "2024-02-26 08:05": timestamp.replace(second=0),
        "2024-02-26 09:05+01": timestamp.replace(second=0),
        "2024-02-29": dt.datetime(2024, 2, 29),
        "2024-02": dt.datetime(2024, 2, 1),
        "2024": dt.datetime(2024, 1, 1),
    }
    assert_function_results(spark, read_time, expected)


def test_invalid_timestamps_parse_to_null(spark):
    out_of_range = [
        "2024-13-01 00:00:00",
        "2024-02-30 08:00:00",
        "2023-02-29",
        "2024-02-26 24:00:00",
        "0000-01-01",
    ]
    unsupported_formats = [
        None,
        "",
        " ",
        "INVALID",
        "26/02/2024 08:05",
        "08:05:09",
        "T08:05",
        "now",
        "epoch",
        "20240226",
    ]
    assert_function_results(
        spark, read_time, dict.fromkeys(out_of_range + unsupported_formats)
    )


def test_standard_length_and_padded_timestamps_parse_identically(spark):
    suffixes = itertools.product("05:.+Z \x01", repeat=5)
    df = make_df(
        spark,
        "text string",
        [("2024-02-26 08:" + "".join(suffix),) for suffix in suffixes],
    ).repartition(4)
    padded = F.concat(F.lit(" "), "text")
    assert (
        collect_rows(df.where(~read_time(F.col("text")).eqNullSafe(read_time(padded))))
        == []
    )


def test_parses_only_finite_decimal_numbers(spark):
    valid = {
        "182.40": 182.4,
        " 182 ": 182.0,
        "-5": -5.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1e2": 100.0,
        "0": 0.0,
    }
    invalid = [
        None,
        "",
        "N/A",
        "NaN",
        "Infinity",
        "1e999",
        "₹182.40",
        "182,40",
        "6.4 km",
        "12f",
        "0x1p3",
        ".",
    ]
    assert_function_results(spark, read_number, valid | dict.fromkeys(invalid))


def test_parses_booleans(spark):
    true_cases = dict.fromkeys(["true", "T", " Yes ", "y", "1"], True)
    false_cases = dict.fromkeys(["FALSE", "f", "No", "\tn", "0"], False)
    assert_function_results(
        spark,
        read_flag,
        true_cases | false_cases | dict.fromkeys([None, "", "maybe", "2", "on"]),
    )


def test_ids_are_plain_64_bit_integers(spark):
    valid = {"007": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    assert_function_results(
        spark,
        read_id,
        valid | dict.fromkeys(["", "+1", " 1", "1\n", "1.0", "T-1", "१", str(2**63)]),
    )


def test_city_normalization_replaces_only_exact_aliases(spark):
    expected = {
        "HYD": "Hyderabad",
        "delhi": "Delhi",
        "hyd": "hyd",
        " delhi ": " delhi ",
        "": None,
        None: None,
    }
    assert_function_results(spark, standard_city, expected)


def test_status_normalization_trims_spaces_but_not_tabs(spark):
    assert_function_results(
        spark,
        standard_status,
        {" Completed ": "COMPLETED", "ongoing\t": "ONGOING\t", "  ": "", "": None},
    )


def test_payment_method_normalization_capitalizes_each_word(spark):
    expected = {
        "UPI": "Upi",
        " credit  CARD ": "Credit  Card",
        "NET-BANKING": "Net-banking",
        "éCLAIR": "Éclair",
    }
    assert_function_results(
        spark,
        standard_payment_method,
        expected | {"debit\xa0card": "Debit\xa0card", "": None},
    )


def test_capitalization_uses_uppercase_not_titlecase(spark):
    assert_function_results(
        spark,
        standard_payment_method,
        {"ßeta": "SSeta", " ǆep  ßETA": "Ǆep  SSeta", "ﬁat": "FIat"},
    )


def test_capitalization_preserves_punctuation_and_inner_whitespace(spark):
    texts = [
        "".join(chars) for chars in itertools.product("ß {}[],\n\U00010428", repeat=4)
    ]
    words = {text: text.strip(" ").split(" ") for text in texts}
    expected = {
        text: " ".join(word[:1].upper() + word[1:] for word in words[text])
        for text in texts
    }
    assert_function_results(spark, standard_payment_method, expected)


def test_cleaning_uses_whole_stage_codegen(spark, small_extract):
    plan = get_query_plan(clean_versions(read_feed(spark, small_extract)))
    assert plan.count("*(1) Project") == plan.count("Project") == 1


def test_split_line_unquotes_csv_fields(spark):
    texts = [
        text for text in EDGE_CASE_STRINGS if "\n" not in text and "\r" not in text
    ]
    records = [["", text, "plain", text] for text in texts] + [
        ['a "very" long one, ' * 20_000, ""]
    ]
    assert_function_results(
        spark, split_line, {format_csv_line(fields): fields for fields in records}
    )


def test_split_line_returns_null_for_malformed_quoting(spark):
    assert_function_results(
        spark,
        split_line,
        dict.fromkeys(
            ['"open,1', 'in"side,1', '"closed"early,1', '1, "padded"', '"""']
        ),
    )


def test_rounded_sum_avoids_floating_point_error(spark):
    fares = {
        "half": [1.005],
        "negative": [-1.005],
        "tiny": [0.001] * 5,
        "absurd": [1e30, 2.5, -1e30],
        "none": [None],
    }
    df = make_df(
        spark,
        "name string, fare double",
        [(name, fare) for name in fares for fare in fares[name]],
    )
    sums_df = df.groupBy("name").agg(rounded_sum(F.col("fare")))
    assert dict(collect_rows(sums_df)) == {
        "half": 1.01,
        "negative": -1.01,
        "tiny": 0.01,
        "absurd": 2.5,
        "none": 0.0,
    }


def test_rounded_sum_matches_decimal_arithmetic_across_magnitudes(spark):
    rng = random.Random(7)

    def make_random_decimal() -> Decimal:
        return Decimal(rng.randrange(-(10**4), 10 ** rng.randrange(1, 14))).scaleb(
            -rng.choice([0, 2, 2, 3, 7])
        )

    groups = {key: [make_random_decimal() for _ in range(6)] for key in range(300)}
    df = make_df(
        spark,
        "key int, fare double",
        [(key, float(fare)) for key in groups for fare in groups[key]],
    )
    expected = {
        key: float(sum(fares).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for key, fares in groups.items()
    }
    assert (
        dict(collect_rows(df.groupBy("key").agg(rounded_sum(F.col("fare")))))
        == expected
    )


def test_rounded_mean_rounds_half_away_from_zero(spark):
    df = make_df(spark, "fare double", [(0.02,), (2.01,)])
    assert collect_rows(
        df.agg(rounded_mean(total(to_amount(F.col("fare"))), F.count("*")))
    ) == [(1.02,)]


def test_percentages_and_differences(spark):
    df = make_df(
        spark,
        "a double, b double",
        [(201.0, 20_000.0), (0.3, 0.1), (1.0, 0.0), (1.0, None)],
    )
    actual = collect_rows(
        df.select(
            percent(F.col("a"), F.col("b")), exact_difference(F.col("a"), F.col("b"))
        )
    )
    assert actual == [(1.01, -19_799.0), (300.0, 0.2), (None, 1.0), (None, None)]
