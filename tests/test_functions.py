import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from farelake.functions import clock, exact
from farelake.functions.batches import Batch, batch_columns
from farelake.functions.names import quote_literal
from tests.support import at, make_df, collect_sorted_rows

EPOCH = datetime(1970, 1, 1)
TIMES = [
    "1969-12-31 23:59:58.5",
    "2024-03-10 02:30:00.75",
    "2023-11-05 01:30",
    "9999-12-31 23:59",
]


def round_half_up(value, quantum="0.01"):
    return value.quantize(Decimal(quantum), ROUND_HALF_UP)


def test_timestamp_ntz_functions_ignore_session_time_zone(spark):
    timestamps = sorted(map(at, TIMES))
    time_col = F.col("time")
    result_df = make_df(
        spark, [(ts,) for ts in timestamps], time="timestamp_ntz"
    ).select(
        clock.epoch_seconds(time_col),
        clock.epoch_micros(time_col),
        clock.from_epoch_micros(clock.epoch_micros(time_col)),
        clock.hour_start(time_col),
        clock.month_label(time_col),
        clock.iso_weekday(time_col),
    )
    assert collect_sorted_rows(result_df) == [
        (
            (ts - EPOCH) // timedelta(seconds=1),
            (ts - EPOCH) // timedelta(microseconds=1),
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
            f"{ts:%Y-%m}",
            ts.isoweekday(),
        )
        for ts in timestamps
    ]


def test_sums_and_means_match_decimal_rounding(spark):
    rng = random.Random(1)
    groups = [
        [Decimal(rng.randint(-9999, 9999)) / 1000 for _ in range(2)] for _ in range(500)
    ]
    groups += [[Decimal("1.005")], [Decimal("-1.005")], [Decimal("999999999.995")] * 3]
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    amount_col = F.col("amount")
    result_df = (
        make_df(spark, rows, key="bigint", amount="double")
        .groupBy("key")
        .agg(
            exact.exact_sum(amount_col),
            exact.rounded_sum(amount_col),
            exact.rounded_mean(amount_col),
        )
    )
    assert collect_sorted_rows(result_df) == [
        (
            key,
            *map(
                float,
                (
                    sum(group),
                    round_half_up(sum(group)),
                    round_half_up(sum(group) / len(group)),
                ),
            ),
        )
        for key, group in enumerate(groups)
    ]


def test_rounding_matches_decimal_across_precisions_and_magnitudes(spark):
    rng = random.Random(2)
    groups = [
        [1.0049996],
        [-1.0049996],
        [1.0049996, 1.0050004],
        [1.0049999999999997],
        [4e-7],
    ]
    groups += [
        [1e19, 2.0],
        [1e17],
        [1e19, 2.5, -1e19],
        [99999999999.995],
        [1e-30],
        [1e300, 1e299],
    ]
    groups += [
        [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 14) for _ in "ab"]
        for _ in range(500)
    ]
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    amount_col = F.col("amount")
    result_df = (
        make_df(spark, rows, key="bigint", amount="double")
        .groupBy("key")
        .agg(
            exact.exact_sum(amount_col),
            exact.rounded_sum(amount_col),
            exact.rounded_mean(amount_col),
        )
    )
    with localcontext(Context(prec=400)):
        for group, (_, unrounded, *rounded) in zip(
            groups, collect_sorted_rows(result_df), strict=True
        ):
            total = sum(Decimal(repr(value)) for value in group)
            assert unrounded == pytest.approx(float(total), rel=1e-13, abs=0)
            assert rounded == [
                float(round_half_up(total)),
                float(round_half_up(total / len(group))),
            ]


def test_ratio_just_below_half_cent_avoids_double_rounding(spark):
    ratio_col = exact.rounded_ratio(F.lit(5 * 10**9 - 1), F.lit(10**12))
    assert collect_sorted_rows(
        spark.range(1).select(ratio_col, exact.rounded_ratio(F.lit(1), F.lit(0)))
    ) == [(0.0, None)]


def test_non_finite_amounts_are_treated_as_null(spark):
    amounts_df = make_df(
        spark, [(float("nan"),), (float("inf"),), (None,), (3.0,)], amount="double"
    )
    assert collect_sorted_rows(amounts_df.agg(exact.rounded_mean(F.col("amount")))) == [
        (3.0,)
    ]


def test_to_cents_rounds_half_away_from_zero(spark):
    values = [Decimal(step) / 1000 for step in range(-20_000, 20_000)]
    amounts_df = make_df(spark, [(float(value),) for value in values], amount="double")
    assert collect_sorted_rows(
        amounts_df.select("amount", exact.to_cents(F.col("amount")))
    ) == [(float(value), int(round_half_up(value * 100, "1"))) for value in values]


def test_batch_columns_use_second_path_segment_and_first_year_month(spark):
    expected = [
        ("a/b/c/year=2023/month=123/year=2020/month=01/f", "b", "2023", "12"),
        ("raw/green/year=2024/month=01/f", "green", "2024", "01"),
        ("raw/green/year=2024/month=1/f", None, None, None),
        ("raw/green/year=24/year=2024/month=02/f", "green", "2024", "02"),
        ("year=2024/month=03", "month=03", "2024", "03"),
    ]
    paths_df = make_df(spark, [row[:1] for row in expected], path="string")
    assert (
        collect_sorted_rows(paths_df.withColumns(batch_columns(F.col("path"))))
        == expected
    )


def test_batch_string_round_trips():
    batch = Batch("yellow-trip-data", "2024", "01")
    assert Batch.parse(str(batch)) == batch
    with pytest.raises(ValueError):
        Batch.parse("yellow-trip-data/2024/1")


def test_quote_literal_preserves_special_characters(spark):
    text = "it's \\ ${spark.app.name} `x`"
    assert spark.sql(f"SELECT {quote_literal(text)}").first()[0] == text
