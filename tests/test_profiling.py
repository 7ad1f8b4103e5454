from bisect import bisect_left, bisect_right

import pytest

from farelake.plain_sql import load_sql
from farelake.profiling import overview, queries
from farelake.profiling.sketches import TripKeySketches, estimate_quartiles
from tests.support import (
    assert_matches_reference_sql,
    get_file_mtimes,
    make_df,
    name_of,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.profile_shape, "profiling/table_shapes"),
        (queries.profile_head, "profiling/first_rows"),
        (queries.profile_distinct_values, "profiling/text_values"),
        (queries.profile_time_range, "profiling/time_ranges"),
        (queries.profile_describe_numbers, "profiling/number_statistics"),
        (queries.profile_describe_timestamps, "profiling/time_statistics"),
    ],
    ids=name_of,
)
def test_query_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches_reference_sql(query(spark, data_dir), duck, statement)


def assert_ranks_within(values, estimates, probabilities, rank_error):
    assert [values[0], *estimates, values[-1]] == sorted(
        [values[0], *estimates, values[-1]]
    )
    for estimate, probability in zip(estimates, probabilities):
        assert (
            bisect_left(values, estimate)
            <= (probability + rank_error) * len(values) + 1
        )
        assert (
            bisect_right(values, estimate)
            >= (probability - rank_error) * len(values) - 1
        )


def test_approx_quartiles_are_within_rank_error(spark, data_dir, duck):
    reference_rows = duck.sql(load_sql("profiling/sorted_numbers")).fetchall()
    result = collect_sorted_rows(queries.approx_describe_quartiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*row[:2], len(row[2] or [])) for row in reference_rows
    ]
    for (*_, values), (_, _, _, min_value, *quartiles, max_value) in zip(
        reference_rows, result
    ):
        if values:
            assert (min_value, max_value) == (values[0], values[-1])
            assert_ranks_within(values, quartiles, [0.25, 0.5, 0.75], 0.001)
        else:
            assert {min_value, *quartiles, max_value} == {None}


def test_approx_quartiles_stay_accurate_beyond_sketch_capacity(spark):
    num_rows = 3_000_000
    (row,) = collect_sorted_rows(
        estimate_quartiles({"numbers": spark.range(0, num_rows, numPartitions=12)})
    )
    assert_ranks_within(range(num_rows), row[4:7], [0.25, 0.5, 0.75], 0.001)


def test_approx_duration_percentiles_are_within_rank_error(spark, data_dir, duck):
    routes = duck.sql(load_sql("profiling/sorted_travel_times")).fetchall()
    result = collect_sorted_rows(
        queries.approx_route_duration_percentiles(spark, data_dir)
    )
    assert [row[:3] for row in result] == [(*row[:2], len(row[2])) for row in routes]
    for (*_, durations), row in zip(routes, result):
        assert_ranks_within(durations, row[3:], [0.5, 0.9, 0.99], 0.005)


def test_approx_distinct_key_counts_are_within_two_percent(spark, data_dir, duck):
    exact_counts = duck.sql(load_sql("profiling/distinct_trip_keys")).fetchall()
    result = collect_sorted_rows(queries.approx_distinct_trip_keys(spark, data_dir))
    assert result == [
        (*row[:3], pytest.approx(row[3], rel=0.02, abs=2)) for row in exact_counts
    ]


def test_sketch_stays_small_and_accurate_for_a_million_keys(spark, tmp_path):
    sketches = TripKeySketches(spark, str(tmp_path / "sketches"))
    for month, start_id in [("01", 0), ("02", 500_000)]:
        batch_df = spark.range(start_id, start_id + 1_000_000).selectExpr(
            "'green' AS vehicle_type",
            "'2024' AS year",
            f"'{month}' AS month",
            "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * id AS pickup_datetime",
            "pickup_datetime AS dropoff_datetime",
            "1L AS pulocationid",
            "2L AS dolocationid",
        )
        sketches.add(batch_df)
    assert collect_sorted_rows(sketches.estimates(), "year_month", "distinct_keys") == [
        (year_month, pytest.approx(key_count, rel=0.02))
        for year_month, key_count in [
            ("2024-01", 1e6),
            ("2024-02", 1e6),
            ("all", 1.5e6),
        ]
    ]
    assert all(path.stat().st_size < 2**18 for path in get_file_mtimes(tmp_path))


def test_head_sorts_nulls_last_and_keeps_duplicates(spark):
    df = make_df(
        spark, [(None, "a"), (2, None), (2, "b"), (2, "b")], n="bigint", text="string"
    )
    assert collect_sorted_rows(overview.head(df, 3)) == [
        (1, 2, "b"),
        (2, 2, "b"),
        (3, 2, None),
    ]
