import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.layouts import YELLOW
from farelake.operators import queries
from farelake.operators.duplicates import duplicate_groups, deduplicate_by_key
from farelake.operators.near_duplicates import near_duplicate_clusters
from farelake.operators.ranks import exact_quantiles, linear_buckets, log_buckets
from farelake.operators.summary import SUMMARY_COLUMNS, summarise, summary_changes
from farelake.operators.trips import enrich
from farelake.operators.zones import with_boroughs
from farelake.runtime.session import scoped_settings
from tests.support import (
    assert_matches_reference_sql,
    at,
    make_batched_trips_df,
    delivery,
    make_df,
    name_of,
    raw_path,
    collect_sorted_rows,
    make_trip,
    make_zones_df,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.normalize_trips, "operators/normalized_trips"),
        (queries.enrich_trips, "operators/enriched_trips"),
        (queries.etl_row_counts, "operators/step_row_counts"),
        (queries.load_zone_csv, "operators/zone_id_statuses"),
        (queries.lookup_coverage_gaps, "operators/coverage_gaps"),
        (queries.upload_job_arguments, "operators/job_arguments"),
        (queries.reconcile_uploads_with_files, "operators/upload_reconciliation"),
        (queries.duplicate_trip_groups, "operators/duplicate_groups"),
        (queries.near_duplicate_trip_clusters, "operators/near_duplicate_clusters"),
    ],
    ids=name_of,
)
def test_query_matches_reference_sql(spark, data_dir, duck, query, statement):
    assert_matches_reference_sql(query(spark, data_dir), duck, statement)


def test_summary_edge_cases_match_hand_computed_values(spark):
    def make_charges(fare, extra=0.0, tip=0.0):
        return dict(
            fare_amount=fare,
            extra=extra,
            tip_amount=tip,
            total_amount=fare + extra + tip,
        )

    trips = [
        make_trip(),
        make_trip(),
        make_trip(
            minutes=30,
            vendorid=None,
            passenger_count=None,
            trip_distance=5.0,
            **make_charges(25.0)
        ),
        make_trip("2024-01-31 23:50", 20),
        make_trip("2023-12-31 23:50", 20),
        make_trip(route=(None, 2)),
        make_trip(minutes=None),
        make_trip(
            minutes=-1.5,
            route=(99, 1),
            passenger_count=2.0,
            trip_distance=1.0,
            **make_charges(-5.0)
        ),
        make_trip(
            minutes=20,
            route=(4, 5),
            vendorid=None,
            trip_distance=3.0,
            **make_charges(12.0, 0.5, 1.5)
        ),
    ]
    summary_df = summarise(
        enrich(make_batched_trips_df(spark, trips), make_zones_df(spark))
    )
    assert collect_sorted_rows(summary_df, *SUMMARY_COLUMNS) == [
        ("Manhattan", "Queens", 2, 3.0, 16.67, 1.0, 17.0, 1.33, 15.0, 0.67, 9.0, 50.0),
        ("Unknown", "N/A", 0, 3.0, 20.0, 1.0, 14.0, 1.5, 12.0, 0.5, 3.0, 20.0),
        (None, "EWR", 1, 1.0, -1.5, 2.0, -5.0, 0.0, -5.0, 0.0, 1.0, -1.5),
    ]
    assert summary_changes(summary_df, summary_df).isEmpty()


def test_lookup_above_broadcast_threshold_uses_shuffle_join(spark):
    trips_df = make_batched_trips_df(spark, [make_trip(), make_trip(route=(9, 2))])
    zones_df = make_zones_df(spark, [("3", "Bronx"), ("03", "Queens"), ("2", "EWR")])
    expected = [("Bronx", "EWR"), ("Queens", "EWR"), (None, "EWR")]
    for threshold, expect_broadcast in [("10MB", True), ("1b", False)]:
        with scoped_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            joined_df = with_boroughs(trips_df, zones_df)
            plan = joined_df._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan) == expect_broadcast
            assert collect_sorted_rows(joined_df, "puborough", "doborough") == expected


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_duplicate_groups_handles_edge_cases(spark, broadcast_limit):
    def collect_duplicate_groups(rows):
        groups_df = duplicate_groups(delivery(spark, rows), YELLOW.key)
        return collect_sorted_rows(
            groups_df, "pulocationid", "copies", "files", "versions"
        )

    rows = [
        *[make_trip(None), make_trip(route=(None, 2)), {}] * 2,
        make_trip(route=(1, 2)),
        *(
            make_trip(route=(2, 2), vendorid=None, source_path=raw_path(name=name))
            for name in "aab"
        ),
        *(
            make_trip(route=(3, 2), extra=extra)
            for extra in (0.0, -0.0, np.nan, np.nan, None)
        ),
        *(make_trip(route=(4, 2), source_path=path) for path in ("", "", None)),
        *(make_trip(route=(5, 2), source_path=path) for path in ("", None)),
    ]
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert collect_duplicate_groups(rows) == [
            (2, 3, 2, 1),
            (3, 5, 1, 3),
            (4, 2, 1, 2),
        ]
        assert collect_duplicate_groups([]) == []


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_cols: F.col("pulocationid"))
    trips_df = delivery(
        spark, [make_trip(), make_trip(), make_trip(minutes=3), make_trip(minutes=4)]
    )
    assert collect_sorted_rows(
        duplicate_groups(trips_df, YELLOW.key), "copies", "versions"
    ) == [(2, 1)]


def test_deduplication_prefers_charge_over_refund_and_is_idempotent(spark):
    rows = [
        make_trip(total_amount=-13.0, source_path=raw_path(name="a")),
        make_trip(total_amount=None, source_path=raw_path(name="a")),
        make_trip(vendorid=2, source_path=raw_path(name="c")),
        make_trip(vendorid=6, source_path=raw_path(name="b")),
    ]
    deduped_df = deduplicate_by_key(delivery(spark, rows), YELLOW.key)
    assert collect_sorted_rows(deduped_df) == [(*rows[3].values(), 3)]
    assert collect_sorted_rows(
        deduplicate_by_key(deduped_df.drop("removed_rows"), YELLOW.key)
    ) == [(*rows[3].values(), 0)]


@pytest.mark.parametrize(
    "bucketing", [linear_buckets(1), linear_buckets(50), log_buckets(8)]
)
def test_exact_quantiles_are_independent_of_bucketing(spark, bucketing):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randint(-200, 200)) for _ in range(size)]
        for size in range(1, 30)
    }
    groups[None] = [7.0] * 500 + [rng.lognormvariate(0, 5) for _ in range(500)]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"low": 0.0, "quarter": 0.25, "odd": 0.37, "high": 1.0}
    values_df = make_df(spark, rows, key="bigint", value="double")
    result = collect_sorted_rows(
        exact_quantiles(values_df, ["key"], probabilities, bucketing)
    )
    assert len(result) == len(groups)
    for key, count, *quantiles in result:
        assert count == len(groups[key])
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


def brute_force_clusters(points):
    clusters = []
    for point in points:
        adjacent_clusters = [
            cluster
            for cluster in clusters
            if any(max(abs(point[0] - x), abs(point[1] - y)) <= 15 for x, y in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in adjacent_clusters]
        clusters.append(
            [point, *(member for cluster in adjacent_clusters for member in cluster)]
        )
    return [sorted(cluster) for cluster in clusters if len(cluster) > 1]


def test_near_duplicate_clusters_match_brute_force(spark):
    rng = random.Random(3)
    start = at("2024-01-05 10:00")
    offsets_by_vendor = {
        1: [(rng.randrange(800) / 2, rng.randrange(800) / 2) for _ in range(500)],
        2: [(rng.randrange(9000), rng.randrange(40)) for _ in range(600)],
        3: [(15 * step, -15 * step) for step in range(300)],
        4: [(0, 0), (15.000001, 0), (100, 100), (100, 100)],
    }

    def to_timestamp(seconds):
        return start + timedelta(seconds=seconds)

    rows = [
        make_trip(to_timestamp(x), vendorid=vendor, **{YELLOW.dropoff: to_timestamp(y)})
        for vendor, offsets in offsets_by_vendor.items()
        for x, y in offsets
    ]
    clusters_df = near_duplicate_clusters(
        make_batched_trips_df(spark, rows), ["vendorid"]
    )
    assert collect_sorted_rows(clusters_df) == sorted(
        (
            vendor,
            *map(to_timestamp, cluster[0]),
            to_timestamp(cluster[-1][0]),
            len(cluster),
        )
        for vendor, offsets in offsets_by_vendor.items()
        for cluster in brute_force_clusters(offsets)
    )
