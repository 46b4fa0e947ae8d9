"""Tests for the physical plan properties that jobs rely on to scale to large inputs."""

import re
from datetime import date

import pytest

from spokehouse.operators.staging import staged_trips
from spokehouse.plans.catalog import get_all_jobs
from spokehouse.sources.feeds import RAW_TRIPS, TRIP_RECORDS
from spokehouse.warehouse.models import fact_table, facts_by_month
from spokehouse.warehouse.months import read_facts_between
from tests.samples import AS_OF, make_feed_df, record

JOBS = get_all_jobs()
VIEWS = [
    "bike_utilization",
    "hourly_station_activity",
    "popular_routes",
    "trip_duration_analysis",
    "user_type_analysis",
]
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explained(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [*VIEWS, "fleet_peak_concurrency", "snap_dockless_trip_ends"]
)
def test_plans_avoid_broadcast_cross_join_udf_and_single_partition(
    spark, supplied_dir, explained, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = explained(JOBS[name](spark, supplied_dir)).split("===== Subqueries")[0]
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, supplied_dir, explained
):
    plan = explained(JOBS["route_volume_maturity"](spark, supplied_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "starttime",
        "stoptime",
        "start_station_id",
        "end_station_id",
    ]
    assert re.search(r"PushedFilters: .*IsNotNull\(start_station_id\)", plan)


@pytest.mark.parametrize(
    "name, ranks", [("bike_utilization", 3), ("bike_maintenance_flags", 0)]
)
def test_fleet_ranks_scan_once_and_prune_unused_joins(
    spark, supplied_dir, explained, name, ranks
):
    bikes_df = JOBS[name](spark, supplied_dir)
    bikes_df.collect()
    final_plan = explained(bikes_df, "simple").split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert final_plan.count("LeftOuter") == ranks


@pytest.mark.parametrize(
    "name, shuffles", [("user_type_analysis", 3), ("user_month_summary", 2)]
)
def test_rider_distinct_counts_avoid_expand_and_extra_shuffles(
    spark, supplied_dir, explained, name, shuffles
):
    plan = explained(JOBS[name](spark, supplied_dir), "simple")
    assert "Expand" not in plan and plan.count("Exchange") == shuffles


def test_distinct_bike_count_avoids_expand_and_collect_set(
    spark, supplied_dir, explained
):
    assert not re.search(
        "Expand|collect_set",
        explained(JOBS["user_minute_intensity"](spark, supplied_dir)),
    )


def test_each_payload_is_parsed_once(spark, supplied_dir, explained):
    staged_df = staged_trips(RAW_TRIPS.read(spark, supplied_dir), AS_OF).filter(
        "tripduration > 60"
    )
    assert explained(staged_df).count("from_json(") == 1


@pytest.mark.parametrize(
    "feed, model", [(RAW_TRIPS, staged_trips), (TRIP_RECORDS, facts_by_month)]
)
def test_wide_projections_stay_under_jit_method_size_limit(
    spark, supplied_dir, explained, configure, feed, model
):
    configure("spark.sql.adaptive.enabled", "false")
    generated_code = explained(model(feed.read(spark, supplied_dir), AS_OF), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_date_range_read_prunes_other_month_partitions(spark, tmp_path):
    start_times = [
        "2025-11-30",
        "2025-12-14",
        "2025-12-15",
        "2026-01-14 23:59:59",
        "2026-01-15",
        "2026-12-20",
    ]
    table = fact_table(spark, str(tmp_path))
    table.replace(facts_by_month(make_feed_df(spark, map(record, start_times)), AS_OF))
    for partition in ("trip_year=2025/trip_month=11", "trip_year=2026/trip_month=12"):
        (path,) = tmp_path.glob(f"facts/*/{partition}/part-*.parquet")
        # Corrupt the file so that the query fails if this partition is not pruned.
        path.write_bytes(b"not parquet")
    assert read_facts_between(table, date(2025, 12, 15), date(2026, 1, 14)).count() == 2
