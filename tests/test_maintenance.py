"""Tests for merging late-arriving and reloaded rows into existing tables."""

from datetime import date
from itertools import permutations

import pytest

from spokehouse.operators import versions
from spokehouse.operators.facts import build_trip_facts
from spokehouse.plans.maintenance.jobs import (
    incremental_station_totals,
    restate_route_totals,
)
from spokehouse.warehouse.models import fact_table, facts_by_month
from spokehouse.warehouse.months import refresh_months
from spokehouse.warehouse.reloads import RouteTotals, TripStore
from spokehouse.warehouse.station_totals import StationTotals
from tests.comparing import get_file_sizes, rows_of
from tests.samples import AS_OF, make_feed_df, record, write_feeds


def version(row_number, month, load, **overrides):
    return record(
        f"2026-{month:02d}-10 08:00",
        file_row_number=row_number,
        load_id=f"load-{load}",
        loaded_at=f"2026-06-{load:02d}",
        **overrides,
    )


STORED_VERSIONS = [version(1, 1, load=2), version(2, 2, load=2), version(3, 3, load=2)]


def make_trip_store(spark, store_dir):
    store = TripStore(spark, str(store_dir))
    store.initialise(make_feed_df(spark, STORED_VERSIONS))
    return store


def get_store_state(store):
    return rows_of(store.trips(), "file_row_number", "trip_month", "outcome")


def test_merge_moves_rows_and_rewrites_only_affected_partitions(spark, tmp_path):
    store = make_trip_store(spark, tmp_path)
    march_files = store.table.read(["trip_year=2026/trip_month=3"]).inputFiles()
    reloads_df = make_feed_df(
        spark, [version(1, 4, load=3), version(3, 5, load=1), version(9, 2, load=1)]
    )

    assert store.merge(reloads_df) == {
        f"trip_year=2026/trip_month={month}" for month in (1, 2, 4)
    }
    assert get_store_state(store) == [
        (1, 4, "updated"),
        (2, 2, "kept"),
        (3, 3, "kept"),
        (9, 2, "inserted"),
    ]
    assert store.table.read(["trip_year=2026/trip_month=3"]).inputFiles() == march_files
    assert store.merge(reloads_df) == set()


def test_older_version_does_not_restore_invalidated_row(spark, tmp_path):
    loads = [
        [version(1, 1, load=4, stoptime=None)],
        [version(1, 1, load=3), version(2, 5, load=3)],
    ]
    for i, ordered_loads in enumerate(permutations(loads)):
        store = make_trip_store(spark, tmp_path / str(i))
        for rows in ordered_loads:
            store.merge(make_feed_df(spark, rows))
        assert get_store_state(store) == [(2, 5, "updated"), (3, 3, "kept")]


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, stop_before_commit
):
    store = make_trip_store(spark, tmp_path)
    reloads_df = make_feed_df(spark, [version(1, 2, load=3)])
    initial_state = get_store_state(store)
    stop_before_commit("trip_versions")
    with pytest.raises(InterruptedError):
        store.merge(reloads_df)
    assert get_store_state(store) == initial_state
    store.merge(reloads_df)
    assert get_store_state(store) == [(1, 2, "updated"), *initial_state[1:]]


def test_restatement_is_idempotent_and_drops_zero_totals(
    spark, tmp_path, stop_before_commit
):
    current_df = versions.get_latest_versions(
        make_feed_df(spark, STORED_VERSIONS), is_reload=False
    )
    reloads_df = make_feed_df(
        spark, [version(1, 2, load=3, seconds=100), version(3, 3, load=3)]
    )
    route_totals = RouteTotals(spark, str(tmp_path))
    route_totals.publish(current_df)
    changes_df = versions.find_version_changes(current_df, reloads_df)
    stop_before_commit("route_totals")
    with pytest.raises(InterruptedError):
        route_totals.restate(changes_df, number=1)

    january, february, march = (date(2026, month, 1) for month in (1, 2, 3))
    for _ in range(2):
        assert rows_of(route_totals.restate(changes_df, number=1)) == [
            (january, "A", "B", 1, 0, 600, 0),
            (february, "A", "B", 1, 2, 600, 700),
        ]
        totals = rows_of(route_totals.totals.read(), "month_start", "trips", "seconds")
        assert totals == [(february, 2, 700), (march, 1, 600)]


def test_refresh_is_idempotent_and_matches_full_rebuild(spark, tmp_path):
    initial_rows = STORED_VERSIONS
    late_rows = [version(4, 2, load=5), version(5, 4, load=5), version(5, 4, load=5)]
    table = fact_table(spark, str(tmp_path))
    table.replace(facts_by_month(make_feed_df(spark, initial_rows), AS_OF))
    january_files = table.read(["trip_year=2026/trip_month=1"]).inputFiles()

    records_df = make_feed_df(spark, initial_rows + late_rows)
    for _ in range(2):
        refresh_months(table, records_df, date(2026, 6, 5), AS_OF)
        assert rows_of(table.read()) == rows_of(build_trip_facts(records_df, AS_OF))
        assert table.read(["trip_year=2026/trip_month=1"]).inputFiles() == january_files


@pytest.mark.parametrize("retried", [True, False])
def test_station_totals_do_not_double_count_after_interruption(
    spark, tmp_path, stop_before_commit, retried
):
    batches = [
        [record("2026-01-10 08:00")],
        [
            record("2026-01-10 08:00"),
            record("2026-01-10 09:00"),
            record("2026-02-01 08:00"),
        ],
        [record("2026-03-01 08:00", bikeid=None), record("2026-02-01 08:00")],
    ]
    station_totals = StationTotals(spark, str(tmp_path))
    station_totals.add_batch(make_feed_df(spark, batches[0]), 1)
    stop_before_commit("station_totals")
    with pytest.raises(InterruptedError):
        station_totals.add_batch(make_feed_df(spark, batches[1]), 2)
    for batch_number in [2, 2, 3, 1] if retried else [3]:
        station_totals.add_batch(
            make_feed_df(spark, batches[batch_number - 1]), batch_number
        )

    columns = (
        "station_id",
        "total_trip_activities",
        "active_days_count",
        "last_activity_date",
    )
    assert rows_of(station_totals.totals.read(), *columns) == [
        (station, 3, 3, date(2026, 3, 1)) for station in "AB"
    ]


def test_station_totals_update_incrementally_with_new_loads(
    spark, tmp_path, stop_before_commit
):
    def run_job(rows):
        data_dir = write_feeds(tmp_path / "in", trip_records=rows)
        totals_df = incremental_station_totals(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
        return rows_of(
            totals_df.filter("station_id = 'A'"),
            "total_trip_activities",
            "added_by_last_batch",
        )

    assert run_job(STORED_VERSIONS[:1]) == [(1, 1)]
    stop_before_commit("counted_loads")
    with pytest.raises(InterruptedError):
        run_job([STORED_VERSIONS[0], version(2, 2, load=3)])
    all_rows = [
        STORED_VERSIONS[0],
        version(2, 2, load=3),
        version(3, 3, load=4),
        version(1, 1, load=4),
    ]
    assert run_job(all_rows) == [(3, 2)]
    file_sizes = get_file_sizes(tmp_path / "out")
    assert (run_job(all_rows), get_file_sizes(tmp_path / "out")) == (
        [(3, 2)],
        file_sizes,
    )


def test_route_totals_update_incrementally_with_new_reloads_and_records(
    spark, tmp_path, stop_before_commit
):
    def run_job(records, reloads):
        data_dir = write_feeds(
            tmp_path / "in", trip_records=records, trip_reloads=reloads
        )
        report_df = restate_route_totals(spark, data_dir, output_dir=f"{tmp_path}/out")
        return rows_of(
            report_df.selectExpr("month(month_start)", "trips_before", "trips_after")
        )

    reloads = [
        version(1, 2, load=3),
        version(1, 4, load=4),
        version(2, 2, load=5, stoptime=None),
    ]
    assert run_job(STORED_VERSIONS, reloads[:1]) == [(1, 1, 0), (2, 1, 2)]
    stop_before_commit("trip_versions")
    with pytest.raises(InterruptedError):
        run_job(STORED_VERSIONS, reloads[:2])
    records = [*STORED_VERSIONS, version(7, 3, load=6)]
    report = run_job(records, reloads)
    file_sizes = get_file_sizes(tmp_path / "out")
    assert report == [(2, 1, 0), (3, 1, 2)]
    totals_df = RouteTotals(spark, f"{tmp_path}/out").totals.read()
    assert rows_of(totals_df.selectExpr("month(month_start)", "trips")) == [
        (3, 2),
        (4, 1),
    ]
    assert (run_job(records, reloads), get_file_sizes(tmp_path / "out")) == (
        report,
        file_sizes,
    )
