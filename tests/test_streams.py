"""Tests that streams produce the same tables regardless of arrival order or interruptions."""

from datetime import timedelta
from functools import partial
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, expr, lit, sequence

from spokehouse.sources.feeds import STATION_REGISTRY
from spokehouse.sources.workspace import get_shared_folder
from spokehouse.streaming.bikes import (
    LastPositionStream,
    SessionStream,
    TurnaroundStream,
)
from spokehouse.streaming.stations import (
    HourlyDepartureStream,
    SurgeStream,
    TopDestinationStream,
)
from spokehouse.streaming.trips import DistinctTripStream, FactStream
from tests.awkward import generate_edge_case_feeds
from tests.comparing import assert_matches_reference_sql, get_file_sizes, rows_of
from tests.samples import AS_OF, SCHEMAS, to_datetime, make_feed_df, record

# (reference SQL name, stream class, last table committed in each micro-batch)
STREAMS = [
    ("stream_raw_to_facts", FactStream, "quarantine"),
    ("stream_deduplicate_trips", DistinctTripStream, "distinct_trips"),
    ("stream_hourly_departures", HourlyDepartureStream, "hourly_departures"),
    ("stream_station_surges", SurgeStream, "surge_alerts"),
    ("stream_top_destinations", TopDestinationStream, "top_destinations"),
    ("stream_bike_last_position", LastPositionStream, "bike_positions"),
    ("stream_bike_sessions", SessionStream, "bike_sessions"),
    ("stream_bike_turnarounds", TurnaroundStream, "turnarounds"),
]


@pytest.mark.parametrize("name, kind, last_table", STREAMS)
def test_matches_reference_sql_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, stop_before_commit, name, kind, last_table
):
    rows = generate_edge_case_feeds()[kind.feed.name]
    Random(name).shuffle(rows)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for part in range(3):
        table = pa.Table.from_pylist(rows[part::3], SCHEMAS[kind.feed.name])
        pq.write_table(table, input_dir / f"{part}.parquet")
    extra_args = {
        FactStream: [AS_OF],
        SurgeStream: [STATION_REGISTRY.read(spark, awkward_dir)],
    }

    def run_stream():
        stream = kind(spark, str(tmp_path / "out"), *extra_args.get(kind, []))
        stream.start(str(input_dir), max_files=1).awaitTermination()
        return stream

    stop_before_commit(last_table, after=1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream()
    stream = run_stream()
    # Redeliver a batch, as happens after a crash between the table commits and the checkpoint commit.
    stream.absorb(stream.prepare(make_feed_df(spark, rows, kind.feed.name)), batch_id=2)

    assert_matches_reference_sql(stream.result(), awkward_dir, name, extra_columns=True)
    if kind is FactStream:
        assert_matches_reference_sql(
            stream.quarantine.read(), awkward_dir, "rejected_trip_quarantine"
        )


def absorb(stream, *batches):
    for batch_id, rows in enumerate(batches):
        stream.absorb(stream.prepare(make_feed_df(stream.spark, rows)), batch_id)
    return stream.result()


def test_late_trip_merges_sessions_across_month_boundary(spark, tmp_path):
    initial_trips = [
        record("2026-04-30 23:30"),
        record("2026-05-01 00:50"),
        record("2026-05-01 01:30:00.001"),
    ]
    sessions_df = absorb(
        SessionStream(spark, str(tmp_path)), initial_trips, [record("2026-05-01 00:10")]
    )
    assert rows_of(sessions_df, "session_start", "session_end", "trip_count") == [
        (to_datetime("2026-04-30 23:30"), to_datetime("2026-05-01 01:00"), 3),
        (
            to_datetime("2026-05-01 01:30:00.001"),
            to_datetime("2026-05-01 01:40:00.001"),
            1,
        ),
    ]


def test_late_trip_moves_session_start_to_previous_month(spark, tmp_path):
    stream = SessionStream(spark, str(tmp_path))
    sessions_df = absorb(
        stream, [record("2026-05-01 00:10")], [record("2026-04-30 23:30")]
    )
    assert rows_of(sessions_df, "session_start", "trip_count") == [
        (to_datetime("2026-04-30 23:30"), 2)
    ]


def test_batches_clean_up_shared_folder_even_when_interrupted(
    spark, tmp_path, stop_before_commit
):
    files_before = get_file_sizes(get_shared_folder(spark))
    stream = SessionStream(spark, str(tmp_path))
    batches = ([record()], [record("2026-04-30 23:30")])
    stop_before_commit("bike_sessions", after=1)
    with pytest.raises(InterruptedError):
        absorb(stream, *batches)
    assert absorb(stream, *batches).count() == 2
    assert get_file_sizes(get_shared_folder(spark)) == files_before


def test_multi_day_session_is_extended_across_batches(spark, tmp_path):
    trips = [
        record(to_datetime("2026-04-28") + timedelta(hours=4 * n), seconds=14_400)
        for n in range(30)
    ]
    stream = SessionStream(spark, str(tmp_path))
    absorb(stream, trips[:3], trips[3:29], trips[29:])
    assert rows_of(spark.read.parquet(stream.sessions.path), "trip_count") == [(30,)]


@pytest.mark.parametrize(
    "kind",
    [
        DistinctTripStream,
        LastPositionStream,
        TurnaroundStream,
        partial(SessionStream, sessions_per_file=2000),
    ],
)
def test_small_incremental_batch_has_bounded_write_and_shuffle_size(
    spark, tmp_path, shuffled_bytes, kind
):
    time_offset = expr("n * INTERVAL 40 SECONDS")
    month_df = (
        make_feed_df(spark, [record("2026-05-01")])
        .withColumn("n", explode(sequence(lit(0), lit(60_000))))
        .withColumns(
            {name: col(name) + time_offset for name in ("starttime", "stoptime")}
        )
        .withColumn("bikeid", expr("IF(n = 30000, '7', md5(STRING(n)))"))
    )
    # Bike 7's previous trip ends at 21:30 on the same day.
    single_trip_df = make_feed_df(spark, [record("2026-05-14 21:35", route="BA")])
    stream = kind(spark, str(tmp_path))
    stream.absorb(stream.prepare(month_df), 0)
    initial_sizes = get_file_sizes(tmp_path)
    bytes_shuffled = shuffled_bytes(
        lambda: stream.absorb(stream.prepare(single_trip_df), 1)
    )
    bytes_written = sum(
        size
        for path, size in get_file_sizes(tmp_path).items()
        if path not in initial_sizes
    )
    assert bytes_written < sum(initial_sizes.values()) / 20
    assert bytes_shuffled < sum(initial_sizes.values()) / 3


def test_detects_turnaround_when_departure_is_ingested_before_arrival(spark, tmp_path):
    departures = [
        record(f"2026-05-01 {time}", route="BC")
        for time in ("00:05", "00:05:00.000001")
    ]
    arrival = record("2026-04-30 23:45", route="AB")
    result_df = absorb(
        TurnaroundStream(spark, str(tmp_path)), departures, [arrival], [arrival]
    )
    assert rows_of(result_df) == [
        (
            "7",
            "B",
            to_datetime("2026-04-30 23:55"),
            to_datetime("2026-05-01 00:05"),
            600,
        )
    ]


def test_turnaround_join_scans_each_event_about_once(
    spark, tmp_path, small_pages, rows_through
):
    trips = [
        record(start, route=route, bikeid=f"bike {bike}")
        for bike in range(1000)
        for start, route in (("2026-05-04 08:00", "AB"), ("2026-05-04 08:15", "BC"))
    ]
    stream = TurnaroundStream(spark, str(tmp_path))
    rows_by_operator = rows_through(stream.turnarounds)
    assert absorb(stream, trips).count() == 1000
    events_df = stream.events.read()
    # In each file, both sides of the join read the Parquet page where departures end and arrivals begin.
    assert sum(rows_by_operator["Scan"]) <= events_df.count() + 100 * len(
        events_df.inputFiles()
    )
    assert len(rows_by_operator["Scan"]) == 2


def test_turnarounds_ignore_empty_batches_and_invalid_or_duplicate_rows(
    spark, tmp_path
):
    def make_turnaround(route="ABC", **overrides):
        return [
            record(route=route[:2], **overrides),
            record("2026-05-04 08:15", route=route[1:], **overrides),
        ]

    invalid_trips = [
        *make_turnaround(bikeid=None),
        *make_turnaround(bikeid="0"),
        *make_turnaround(route=("A", None, "C")),
        *make_turnaround(bikeid="8", stoptime=None),
    ]
    late_trip = record("2026-05-04 08:10", route="BD")
    batches = (
        [],
        make_turnaround() * 2 + invalid_trips,
        [*make_turnaround(), late_trip],
        [],
    )
    result_df = absorb(TurnaroundStream(spark, str(tmp_path)), *batches)
    assert rows_of(result_df, "bikeid", "station_id", "wait_seconds") == [
        ("7", "B", 0),
        ("7", "B", 300),
    ]


def test_interrupted_or_repeated_backfill_delivers_rows_exactly_once(
    spark, tmp_path, stop_before_commit
):
    df = make_feed_df(spark, [record(), record()])
    stream = HourlyDepartureStream(spark, str(tmp_path))
    stop_before_commit("hourly_departures", after=1)
    with pytest.raises(StreamingQueryException):
        stream.replay(df, df.file_row_number)
    for _ in range(2):
        assert rows_of(stream.replay(df, df.file_row_number), "departures") == [(2,)]
    extended_df = df.union(make_feed_df(spark, [record(load_id="load-2")]))
    assert rows_of(stream.replay(extended_df, lit(1)), "departures") == [(3,)]


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, tmp_path):
    stream = HourlyDepartureStream(spark, str(tmp_path))
    absorb(stream, [record()], [record()])
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        absorb(stream, [record()])
