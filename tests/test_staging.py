"""Tests for staging and fact transformations on handcrafted rows. The malformed payloads are synthetic."""

import hashlib
import json
from datetime import date

import pytest

from spokehouse.operators import audits
from spokehouse.operators.facts import build_trip_facts
from spokehouse.operators.staging import staged_trips
from tests.comparing import collect_by_key, rows_of
from tests.samples import (
    AS_OF,
    to_datetime,
    make_feed_df,
    make_payload,
    raw_row,
    record,
)

START = "2023-07-03 09:59:50"
STOP = "2023-07-03 10:07:47"
STATION_COLUMNS = (
    "start_station_id",
    "start_station_name",
    "start_latitude",
    "start_longitude",
    "end_station_id",
    "end_station_name",
    "end_latitude",
    "end_longitude",
    "bikeid",
)
# Values are unique so that each output column can be traced to its source key.
SHIFTED_PAYLOAD = {
    "stoptime": START,
    "start_station_id": STOP,
    "tripduration": "1",
    "start_station_name": "2",
    "start_station_latitude": "3",
    "start_station_longitude": "4",
    "end_station_id": "5",
    "end_station_name": "6",
    "end_station_latitude": "7",
    "end_station_longitude": "8",
    "bikeid": "9",
}


def staged(spark, *rows):
    return staged_trips(make_feed_df(spark, rows, "raw_trips"), AS_OF)


def collect_in_input_order(df, *columns):
    return [
        row[1:] if len(row) > 2 else row[1]
        for row in rows_of(df, "file_row_number", *columns)
    ]


@pytest.mark.parametrize(
    "filename, expected",
    [
        ("2023.csv", ("3", "2", 6.0, 9.0, "5", "7", 8.0, 7.0, "1")),
        ("2025.csv", ("3", "4", 6.0, 9.0, "8", "2", 7.0, 5.0, "1")),
        ("resent_2025/2024.csv", ("3", "4", 6.0, 9.0, "8", "7", 8.0, 7.0, "1")),
    ],
)
def test_filename_determines_source_key_for_each_field(spark, filename, expected):
    df = staged(spark, raw_row(SHIFTED_PAYLOAD, filename=filename))
    assert rows_of(df, "starttime", "stoptime", *STATION_COLUMNS) == [
        (to_datetime(START), to_datetime(STOP), *expected)
    ]


def test_2015_files_accept_only_slash_format_timestamps(spark):
    slash_row = raw_row(
        {"starttime": "2/1/2015 0:01", "stoptime": "2/1/2015 0:14"}, filename="2015.csv"
    )
    iso_row = raw_row({"starttime": START, "stoptime": STOP}, filename="2015.csv")
    assert rows_of(staged(spark, slash_row, iso_row), "tripduration", "month_name") == [
        (780, "February")
    ]


def test_invalid_value_falls_back_to_next_key(spark):
    payload = make_payload(
        started_at="N/A",
        col2=START,
        ended_at=None,
        stoptime=STOP,
        start_station_id="  ",
        col4=" X ",
        start_lat="NaN",
        start_latitude="40.3d",
        col6=40.25,
        gender="7",
        col15="2",
    )
    df = staged(spark, raw_row(payload, filename="2014.csv"))
    columns = (
        "tripduration",
        "start_station_id",
        "start_latitude",
        "gender",
        "birth_year",
        "age",
    )
    assert rows_of(df, *columns) == [(477, "X", 40.25, 2, None, 35)]


def test_payload_must_be_single_valid_json_object(spark):
    valid = json.dumps(make_payload())
    invalid_payloads = [
        None,
        "",
        "null",
        f"[{valid}]",
        valid[:-1],
        f"{valid} and more",
        f"{valid},{valid}",
        f"{valid}]}}",
        valid.replace('"', "'"),
        valid[:-1] + ",}",
        valid[:-1] + ',"x":NaN}',
        valid[:-1] + ',"x":"\\q"}',
        valid[:-1] + ',"x":01.5}',
        valid.upper(),
        valid + ",null]} junk",
        valid + ',null],"x":[1',
        '{}],"items":[' + valid,
        valid + ",{}]}",
    ]
    assert staged(spark, *map(raw_row, invalid_payloads)).count() == 0
    assert staged(spark, raw_row(f" {valid}\n")).count() == 1


def test_non_string_json_values_keep_raw_text_and_last_duplicate_key_wins(spark):
    extra_fields = (
        r', "start_station_id" : 41207.10, "end_station_id":1E2, "bikeid":true,'
        r' "start_station_name":":1.50,", "end_station_name":"a\":2.50"}'
    )
    df = staged(spark, raw_row(json.dumps(make_payload())[:-1] + extra_fields))
    columns = (
        "start_station_id",
        "end_station_id",
        "bikeid",
        "start_station_name",
        "end_station_name",
    )
    assert rows_of(df, *columns) == [("41207.10", "1E2", "true", ":1.50,", 'a":2.50')]


def test_numbers_in_nested_json_stay_unquoted(spark):
    extra_fields = ', "start_station_name":{"a":1.5,"b":[{"c":2.5}],"d":"}"}, "x":"[", "end_station_id":41207.10}'
    df = staged(spark, raw_row(json.dumps(make_payload())[:-1] + extra_fields))
    assert rows_of(df, "start_station_name", "end_station_id") == [
        ('{"a":1.5,"b":[{"c":2.5}],"d":"}"}', "41207.10")
    ]


@pytest.mark.parametrize("colon", [":", ": ", " :", "\n:\t"])
def test_unquoted_station_id_keeps_trailing_zero(spark, colon):
    payload_json = json.dumps(make_payload(), separators=(",", colon)).replace(
        '"A"', "41207.10"
    )
    assert rows_of(staged(spark, raw_row(payload_json)), "start_station_id") == [
        ("41207.10",)
    ]


def test_usertype_uses_first_key_with_valid_value(spark):
    payloads = [
        make_payload(usertype=" member ", member_casual="casual"),
        make_payload(usertype="Customer", member_casual="member"),
        make_payload(usertype="subscriber", member_casual="casual"),
        make_payload(member_casual=" member", col13=" Other "),
        make_payload(usertype="Dependent"),
    ]
    user_types = collect_in_input_order(
        staged(spark, *map(raw_row, payloads)), "usertype"
    )
    assert user_types == ["Subscriber", "Customer", "Customer", "Other", None]


def test_assigns_data_quality_tiers(spark):
    payloads = [
        make_payload(),
        make_payload(end_station_id="", start_station_name="Pier"),
        make_payload(end_station_id=""),
        make_payload(
            started_at="2026-05-04 08:00:00.9", ended_at="2026-05-04 08:00:00.1"
        ),
    ]
    df = staged(spark, *map(raw_row, payloads))
    assert collect_in_input_order(df, "data_quality_tier", "tripduration") == [
        ("High Quality", 600),
        ("Medium Quality", 600),
        ("Low Quality", 600),
        ("Low Quality", None),
    ]


def test_imputes_demographics_from_row_number_hash_bucket(spark):
    row_numbers = range(1, 1000)
    df = staged(
        spark,
        *(
            raw_row(SHIFTED_PAYLOAD, filename="2022.csv", file_row_number=n)
            for n in row_numbers
        ),
    )
    buckets = [
        int(hashlib.md5(str(n).encode()).hexdigest()[:8], 16) % 100 for n in row_numbers
    ]
    female_buckets = {
        0,
        1,
        10,
        11,
        12,
        20,
        21,
        22,
        30,
        31,
        32,
        40,
        41,
        42,
        50,
        51,
        52,
        60,
        61,
        62,
    }
    birth_years = [
        2005 - bucket if bucket <= 47 else {48: 1950, 49: 1945}.get(bucket, 1988)
        for bucket in buckets
    ]
    expected = list(
        zip(
            birth_years,
            (
                2 if bucket in female_buckets else 1 if bucket < 70 else 0
                for bucket in buckets
            ),
        )
    )
    assert len(set(buckets)) == 100
    assert collect_in_input_order(df, "birth_year", "gender") == expected


def test_key_profile_deduplicates_keys_and_distinguishes_nested_json_from_strings(
    spark,
):
    payloads = ['{"a":"x","b":{"c":1,"c":2},"a":1.50,"d":"{not nested}"}', "{}", "[]"]
    profile_df = audits.profile_payload_keys(
        make_feed_df(spark, map(raw_row, payloads), "raw_trips")
    ).drop("filename")
    assert rows_of(profile_df) == [
        ("a", 1, 1, 0, 0, 1, 0, 0),
        ("b", 1, 1, 0, 0, 0, 1, 0),
        ("d", 1, 1, 0, 0, 0, 0, 1),
    ]


def test_facts_keep_only_trips_between_one_minute_and_four_hours(spark):
    records_df = make_feed_df(
        spark, (record(seconds=seconds) for seconds in (59, 60, 14_400, 14_401))
    )
    assert rows_of(build_trip_facts(records_df, AS_OF), "duration_seconds") == [
        (60,),
        (14_400,),
    ]


def test_derives_surrogate_keys_distance_and_pace(spark):
    one_way_record = record(
        "2026-05-04 08:00:00.1239", bikeid=None, route=("é", "B"), file_row_number=5
    )
    round_trip_record = record(route="AA", end_latitude=40.5, file_row_number=6)
    facts = collect_by_key(
        build_trip_facts(
            make_feed_df(spark, [one_way_record, round_trip_record]), AS_OF
        ),
        "trip_type",
    )

    one_way = facts["Point-to-Point"]
    round_trip = facts["Round Trip"]
    natural_key = "2026-05-04 08:00:00.123|2026-05-04 08:10:00.123||é|B|5"
    assert one_way.trip_id == hashlib.md5(natural_key.encode()).hexdigest()
    assert one_way.route_id == hashlib.md5("é|B".encode()).hexdigest()
    assert (one_way.approx_distance_km, one_way.minutes_per_km) == (1.11, 8.98)
    assert (
        round_trip.route_id,
        round_trip.approx_distance_km,
        round_trip.minutes_per_km,
    ) == (None, 0, None)


def test_age_and_freshness_are_relative_to_as_of_date(spark):
    records_df = make_feed_df(spark, [record("2026-05-04 08:00:00", birth_year=1991)])
    labels = [
        rows_of(
            build_trip_facts(records_df, as_of), "age", "age_group", "data_freshness"
        )[0]
        for as_of in (date(2026, 5, 11), date(2026, 5, 12), date(2027, 1, 1))
    ]
    assert labels == [
        (35, "26-35", "Recent (Last 7 Days)"),
        (35, "26-35", "Current (Last 30 Days)"),
        (36, "36-50", "Historical"),
    ]
