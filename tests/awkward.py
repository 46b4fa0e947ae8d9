"""Synthetic edge-case feeds: boundary values, ties, nulls, duplicates, hot keys and special characters."""

import csv
import io
import json
from datetime import timedelta
from random import Random

from tests.samples import to_datetime, make_file_lines, record

# Timestamps near day, month and year boundaries, the Unix epoch, both DST transitions, and the
# freshness thresholds.
BASE_TIMESTAMPS = [
    "1969-12-31 23:50:00",
    "2015-02-01 00:01:00",
    "2024-12-31 23:45:00",
    "2025-06-09 08:00:00",
    "2025-11-02 00:55:00",
    "2026-03-08 01:55:00",
    "2026-03-16 23:58:00",
    "2026-05-11 17:00:00",
    "2026-05-15 23:59:00",
    "2026-05-31 23:30:00",
    "2026-06-07 23:59:00",
    "2026-06-08 08:00:00",
    "2026-06-16 12:00:00",
]
OFFSETS = [
    0,
    0,
    0,
    59,
    60,
    300,
    600,
    900,
    1200,
    1800,
    2400,
    3600,
    7200,
    18_000,
    36_000,
    604_800,
]
DURATIONS = [
    -5,
    0,
    30,
    59,
    60,
    60,
    119,
    120,
    179,
    180,
    299,
    300,
    300,
    599,
    600,
    600,
    600,
    601,
    899,
    900,
    900,
    1200,
    1799,
    1800,
    1801,
    2700,
    3600,
    3601,
    7200,
    14_400,
    14_401,
    900_000,
]
MICROSECONDS = [0, 0, 0, 0, 0, 1, 120_000, 999_999]
STATIONS = [
    ("41207.10", 'Hub, "North"', 40.5, -74.0),
    ("41207.1", 'HUB, "NORTH"', 40.5, -74.0),
    ("41207.10 ", ' Hub, "North" ', 40.5, -74.0),
    ("8190", "Back\\slash\tPier", 40.0, -75.0),
    ("8190", "\\N", 41.0, -73.0),
    ("QX1", "Two\r\nLines", 40.5011, -74.0021),
    ("qx1", "Café", 40.52, -73.99),
    ("\U0001f6b2", "Café", 40.53, -73.98),
    ("\N{FULLWIDTH TILDE}", "Tilde ", 40.531, -73.981),
    ("DEPOT", "Depot", 10.5, -74.0),
    ("", "Nameless", 40.6, -74.1),
    ("NULL", " ", 40.6, -74.1),
    (None, None, 40.5005, -74.001),
    (None, None, 40.7, -74.3),
]
LOADS = [
    ("load-a", "2024-12-31 23:59:59.999999"),
    ("load-a", "2025-01-01"),
    ("load-b", "2025-12-31 23:59:59.5"),
    ("load-B", "2026-01-01"),
    ("load-c", "2026-01-01"),
    ("load-d", "2026-06-15 10:00:00"),
]
FILES = [
    "2013.csv",
    "2015.csv",
    "2019.csv",
    "2023.csv",
    "2025.csv",
    "2026 (copy).csv",
    "2027.csv",
    "resent_2025/2024.csv",
    "resent_2022/2015.csv",
    "latest.csv",
]
BROKEN_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '["a"]',
    "{}",
    "end of export",
    '{"started_at":"2026-',
]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "\\N",
    "NULL",
    "8190",
    "40.3d",
    "NaN",
    "2023-02-30 08:15:00",
    " 1.5 ",
]


def _random_station_fields(rng, prefix):
    station = STATIONS[0] if rng.random() < 0.33 else rng.choice(STATIONS)
    station_id, name, latitude, longitude = station
    if rng.random() < 0.1:
        latitude, longitude = rng.choice(
            [
                (longitude, latitude),
                (0.0, 0.0),
                (None, longitude),
                (latitude + 0.0001, longitude),
            ]
        )
    values = {"station_id": station_id, "station_name": name}
    values |= {"latitude": latitude, "longitude": longitude}
    return {f"{prefix}_{column}": value for column, value in values.items()}


def _random_load_metadata(rng):
    load_id, loaded_at = rng.choice(LOADS)
    return {"load_id": load_id, "loaded_at": to_datetime(loaded_at)}


def _record(rng, row_number):
    start = to_datetime(rng.choice(BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(OFFSETS)
    )
    row = record(
        start,
        rng.choice(DURATIONS),
        bikeid=rng.choice(
            ["hot"] * 8 + ["0", "", None, f"rare{row_number}", *"123456789ABC"]
        ),
        usertype=rng.choice(
            ["Subscriber"] * 5
            + ["Customer", "CUSTOMER", "casual", "member", " Subscriber", None]
        ),
        birth_year=rng.choice(
            [None, 0, 1885, 1900, 1960, 1961, 1976, 1991, 2001, 2008, 2026, 2050]
        ),
        gender=rng.choice([None, 0, 1, 1, 2, 3]),
        filename=FILES[0] if rng.random() < 0.25 else rng.choice(FILES),
        file_row_number=row_number,
        file_modified_time=rng.choice([None, to_datetime("2024-12-01 04:00:00.7")]),
        **_random_station_fields(rng, "start"),
        **_random_station_fields(rng, "end"),
        **_random_load_metadata(rng),
    )
    for time_column in ("starttime", "stoptime"):
        row[time_column] += timedelta(microseconds=rng.choice(MICROSECONDS))
        if rng.random() < 0.02:
            row[time_column] = None
    return row


def _normalize_duplicates(rows):
    """Replace rows that share a filename, row number and load ID with their first occurrence."""
    first_by_key = {}
    return [
        first_by_key.setdefault((r["filename"], r["file_row_number"], r["load_id"]), r)
        for r in rows
    ]


def _generate_records(rng):
    rows = [_record(rng, row_number) for row_number in range(1, 2500)]
    for row_number in range(2500, 2600):
        start = to_datetime("2026-04-01") + timedelta(minutes=7 * row_number)
        seconds = rng.choice([0, 30, 119, 119, 120])
        rows.append(
            record(start, seconds, "AA", bikeid="hot", file_row_number=row_number)
        )
    reloaded = [row | _random_load_metadata(rng) for row in rng.sample(rows, 150)]
    copied = [
        row | {"filename": "copy.csv"} | _random_load_metadata(rng)
        for row in rng.sample(rows, 150)
    ]
    retried = [
        record(route=("41207.10", "QX1"), bikeid="hot", file_row_number=9999)
    ] * 1200
    rows = _normalize_duplicates(
        rows + reloaded + copied + rng.sample(rows, 150) + retried
    )
    rng.shuffle(rows)
    return rows


def _generate_reloads(rng, records):
    rows = []
    for row in rng.choices(records, k=400):
        replacement = _record(rng, row["file_row_number"])
        changed_columns = rng.choice(
            [[], ["end_station_id"], ["starttime", "stoptime"], ["filename"]]
        )
        row = (
            row
            | {name: replacement[name] for name in changed_columns}
            | _random_load_metadata(rng)
        )
        rows.append(row | ({"stoptime": None} if rng.random() < 0.1 else {}))
    return _normalize_duplicates(rows)


def _generate_payload(rng, row):
    """Serialize the row as JSON with the keys of one layout, usually the one its filename implies."""
    layouts = {
        "2013.csv": """starttime stoptime start_station_id start_station_name start_station_latitude
            start_station_longitude end_station_id end_station_name end_station_latitude
            end_station_longitude bikeid usertype birth_year gender""",
        "2019.csv": " ".join(f"col{index}" for index in range(2, 16)),
        "2023.csv": """stoptime start_station_id start_station_latitude start_station_name
            end_station_name bikeid end_station_id unknown end_station_longitude
            end_station_latitude tripduration usertype birth_year gender""",
        "2025.csv": """stoptime start_station_id start_station_latitude start_station_longitude
            end_station_name bikeid end_station_longitude start_station_name end_station_latitude
            end_station_id tripduration usertype birth_year gender""",
        "latest.csv": """started_at ended_at start_station_id start_station_name start_lat start_lng
            end_station_id end_station_name end_lat end_lng bikeid member_casual birth_year gender""",
    }
    filename = row["filename"]
    keys = layouts[
        (
            filename
            if filename in layouts and filename != "2019.csv"
            else rng.choice(list(layouts))
        )
    ]
    payload = {}
    for key, (column, value) in zip(keys.split(), row.items()):
        if column.endswith("time") and value:
            us_timestamp = (
                f"{value.month}/{value.day}/{value.year} {value.hour}:{value:%M}"
            )
            value = (
                us_timestamp
                if "2015" in filename
                else value.isoformat(rng.choice(" T"))
            )
        if rng.random() < 0.03:
            value = rng.choice(MALFORMED_VALUES)
        payload[key] = value if value is None or rng.random() < 0.2 else str(value)
    if rng.random() < 0.1:
        payload[rng.choice(["report", "Gender", ""])] = rng.choice(
            [{"a": [1]}, "[x]", True]
        )
    return json.dumps(payload)


def _generate_raw_rows(rng, records):
    lineage_columns = (
        "filename",
        "file_row_number",
        "file_modified_time",
        "load_id",
        "loaded_at",
    )
    rows = [
        {
            "raw_data": (
                rng.choice(BROKEN_PAYLOADS)
                if rng.random() < 0.05
                else _generate_payload(rng, row)
            )
        }
        | {name: row[name] for name in lineage_columns}
        for row in records
    ]
    return _normalize_duplicates(
        rows + [rows[0] | {"filename": "junk.csv", "raw_data": "[]"}]
    )


def _generate_csv_line(rng, num_fields):
    values = [
        "",
        " padded ",
        'say "hi"',
        "a,b",
        "back\\",
        "{}",
        "é",
        "41207.10",
        '""',
        "x\ry",
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    csv.writer(buffer, quoting=quoting).writerow(rng.choices(values, k=num_fields))
    text = buffer.getvalue().removesuffix("\r\n")
    return rng.choice(
        [text] * 6 + [text + "\r", text[: len(text) // 2], text + ",more", "", "  "]
    )


def _generate_file_lines(rng):
    files = {
        "in/2013 a+b%.csv": (
            '\N{BYTE ORDER MARK}Tripduration,Start Time,"Birth Year"\r',
            3,
        ),
        "in/é.csv": ('"BikeID",same,same,', 4),
        "headless.csv": (",".join("abcdefghijklmno"), 15),
    }
    lines = make_file_lines("only_header.csv", "bikeid,a")
    for filename, (first_line, num_fields) in files.items():
        texts = [
            first_line,
            *(_generate_csv_line(rng, num_fields) for _ in range(80)),
            "bikeid,again",
            "bikeids,1,2",
        ]
        numbered_lines = make_file_lines(filename, *texts)
        lines += [
            line | {"line_number": 2 * line["line_number"] + 3}
            for line in numbered_lines
        ]
    rng.shuffle(lines)
    return lines


def _build_station_registry():
    rows = [
        ("41207.10", ' hub, "north"', 40.5, -74.0, 12),
        ("41207.09", "Twin", 40.5, -74.0, 4),
        ("8190", None, 40.001, -75.0, 0),
        ("QX1", "Renamed", 40.5011, -74.0021, None),
        ("qx1", "Café", None, -73.99, 3),
        ("far", "Never used", 40.9, -73.1, 30),
    ]
    return [
        dict(
            zip(("station_id", "station_name", "latitude", "longitude", "capacity"), r)
        )
        for r in rows
    ]


def generate_edge_case_feeds(seed=1):
    rng = Random(seed)
    records = _generate_records(rng)
    return {
        "trip_records": records,
        "trip_reloads": _generate_reloads(rng, records),
        "raw_trips": _generate_raw_rows(rng, records),
        "trip_file_lines": _generate_file_lines(rng),
        "station_registry": _build_station_registry(),
    }
