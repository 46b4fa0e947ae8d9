"""Builders for small test feeds. All stations, bikes and riders in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr

AS_OF = date(2026, 6, 15)

_TIME = pa.timestamp("us")
_LINEAGE_FIELDS = {
    "filename": pa.string(),
    "file_row_number": pa.int64(),
    "file_modified_time": _TIME,
    "load_id": pa.string(),
    "loaded_at": _TIME,
}
_STATION_FIELDS = {
    "station_id": pa.string(),
    "station_name": pa.string(),
    "latitude": pa.float64(),
    "longitude": pa.float64(),
}
_RECORD_SCHEMA = pa.schema(
    {
        "starttime": _TIME,
        "stoptime": _TIME,
        **{
            f"{side}_{name}": dtype
            for side in ("start", "end")
            for name, dtype in _STATION_FIELDS.items()
        },
        "bikeid": pa.string(),
        "usertype": pa.string(),
        "birth_year": pa.int32(),
        "gender": pa.int32(),
        **_LINEAGE_FIELDS,
    }
)
SCHEMAS = {
    "raw_trips": pa.schema({"raw_data": pa.string(), **_LINEAGE_FIELDS}),
    "trip_records": _RECORD_SCHEMA,
    "trip_reloads": _RECORD_SCHEMA,
    "trip_file_lines": pa.schema(
        {
            "filename": pa.string(),
            "line_number": pa.int64(),
            "line_text": pa.string(),
            "file_modified_time": _TIME,
        }
    ),
    "station_registry": pa.schema({**_STATION_FIELDS, "capacity": pa.int32()}),
}

_row_numbers = count(1)


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def _make_lineage(changes):
    lineage = {
        "filename": "rides.csv",
        "file_row_number": next(_row_numbers),
        "file_modified_time": None,
        "load_id": "load-1",
        "loaded_at": "2026-06-01",
    } | changes
    return lineage | {"loaded_at": to_datetime(lineage["loaded_at"])}


def record(start="2026-05-04 08:00:00", seconds=600, route="AB", **changes):
    """Build a trip record with default values. ``route`` is a pair of start and end station IDs."""
    defaults = {
        "starttime": to_datetime(start),
        "stoptime": to_datetime(start) + timedelta(seconds=seconds),
        "start_station_id": route[0],
        "start_station_name": f"Station {route[0]}",
        "start_latitude": 40.5,
        "start_longitude": -74.0,
        "end_station_id": route[1],
        "end_station_name": f"Station {route[1]}",
        "end_latitude": 40.51,
        "end_longitude": -74.0,
        "bikeid": "7",
        "usertype": "Subscriber",
        "birth_year": 1990,
        "gender": 1,
    }
    return defaults | _make_lineage(changes)


def raw_row(payload, **changes):
    """Build a raw row, serializing a dict payload as JSON and passing anything else through unchanged."""
    raw_data = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"raw_data": raw_data} | _make_lineage(changes)


def make_payload(start="2026-05-04 08:00:00", seconds=600, **changes):
    defaults = {
        "started_at": str(to_datetime(start)),
        "ended_at": str(to_datetime(start) + timedelta(seconds=seconds)),
        "start_station_id": "A",
        "end_station_id": "B",
        "bikeid": "7",
    }
    return defaults | changes


def make_file_lines(filename, *lines):
    return [
        {"filename": filename, "line_number": line_number, "line_text": line_text}
        for line_number, line_text in enumerate(lines, start=1)
    ]


def make_feed_df(spark, rows, feed="trip_records"):
    table = pa.Table.from_pylist(list(rows), SCHEMAS[feed])
    spark_types = {"timestamp[us]": "TIMESTAMP_NTZ", "int64": "BIGINT", "int32": "INT"}
    column_defs = (
        f"{field.name} {spark_types.get(str(field.type), field.type)}"
        for field in table.schema
    )
    return spark.createDataFrame(table, ", ".join(column_defs))


def make_repeated_records_df(spark, *count_record_pairs):
    """Expand ``(count, record)`` pairs into a DataFrame, spacing each record's copies one microsecond apart."""
    base_df = make_feed_df(
        spark,
        [
            row | {"file_row_number": num_copies}
            for num_copies, row in count_record_pairs
        ],
    )
    exploded_df = base_df.withColumn(
        "file_row_number", expr("explode(sequence(1, file_row_number))")
    )
    offset = expr("file_row_number * INTERVAL 1 MICROSECOND")
    return exploded_df.withColumns(
        {name: col(name) + offset for name in ("starttime", "stoptime")}
    )


def write_feeds(data_dir, **feeds):
    """Write every feed as Parquet and return the directory path. Omitted feeds are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(feeds.get(name, []), schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)
