"""Input feeds and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Identifies one source file row within one load. Rows that share this key are duplicates.
ROW_KEYS = ("filename", "file_row_number", "load_id")
LINEAGE_COLUMNS = (
    "filename",
    "file_modified_time",
    "file_row_number",
    "load_id",
    "loaded_at",
)

_LINEAGE_SCHEMA = """
    filename STRING, file_row_number BIGINT, file_modified_time TIMESTAMP_NTZ,
    load_id STRING, loaded_at TIMESTAMP_NTZ"""

_TRIP_SCHEMA = f"""
    starttime TIMESTAMP_NTZ, stoptime TIMESTAMP_NTZ,
    start_station_id STRING, start_station_name STRING,
    start_latitude DOUBLE, start_longitude DOUBLE,
    end_station_id STRING, end_station_name STRING,
    end_latitude DOUBLE, end_longitude DOUBLE,
    bikeid STRING, usertype STRING, birth_year INT, gender INT, {_LINEAGE_SCHEMA}"""


@dataclass(frozen=True)
class Feed:
    """An input table, stored as the Parquet file or folder ``<data_dir>/<name>.parquet``."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


RAW_TRIPS = Feed("raw_trips", f"raw_data STRING, {_LINEAGE_SCHEMA}")
TRIP_RECORDS = Feed("trip_records", _TRIP_SCHEMA)
TRIP_RELOADS = Feed("trip_reloads", _TRIP_SCHEMA)
TRIP_FILE_LINES = Feed(
    "trip_file_lines",
    "filename STRING, line_number BIGINT, line_text STRING, file_modified_time TIMESTAMP_NTZ",
)
STATION_REGISTRY = Feed(
    "station_registry",
    "station_id STRING, station_name STRING, latitude DOUBLE, longitude DOUBLE, capacity INT",
)
