"""Parquet tables with atomic commits.

Overwriting Parquet in place corrupts the table if the job fails midway. Instead, each change is
written to a hidden staging folder and then committed by a small version file::

    facts/write=w3f9c.../trip_year=2026/trip_month=5/part-....parquet
    facts/_versions/00000002/version.json

Only current data files are visible, so any Parquet reader can use the folder. During a file swap,
the version file sits among the data files, so external readers fail rather than return incorrect
rows; :class:`Table` completes an interrupted swap. Concurrent writers are not supported.

Replaced files are deleted only by the instance that wrote them. Files from earlier runs are moved
to ``_retired`` for their owner to clean up.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit, regexp_extract
from pyspark.sql.types import StructType

from spokehouse.sources.folders import HadoopFolder

# Name of the only partition of an unpartitioned table.
_ROOT_PARTITION = ""
_PENDING_WRITE_FOLDER = "write=unfinished"


def _get_version_folder(version_number: int) -> str:
    return f"_versions/{version_number:08d}"


def file_name() -> Column:
    """Return each row's file path relative to the table root. Only valid directly after a table read."""
    return regexp_extract(input_file_name(), ".*/(write=w.+)", 1)


@dataclass
class _TableVersion:
    """Table state after a commit that added one ``write`` folder and removed the ``replaced`` paths.

    ``live`` maps each write folder to its active partitions.
    """

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    live: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    write: str = ""
    replaced: list[str] = field(default_factory=list)


class Table:
    """A versioned Parquet table, optionally partitioned, sorted or limited to ``max_rows_per_file``.

    Partition values must be non-null integers or plain words. With ``rebalance``, a small partition
    is written as one file and a large one is split across tasks; disable it to avoid the shuffle
    when a write covers only a few partitions or the data is already suitably distributed.

    Each commit can include metadata as ``notes``, such as a batch ID. It is committed atomically
    with the data, so a restarted job can tell which work is already done.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[Column | str] = (),
        rebalance: bool = True,
        max_rows_per_file: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.rebalance = rebalance
        self.max_rows_per_file = max_rows_per_file
        self._folder = HadoopFolder(spark, path)
        self._own_writes: set[str] = set()

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def note(self, key: str, default: Any = None) -> Any:
        return self._current().notes.get(key, default)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current table, or only ``partitions``. Consume the result before its files are replaced."""
        version = self._current()
        return self._read(version, self._folders(version, partitions))

    def read_files(self, file_names: Collection[str]) -> DataFrame:
        """Read the given data files, as identified by :func:`file_name`."""
        return self._read(
            self._current(), [f"{self.path}/{name}" for name in file_names]
        )

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return self._folders(self._current(), None)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        if not self.partition_by:
            return {_ROOT_PARTITION}
        return {
            self.partition(*values)
            for values in df.select(*self.partition_by).distinct().collect()
        }

    def partition(self, *values: int | str) -> str:
        """Return the Hive-style partition name for the given partition values."""
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table with ``df``, discarding the existing ``notes`` metadata."""
        version = self._current()
        self._commit(
            _TableVersion(version.number), df, notes, replaced=list(version.live)
        )

    def append(self, df: DataFrame, **notes: Any) -> None:
        self._commit(self._current(), df, notes, replaced=[])

    def replace_files(
        self, file_names: Collection[str], df: DataFrame, **notes: Any
    ) -> None:
        """Replace the given data files, as identified by :func:`file_name`, with ``df``."""
        self._commit(self._current(), df, notes, replaced=list(file_names))

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, **notes: Any
    ) -> None:
        """Overwrite the given partitions with ``df``. Partitions that receive no rows are dropped."""
        version, replaced = self._current(), []
        for write_dir, live_partitions in version.live.items():
            version.live[write_dir] = [
                name for name in live_partitions if name not in partitions
            ]
            if version.live[write_dir]:
                replaced.extend(
                    f"{write_dir}/{name}"
                    for name in live_partitions
                    if name in partitions
                )
            else:
                replaced.append(write_dir)
        self._commit(version, df, notes, replaced)

    def _current(self) -> _TableVersion:
        if self._folder.has(f"{_PENDING_WRITE_FOLDER}/version.json"):
            self._swap(self._version_in(_PENDING_WRITE_FOLDER))
        # Version numbers are contiguous, so binary search finds the latest without a directory listing.
        upper_bound = 1
        while self._folder.has(_get_version_folder(upper_bound)):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._folder.has(_get_version_folder(n)),
        )
        return (
            self._version_in(_get_version_folder(latest)) if latest else _TableVersion()
        )

    def _version_in(self, folder: str) -> _TableVersion:
        return _TableVersion(
            **json.loads(self._folder.read_text(f"{folder}/version.json"))
        )

    def _folders(
        self, version: _TableVersion, partitions: Collection[str] | None
    ) -> list[str]:
        folders = []
        for write_dir, live_partitions in version.live.items():
            selected_partitions = [
                name
                for name in live_partitions
                if partitions is None or name in partitions
            ]
            if selected_partitions == live_partitions:
                folders.append(f"{self.path}/{write_dir}")
            else:
                folders.extend(
                    f"{self.path}/{write_dir}/{name}" for name in selected_partitions
                )
        return folders

    def _read(self, version: _TableVersion, paths: list[str]) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"no finished table at {self.path}")
        schema = StructType.fromJson(version.schema)
        if not paths:
            null_cols = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(schema)
        )

    def _commit(
        self,
        base: _TableVersion,
        df: DataFrame,
        notes: dict[str, Any],
        replaced: list[str],
    ) -> None:
        schema = (
            StructType.fromJson(base.schema) if base.schema else df.schema.toNullable()
        )
        expected_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"{self.path} has the columns {expected_types}, not {dict(df.dtypes)}"
            )
        write_dir = f"write=w{uuid4().hex}"
        self._write_files(df, f"{self.path}/_drafts/{write_dir}")
        self._own_writes.add(write_dir)
        live = {**base.live, write_dir: self._partitions_in(f"_drafts/{write_dir}")}
        version = _TableVersion(
            number=base.number + 1,
            schema=schema.jsonValue(),
            live={
                folder: partitions for folder, partitions in live.items() if partitions
            },
            notes={**base.notes, **notes},
            write=write_dir,
            replaced=replaced,
        )
        self._folder.publish_text(
            f"{_PENDING_WRITE_FOLDER}/version.json", json.dumps(asdict(version))
        )
        self._swap(version)

    def _swap(self, version: _TableVersion) -> None:
        """Update the visible data files to match a committed version. Every step is idempotent."""
        for path in version.replaced:
            if path.partition("/")[0] in self._own_writes:
                self._folder.remove(path)
            else:
                self._move(path, f"_retired/{version.number:08d}/{path}")
        self._move(f"_drafts/{version.write}", version.write)
        self._move(_PENDING_WRITE_FOLDER, _get_version_folder(version.number))

    def _move(self, name: str, new_name: str) -> None:
        """Move a path, unless an interrupted writer or a reader completing the swap already moved it."""
        try:
            self._folder.move(name, new_name)
        except (OSError, Py4JJavaError):
            if self._folder.has(name):
                raise

    def _write_files(self, df: DataFrame, folder: str) -> None:
        if self.sort_by:
            df = df.orderBy(*self.partition_by, *self.sort_by)
        elif self.partition_by and self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        options = (
            {"maxRecordsPerFile": self.max_rows_per_file}
            if self.max_rows_per_file
            else {}
        )
        df.write.options(**options).parquet(folder, partitionBy=list(self.partition_by))

    def _partitions_in(self, write_dir: str) -> list[str]:
        partitions = [_ROOT_PARTITION]
        for column in self.partition_by:
            partitions = [
                f"{parent}/{name}".lstrip("/")
                for parent in partitions
                for name in self._folder.names(
                    f"{write_dir}/{parent}", prefix=f"{column}="
                )
            ]
        return partitions
