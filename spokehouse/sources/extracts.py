"""CSV extracts for tools that cannot read Parquet."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.sources.folders import HadoopFolder

# Escape quotes by doubling them and treat backslashes as literals, as spreadsheets and dashboards expect.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class CsvExtract:
    """A CSV export stored directly in ``folder/name``. Its files always come from one complete export.

    Nulls are written as empty fields and empty strings as ``""``, so all values round-trip.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.path = f"{folder}/{name}"
        self._spark = spark
        self._folder = HadoopFolder(spark, folder)
        self._name = name

    def replace(self, df: DataFrame, *sort_cols: Column | str) -> None:
        """Export ``df`` sorted by ``sort_cols`` and move the previous export to ``_retired``.

        The sort order holds across files when they are read in file name order.
        """
        staging_dir, retired_dir = (
            f"{parent}/{self._name}-{uuid4().hex}" for parent in ("_drafts", "_retired")
        )
        df.orderBy(*sort_cols).write.options(**_CSV_OPTIONS).csv(
            f"{self._folder.path}/{staging_dir}"
        )
        if self._folder.has(self._name):
            self._folder.move(self._name, retired_dir)
        try:
            self._folder.move(staging_dir, self._name)
        finally:
            if self._folder.has(retired_dir) and not self._folder.has(self._name):
                self._folder.move(retired_dir, self._name)

    def read(self, schema: StructType | str) -> DataFrame:
        # The CSV reader would parse "" as null, so map it to a unique sentinel and restore it afterwards.
        sentinel = uuid4().hex
        reader = self._spark.read.schema(schema).options(**_CSV_OPTIONS)
        return reader.csv(
            self.path, multiLine=True, emptyValue=sentinel, mode="FAILFAST"
        ).replace(sentinel, "")
