"""Loading the tables the jobs work on from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet``.  Reads are lazy: Catalyst prunes columns and
pushes filters into the Parquet scan of whatever the operators end up using.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicekeeper.sources.live_files import by_file

# The payload tables whose rows live in policy-managed tables, keyed by the column that
# names each row's live table.  Every payload table carries schema_name and table_name.
PAYLOAD_TABLES = ("call_records", "rates", "app_logs")
# When each payload table's rows arrived.
ARRIVED_AT = {"call_records": "ingested_at", "rates": "updated_at", "app_logs": "received_at"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, folder).policies`` reads ``policies.parquet`` once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def payload(self) -> dict[str, DataFrame]:
        """The payload tables by name, each holding the rows of many live tables, as sets of files."""
        return {name: by_file(getattr(self, name)) for name in PAYLOAD_TABLES}
