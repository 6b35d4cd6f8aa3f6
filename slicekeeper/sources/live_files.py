"""Live tables as sets of Parquet files, so that a change writes only the files it concerns.

Files are never altered.  A new version of a table is a DataFrame over the files that stay and the
new ones; whoever takes it over may delete the files it no longer reads.  Every column has to be
stored in the files, not in folder names.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Payload rows are mostly text, which zstd stores in about a quarter less room than Spark's default.
COMPRESSION = "zstd"


def read_files(spark: SparkSession, schema: StructType, files: list[str]) -> DataFrame:
    """The rows of ``files``; no file gives no rows."""
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def files_of(df: DataFrame) -> list[str]:
    """The files ``df`` reads, in order.  The list is as long as the one Spark keeps to plan the scan."""
    return sorted(re.sub("^file:/+", "file:///", unquote(name)) for name in df.inputFiles())


def by_file(table: DataFrame) -> DataFrame:
    """``table``, a plain read of Parquet files or of their folder, as a read of each file by name."""
    return read_files(table.sparkSession, table.schema, files_of(table))


def _file_name() -> Column:
    return F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "^file:/+", "file:///"), F.lit("+"), F.lit("%2B")))


def new_folder(folder: str) -> str:
    """A name below ``folder`` that was never used, so nothing being read is overwritten."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"


def as_files(df: DataFrame, folder: str) -> DataFrame:
    """``df`` itself if it comes from ``read_files`` or ``by_file``, else its rows written below ``folder``."""
    files = files_of(df)
    return df if files and df.sameSemantics(read_files(df.sparkSession, df.schema, files)) else _written(df, folder)


def _written(df: DataFrame, folder: str) -> DataFrame:
    path = new_folder(folder)
    df.write.option("compression", COMPRESSION).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return read_files(df.sparkSession, df.schema, files_of(stored))


def with_rows(df: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """``df`` and, in files of their own, ``rows``; the files of ``df`` stay as they are."""
    df = as_files(df, folder)
    new = _written(rows.select(*df.columns), folder)
    return read_files(df.sparkSession, df.schema, files_of(df) + files_of(new))


def rewrite(df: DataFrame, hit: Callable[[DataFrame], DataFrame], left: Callable[[DataFrame], DataFrame],
            folder: str) -> tuple[list[str], list[str]]:
    """Write anew the files of ``df`` that hold a row to remove: (files replaced, files written).

    ``hit`` picks the rows to remove from what it is given, ``left`` the others.  ``hit`` reads only the
    columns it needs, plus the name of each row's file.
    """
    files = files_of(df)
    if not files:
        return [], []
    found = hit(df.withColumn("_file", _file_name())).select("_file").distinct()
    concerned = {row["_file"] for row in found.collect()}  # at most the names in ``files``
    replaced = [name for name in files if name in concerned]
    if len(replaced) != len(concerned):
        raise RuntimeError(f"rows come from files outside the table, such as {min(concerned.difference(files))}")
    if not replaced:
        return [], []
    new = _written(left(read_files(df.sparkSession, df.schema, replaced)), folder)
    return replaced, files_of(new)


def exchange(df: DataFrame, replaced: list[str], written: list[str]) -> DataFrame:
    """``df`` with the files ``written`` in place of ``replaced``; unchanged where none of those is left."""
    files, gone = files_of(df), set(replaced)
    if gone.isdisjoint(files):
        return df
    return read_files(df.sparkSession, df.schema, [name for name in files if name not in gone] + written)
