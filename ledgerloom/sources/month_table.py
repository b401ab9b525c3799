"""A table of immutable month folders, and small version files that say which ones are live.

::

    <path>/data/month=2025-03/version=<id>/part-...parquet
    <path>/_versions/7.json

A writer adds folders that nobody reads yet. Once they are complete and checked, it adds the
next version file, which appears under its name in one step. So a reader finds the old table or
the new one, wherever a writer is stopped, and months that did not change are not written again.
Folders of old versions stay, for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


class TableError(RuntimeError):
    """There is no table, or another job has changed it meanwhile."""


@dataclass
class Version:
    """Which folder holds each month, with its rows and amount per category."""

    number: int = 0
    months: dict[str, dict] = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_versions")
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, path: str) -> Version:
    """The live version of the table at ``path``; number 0 without months if there is no table."""
    folder, files = _file_system(spark, path)
    if not files.exists(folder):
        return Version()
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    numbers = [int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit()]
    if not numbers:
        return Version()
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{max(numbers)}.json"))
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(max(numbers), json.loads(text))


def read_version(spark: SparkSession, path: str, version: Version, schema: StructType) -> DataFrame:
    """The rows of one version. ``schema`` has all columns, ``month`` included."""
    data = f"{path.rstrip('/')}/data"
    folders = [f"{data}/month={month}/version={entry['version']}" for month, entry in version.months.items()]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields]).add("version", StringType())
    return spark.read.schema(stored).option("basePath", data).parquet(*folders).select(*schema.names)


def add_months(rows: DataFrame, path: str) -> dict[str, dict]:
    """Write ``rows`` as new month folders that are not live yet, and describe them as read back."""
    spark, data, name = rows.sparkSession, f"{path.rstrip('/')}/data", f"v{uuid.uuid4().hex}"
    rows.withColumn("version", F.lit(name)).write.mode("append").partitionBy("month", "version").parquet(data)
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{data}/month=*/version={name}")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder):
        return {}
    stored = StructType([*rows.schema.fields]).add("version", StringType())
    written = spark.read.schema(stored).option("basePath", data).parquet(folder.toString())
    per_month = written.groupBy("month", "category").agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    months: dict[str, dict] = {}
    for row in per_month.collect():
        entry = months.setdefault(row.month, {"version": name, "categories": {}})
        entry["categories"][row.category] = [row.rows, str(row.amount)]
    return months


def make_live(spark: SparkSession, path: str, before: Version, months: dict[str, dict]) -> Version:
    """Switch from the version ``before`` to one with exactly these months, in one step."""
    folder, files = _file_system(spark, path)
    target = spark._jvm.org.apache.hadoop.fs.Path(folder, f"{before.number + 1}.json")
    unfinished = spark._jvm.org.apache.hadoop.fs.Path(folder, f"_writing-{uuid.uuid4().hex}")
    stream = files.create(unfinished, False)
    stream.write(bytearray(json.dumps(months, sort_keys=True).encode()))
    stream.close()
    if files.exists(target) or not files.rename(unfinished, target):
        raise TableError(f"{path} was changed by another job; nothing was replaced")
    return Version(before.number + 1, months)
