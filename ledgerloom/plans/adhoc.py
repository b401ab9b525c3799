"""Ad-hoc SQL over the published ``transactions`` table, in Spark SQL's dialect."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from ledgerloom.session import reliable_checkpoint

TABLE_NAME = "transactions"


def run_sql(table: DataFrame, sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` with the table visible as ``transactions``.

    Any error, also one that only appears while rows are computed, comes back as a one-row
    frame with an ``error`` column, so a caller showing results can show the message
    instead. For that the result is computed here, into the checkpoint folder. Named parameters
    (``:name``) are bound from ``args`` rather than pasted into the text.
    """
    spark = table.sparkSession
    table.createOrReplaceTempView(TABLE_NAME)
    try:
        return reliable_checkpoint(spark.sql(sql, args or None))
    except PySparkException as error:
        message = str(error).strip().splitlines()[0] if str(error).strip() else type(error).__name__
        return spark.createDataFrame([(message,)], "error string")
