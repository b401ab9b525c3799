"""Dense row numbers over a global order without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one task.
Instead the rows are range-partitioned and sorted (Spark samples the sort keys, so even
a date holding a third of the rows is split across tasks), numbered inside each
partition, and shifted by the row counts of the partitions before them. The per
partition counts are one row per partition, so broadcasting them is always safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import stored_copy


def assign_dense_ids(df: DataFrame, order: list[Column], id_col: str = "id") -> DataFrame:
    """Number rows ``1..N`` without gaps in the given order.

    ``order`` should be a total order (a unique key) so that the numbering is
    reproducible. The sorted rows are checkpointed to the shared checkpoint folder, so
    a retried task or a lost executor recomputes the same partitions and the counts and
    the rows can never disagree.
    """
    columns = df.columns
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    sorted_rows = stored_copy(sorted_rows)
    per_partition = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first_seq")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        "_part",
        "_first_seq",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    row_id = F.col("_seq") - F.col("_first_seq") + F.col("_offset") + F.lit(1)
    return numbered.select(row_id.cast("bigint").alias(id_col), *columns)
