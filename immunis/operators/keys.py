"""Gap-free surrogate keys.

``row_number()`` over an unpartitioned window moves every row into one task.
``with_dense_id`` numbers rows 1..N in a total order without that: it range
partitions on the order, numbers rows inside each partition, and adds the
row counts of all earlier partitions, a table with one row per partition that
is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunis.plans.session import require_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_dense_id(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """Prepend ``name`` (bigint) numbering the rows 1..N in ``order_by`` order.

    ``order_by`` must be a total order over the rows. The range-partitioned,
    sorted rows are checkpointed to the session's checkpoint folder first:
    range bounds are sampled, and pinning the partitions guarantees the
    per-partition counts and the numbering see the same rows, also when a
    task is retried on another executor.
    """
    require_checkpoint_dir(df.sparkSession)
    cols = df.columns
    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS),
        )
        .checkpoint(eager=True)
    )
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return ranged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(name), *cols
    )


def positions_within_groups(df: DataFrame, groups: list[str], order: list[str], carry: str,
                            position: str = "_position", previous: str = "_previous") -> DataFrame:
    """Add each row's 1-based position in its group and the previous row's ``carry`` value.

    ``groups`` plus ``order`` must be a total order over the rows. A plain
    window over the group would put a hot group into one task. Instead the
    rows are range partitioned on the whole order, so a large group spans
    several partitions; positions are counted inside each partition piece,
    and the pieces that a partition boundary splits are stitched together by
    offsets. Only a partition's first and last group can continue across a
    boundary, so the table of such pieces has at most two rows per partition
    and is broadcast.
    """
    require_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in groups + order]
    ranged = (
        df.repartitionByRange(*keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    piece = Window.partitionBy("_part", *groups).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.withColumn("_local", F.row_number().over(piece)).withColumn(
        "_local_prev", F.lag(carry).over(piece))
    pieces = ranged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max_by(F.col(carry), F.struct(*[F.col(c) for c in order])).alias("_last"),
    )
    split = pieces.groupBy(*groups).agg(F.count(F.lit(1)).alias("_pieces")).filter(F.col("_pieces") > 1)
    earlier = Window.partitionBy(*groups).orderBy("_part")
    several = split.select(*[F.col(c).alias(f"_{c}") for c in groups])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in groups]
    stitched = (
        pieces.join(several, same, "left_semi")
        .withColumn("_offset", F.coalesce(
            F.sum("_rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_carry_in", F.lag("_last").over(earlier))
        .select(F.col("_part").alias("_in"), *[F.col(c).alias(f"_{c}") for c in groups], "_offset", "_carry_in")
    )
    joined = local.join(F.broadcast(stitched), [F.col("_part") == F.col("_in"), *same], "left")
    return joined.select(
        *df.columns,
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint").alias(position),
        F.when(F.col("_local") == 1, F.col("_carry_in")).otherwise(F.col("_local_prev")).alias(previous),
    )
