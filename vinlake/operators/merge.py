"""Keyed merges on immutable snapshots and stable surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinlake.operators.packing import packed, unpacked
from vinlake.session import checkpoint_dir


def global_positions(df: DataFrame, order: list[str | Column], pos_col: str = "_position") -> DataFrame:
    """Number rows 1..N in ``order`` (column names or sort expressions).

    The rows are range-partitioned and sorted on ``order``, then
    checkpointed to the shared checkpoint folder, so the position of each
    row is fixed even if executors are lost and work is recomputed. A
    row's position is its place within its partition plus the number of
    rows in earlier partitions; the per-partition counts are one row per
    partition, a bounded table, and are broadcast back. No step puts all
    rows into one task, and range bounds split even a very large key
    across partitions. ``order`` must identify rows uniquely for the
    numbering to be deterministic.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumns({"_pid": F.spark_partition_id(),
                            "_pos": F.monotonically_increasing_id()})
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
            .withColumn(pos_col, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
            .drop("_pid", "_pos", "_first", "_offset"))


def assign_ids(df: DataFrame, order: list[str | Column], start: int, id_col: str = "id") -> DataFrame:
    """Give each row ``start`` plus its rank (from 1) in ascending ``order``;
    see ``global_positions`` for how the ranks are computed at scale."""
    return (global_positions(df, order, "_rank")
            .withColumn(id_col, F.lit(start).cast("long") + F.col("_rank"))
            .drop("_rank"))


def rank_within_key(df: DataFrame, key: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank rows 1, 2, ... within each ``key`` by ``order``.

    Uses one global range-partitioned sort on (key, order) instead of a
    window partitioned by key, so a key holding a large share of the rows
    is spread over many tasks. Rows are counted within their partition; a
    partition's first key may go on from earlier ones, whose rows of it are
    added from a table with one row per partition.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(F.col(key).asc(), *order).sortWithinPartitions(F.col(key).asc(), *order)
              .withColumns({"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
              .checkpoint(eager=True))
    ends = (ranged.groupBy("_pid", key).agg(F.count("*").alias("n"))
            .groupBy("_pid").agg(F.min(F.struct(F.col(key).alias("k"))).alias("first"),
                                 F.max(F.struct(F.col(key).alias("k"), "n")).alias("last")))
    earlier = ends.select(F.col("_pid").alias("_before"), F.col("last.k").alias("_last_key"), F.col("last.n").alias("_n"))
    carried = (ends.join(earlier, F.col("first.k").eqNullSafe(F.col("_last_key")) & (F.col("_before") < F.col("_pid")))
               .groupBy(F.col("_pid").alias("_to"), F.col("first.k").alias("_first_key")).agg(F.sum("_n").alias("_carry")))
    place = F.row_number().over(Window.partitionBy("_pid", key).orderBy("_pos"))
    return (ranged.withColumn("_place", place)
            .join(F.broadcast(carried), (F.col("_pid") == F.col("_to")) & F.col(key).eqNullSafe(F.col("_first_key")), "left")
            .withColumn(rank_col, (F.col("_place") + F.coalesce("_carry", F.lit(0))).cast("int"))
            .drop("_pid", "_pos", "_place", "_to", "_first_key", "_carry"))


def running_max(df: DataFrame, order: str, value: str, out_col: str) -> DataFrame:
    """For each row, the greatest non-NULL ``value`` over all rows up to and
    including it in ``order``: a prefix scan done per range partition, with
    each partition's carry-in taken from the bounded per-partition table."""
    checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(order).sortWithinPartitions(order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    upto = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.max(value).over(upto))
    per_part = ranged.groupBy("_pid").agg(F.max(value).alias("_part_max"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.withColumn("_carry", F.max("_part_max").over(earlier)).select("_pid", "_carry")
    return (local.join(F.broadcast(carry), "_pid")
            .withColumn(out_col, F.greatest("_local", "_carry"))
            .drop("_pid", "_local", "_carry"))


def presence_merge(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Full outer join of a batch of winners and the current target on
    ``key``, with ``_in_source`` and ``_in_target`` presence flags. Each
    side's columns are nested under ``s`` and ``t``, so callers choose a
    whole side per row instead of mixing values column by column.
    ``_repeated`` marks target rows that share their key with another one; it
    is found on the rows as the join has sorted them. The target is shuffled
    packed; batches mostly lie by their key already."""
    same_key = Window.partitionBy("_key_t")
    s = source.select(F.col(key).alias("_key"), F.struct(*source.columns).alias("s"),
                      F.lit(True).alias("_in_source"))
    t = target.select(F.col(key).alias("_key_t"), packed(target, target.columns).alias("t"),
                      F.lit(True).alias("_in_target")) \
        .withColumn("_repeated", F.col("_key_t").isNotNull() & (F.count("*").over(same_key) > 1))
    joined = unpacked(s.join(t, F.col("_key") == F.col("_key_t"), "full"),
                      {"t": (target.schema, target.columns)})
    return joined.select(
        F.coalesce("_key", "_key_t").alias(key),
        "s", "t",
        F.coalesce("_in_source", F.lit(False)).alias("_in_source"),
        F.coalesce("_in_target", F.lit(False)).alias("_in_target"),
        F.coalesce("_repeated", F.lit(False)).alias("_repeated"),
    )


def with_new_ids(merged: DataFrame, new_ids: DataFrame | None, key: str) -> DataFrame:
    """A presence merge with ``_new_id`` from ``new_ids``. Only rows that are
    new to the target are joined, so that all others stay where they are."""
    no_id = F.lit(None).cast("long").alias("_new_id")
    if new_ids is None:
        return merged.select("*", no_id)
    new = F.col("_in_source") & ~F.col("_in_target")
    return merged.where(~new).select("*", no_id).unionByName(merged.where(new).join(new_ids, key, "left"))
