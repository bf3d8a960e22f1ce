"""Compare two snapshots of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.operators.packing import packed, unpacked


def snapshot_changes(before: DataFrame, after: DataFrame, key: str, compared: list[str],
                     run_col: str = "id_execucao") -> DataFrame:
    """One row per key in either snapshot: ``key``, ``_before_missing``,
    ``_after_run`` (the run column of the after row) and
    ``changed_columns``, the sorted names of ``compared`` columns whose
    values differ null-safely. One full outer join on the key."""
    b = before.select(F.col(key).alias("_kb"), packed(before, compared).alias("b"))
    a = after.select(F.col(key).alias("_ka"), packed(after, compared).alias("a"), F.col(run_col).alias("_after_run"))
    joined = unpacked(b.join(a, F.col("_kb") == F.col("_ka"), "full"),
                      {"b": (before.schema, compared), "a": (after.schema, compared)})
    diffs = F.array(*[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in sorted(compared)])
    return joined.select(
        F.coalesce("_ka", "_kb").alias(key),
        F.col("_kb").isNull().alias("_before_missing"),
        "_after_run",
        F.filter(diffs, lambda x: x.isNotNull()).alias("changed_columns"))
