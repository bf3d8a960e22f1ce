"""Which ranges of chassis differ between two kept copies of gold.

A chassis number names its maker, model, year and plant, and then counts, so
its openings form a tree of ranges. One aggregate gives every smallest range a
digest of its rows in both copies. Only rows of ranges whose digests differ
are joined, and their changes are added up along the tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators.diff import snapshot_changes
from vinlake.operators.runlog import SUCCESS, run_states
from vinlake.plans.gold import GOLD_COLUMNS, chassis_key
from vinlake.plans.gold_copies import successful_copies
from vinlake.sources.folder import TableFolder
from vinlake.sources.scratch import written

#: Characters of a chassis that name everything, the maker, the model, the
#: year and plant, and a thousand serial numbers.
CHASSIS_LEVELS = (0, 3, 8, 11, 14)


def range_digests(before: DataFrame, after: DataFrame, length: int) -> DataFrame:
    """Per opening of ``length`` characters, ``rows_before``, ``rows_after``
    and ``differs``. The digest is the sum of the rows' hashes, so it needs no
    order and is added up before the shuffle. NULL flags are hashed as well,
    as the hash alone passes over NULLs."""
    digest = F.xxhash64(*GOLD_COLUMNS, *[F.isnull(c) for c in GOLD_COLUMNS]).cast("decimal(20,0)")

    def side(copy: DataFrame, sign: int) -> DataFrame:
        return copy.select(_opening(length).alias("opening"), F.lit(sign).alias("side"), (digest * sign).alias("digest"))

    return (side(before, -1).unionByName(side(after, 1)).groupBy("opening")
            .agg(F.count_if(F.col("side") == -1).alias("rows_before"), F.count_if(F.col("side") == 1).alias("rows_after"),
                 F.sum("digest").alias("digest"))
            .select("opening", "rows_before", "rows_after",
                    ((F.col("digest") != 0) | (F.col("rows_before") != F.col("rows_after"))).alias("differs")))


def _opening(length: int):
    return F.substring(F.coalesce(chassis_key(), F.lit("")), 1, length)


def differing_ranges(before: DataFrame, after: DataFrame, levels: Sequence[int] = CHASSIS_LEVELS) -> DataFrame:
    """Every range of chassis whose rows differ between two copies of gold,
    each with one row per gold ``id``.

    One row per level of ``levels`` (``length``) and ``opening`` shared by the
    range's chassis: ``rows_before`` and ``rows_after`` count all its rows, and
    ``added``, ``removed`` and ``changed`` those that differ. A row is changed
    if any column but ``id`` differs; one whose chassis moved to another
    smallest range is removed there and added here. A missing chassis has an
    empty opening. Equal copies give no rows.
    """
    leaf = max(levels)
    leaves = written(range_digests(before, after, leaf), "range-digests")
    differing = leaves.where("differs").select("opening")

    def rows(copy: DataFrame) -> DataFrame:
        return (copy.withColumn("opening", _opening(leaf)).join(differing, "opening", "left_semi")
                .withColumn("row", F.struct("opening", "id")))

    changes = snapshot_changes(rows(before), rows(after), "row", [c for c in GOLD_COLUMNS if c != "id"], run_col="id")
    added, removed = F.col("_before_missing"), F.col("_after_run").isNull()
    counts = changes.groupBy(F.col("row.opening").alias("opening")).agg(
        F.count_if(added).alias("added"), F.count_if(removed).alias("removed"),
        F.count_if(~added & ~removed & (F.size("changed_columns") > 0)).alias("changed"))
    sums = ("rows_before", "rows_after", "added", "removed", "changed")
    return (leaves.join(counts, "opening", "left").withColumn("length", F.explode(F.array(*map(F.lit, sorted(levels)))))
            .groupBy("length", F.expr("substring(opening, 1, length)").alias("opening"))
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
            .where("added + removed + changed > 0"))


def snapshot_range_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranges of chassis that differ between the last two copies of gold
    whose runs ended well. With one copy, all its rows are added."""
    t = TableFolder(spark, tables_dir)
    kept, log = t.read("gold_snapshots"), t.read("run_log")
    ended = run_states(log).where(F.col("execution_status") == SUCCESS).select(F.col("id_execution").alias("snapshot_run"))
    last = [r[0] for r in kept.select("snapshot_run").distinct().join(ended, "snapshot_run", "left_semi")
            .orderBy(F.desc("snapshot_run")).limit(2).collect()]

    def copy(place: int) -> DataFrame:
        return successful_copies(kept.where(F.col("snapshot_run").isin(last[place:place + 1])), log)

    return differing_ranges(copy(1), copy(0))


#: The same by a full join of both copies, in DuckDB's SQL.
RANGE_DIFF_SQL = """
WITH ended AS (SELECT id_execution FROM run_log GROUP BY id_execution
               HAVING arg_max(execution_status, (coalesce(finished_at, started_at), execution_status <> 'RUNNING')) = 'SUCCESS'),
kept AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_run DESC) AS place FROM gold_snapshots
         WHERE snapshot_run IN (SELECT id_execution FROM ended)
         QUALIFY row_number() OVER (PARTITION BY snapshot_run, id ORDER BY id_snapshot DESC) = 1),
content AS (SELECT * EXCLUDE (id_snapshot, snapshot_run, place) FROM kept WHERE place = 1),
earlier AS (SELECT * EXCLUDE (id_snapshot, snapshot_run, place) FROM kept WHERE place = 2),
a AS (SELECT id, left(coalesce(upper(trim(chassis_serial_number)), ''), 14) AS leaf, content AS held FROM content),
b AS (SELECT id, left(coalesce(upper(trim(chassis_serial_number)), ''), 14) AS leaf, earlier AS held FROM earlier),
pairs AS (SELECT coalesce(a.leaf, b.leaf) AS leaf, b.id IS NOT NULL AS was, a.id IS NOT NULL AS "is",
                 a.held IS DISTINCT FROM b.held AS differs
          FROM a FULL JOIN b ON a.id = b.id AND a.leaf = b.leaf)
SELECT length, left(leaf, length) AS opening, count(*) FILTER (was) AS rows_before, count(*) FILTER ("is") AS rows_after,
       count(*) FILTER (NOT was) AS added, count(*) FILTER (NOT "is") AS removed,
       count(*) FILTER (was AND "is" AND differs) AS changed
FROM pairs, (SELECT unnest([0, 3, 8, 11, 14]) AS length)
GROUP BY ALL HAVING count(*) FILTER (differs) > 0"""
