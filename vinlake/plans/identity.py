"""Vehicle identity across the raw history.

Chassis keys and access keys form a bipartite graph: every valid raw
row joins its chassis key to its access key. When one access key was sent
with different chassis (a corrected chassis), those chassis refer to the
same vehicle. Most access keys carry one chassis and link nothing, so only
those with two or more become edges, each of their chassis linked to the
smallest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators.components import component_labels
from vinlake.plans.gold import chassis_key
from vinlake.plans.silver import access_key
from vinlake.plans.silver_reports import flagged_raw
from vinlake.sources.scratch import written


def chassis_labels(pairs: DataFrame) -> DataFrame:
    """Label each chassis ``c`` of distinct pairs (``c``, ``a``) with the
    smallest chassis connected to it through shared access keys ``a``."""
    linking = (pairs.groupBy("a").agg(F.min("c").alias("least"), F.max("c").alias("greatest"))
               .where("least < greatest").select("a", "least"))
    linked = component_labels(pairs.join(linking, "a"), "c", "least")
    return (pairs.select("c").distinct()
            .join(linked.select(F.col("node").alias("c"), "label"), "c", "left")
            .select("c", F.coalesce("label", "c").alias("label")))


def vehicle_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chassis key: its component (the smallest chassis key in it) and
    the distinct access keys and chassis keys of the component."""
    valid = flagged_raw(spark, tables_dir).where("is_valid")
    pairs = written(valid.select(chassis_key().alias("c"), access_key().alias("a"))
                    .where("c IS NOT NULL AND a IS NOT NULL").distinct(), "identity")
    labels = written(chassis_labels(pairs), "identity")
    keys_per_component = (pairs.join(labels, "c")
                          .groupBy("label").agg(F.count_distinct("a").alias("access_keys")))
    chassis_per_component = labels.groupBy("label").agg(F.count("*").alias("chassis_keys"))
    return (labels.join(keys_per_component, "label").join(chassis_per_component, "label")
            .select(F.col("c").alias("chassis_key"), F.col("label").alias("component_id"),
                    "access_keys", "chassis_keys"))
