"""What became of every row of the extract across a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.functions import blank_to_null
from vinlake.operators.quality import SILVER_FLAGS, destination_excluded, gold_gate_flags
from vinlake.plans.gold import chassis_key
from vinlake.plans.silver import access_key, latest_valid_versions, merge_silver, standardized_winners
from vinlake.plans.silver_reports import flagged_raw
from vinlake.sources.folder import TableFolder
from vinlake.sources.scratch import written

GATE_COLUMNS = ["chassis_serial_number", "invoice_number", "issuance_date", "chave_de_acesso", "ship_to_party_code"]


def invoice_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw id: why it is shown in gold or not, and which raw row
    took its place.

    ``outcome`` is ``rejected`` by the silver rules, ``superseded`` by another
    version of its access key, ``gold_rejected``, ``internal`` (its
    destination), ``outranked`` by another invoice of its vehicle, or
    ``shown``. The choice per access key and per vehicle is made once per
    key and written, so that the joins back to the rows can split a key
    that holds many of them.
    """
    flagged = flagged_raw(spark, tables_dir)
    prior = TableFolder(spark, tables_dir).read("invoice_silver").select("id", "id_bronze", *GATE_COLUMNS)
    merged = merge_silver(standardized_winners(flagged, GATE_COLUMNS), prior)
    side = F.col("_in_source")
    silver = merged.select(
        side.alias("loaded"), F.col("t.id").alias("prior_id"),
        *[F.when(side, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in ("id_bronze", *GATE_COLUMNS)])
    gated = written(gold_gate_flags(silver).withColumn("chassis_key", chassis_key()), "gated-silver")
    # New rows get greater ids than stored ones, in the order of their access keys.
    order = F.struct("issuance_date", "invoice_number", F.col("prior_id").isNull(), "prior_id", "chave_de_acesso")
    best = written(gated.where("eligible").groupBy("chassis_key").agg(
        F.max_by(F.struct(F.col("chave_de_acesso").alias("key"), F.col("id_bronze").alias("id")), order).alias("best")),
        "vehicle-winners")
    outranked = F.col("eligible") & (F.col("best.key") != F.col("chave_de_acesso"))
    fates = written(gated.where("loaded").join(best, "chassis_key", "left").select(
        F.col("chave_de_acesso").alias("_key"), F.col("id_bronze").alias("_winner"),
        F.when(F.col("rejected"), "gold_rejected").when(F.col("excluded_destination"), "internal")
        .when(outranked, "outranked").otherwise("shown").alias("_fate"),
        F.when(outranked, F.col("best.id")).alias("_by")), "access-key-fates")
    rows = flagged.groupBy("id").agg(F.count("*").alias("copies"), F.max(blank_to_null(access_key())).alias("access_key"),
                                     F.max("is_valid").alias("is_valid"))
    superseded = F.col("_winner") != F.col("id")
    return (rows.join(fates, F.when(F.col("is_valid"), F.col("access_key")) == F.col("_key"), "left")
            .select("id", "copies", "access_key",
                    F.when(~F.col("is_valid"), "rejected").when(superseded, "superseded")
                    .otherwise(F.col("_fate")).alias("outcome"),
                    F.when(superseded, F.col("_winner")).otherwise(F.col("_by")).alias("replaced_by")))


def vehicles_missing_from_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed vehicles that a full refresh leaves out of gold.

    One row per vehicle: ``raw_id`` is its raw row with the fewest problems,
    of several the latest loaded, ``problems`` names these, and ``raw_rows``
    counts the vehicle's rows.
    """
    flagged = flagged_raw(spark, tables_dir).withColumn("chassis_key", chassis_key()).where("chassis_key != ''")
    t = TableFolder(spark, tables_dir)
    merged = merge_silver(standardized_winners(flagged_raw(spark, tables_dir), GATE_COLUMNS),
                          t.read("invoice_silver").select("id", "id_bronze", *GATE_COLUMNS))
    silver = merged.select(*[F.when(F.col("_in_source"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                             for c in GATE_COLUMNS])
    # Both are written, so that Spark broadcasts them only if they are really few.
    shown = written(gold_gate_flags(silver).where("eligible").select(chassis_key().alias("chassis_key"))
                    .unionAll(t.read("vehicle_gold").select(chassis_key()))
                    .repartition("chassis_key").distinct(), "shown-vehicles")
    winners = written(latest_valid_versions(flagged_raw(spark, tables_dir), ["id"]).select(
        F.col("access_key").alias("_key"), F.col("id").alias("_winner")), "version-winners")
    rows = flagged.join(shown, "chassis_key", "left_anti").join(winners, access_key() == F.col("_key"), "left")
    tests = {**{f: F.col(f) for f in SILVER_FLAGS if f != "blank_chassis"},
             "chassis_length": F.char_length("chassis_key") != 17, "destination": destination_excluded(),
             "superseded": F.col("is_valid") & (F.col("_winner") != F.col("id"))}
    problems = F.array_compact(F.array(*[F.when(tests[name], F.lit(name)) for name in sorted(tests)]))
    closest = F.struct(-F.size("problems"), "dt_carga", "id")
    return (rows.select("chassis_key", "id", "dt_carga", problems.alias("problems"))
            .groupBy("chassis_key").agg(F.max_by(F.struct("id", "problems"), closest).alias("row"), F.count("*").alias("raw_rows"))
            .select("chassis_key", F.col("row.id").alias("raw_id"), "row.problems", "raw_rows"))
