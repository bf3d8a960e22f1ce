"""Read-only views of the gold load over a folder of tables: the gate,
the winning invoice per vehicle, what a load would write, vehicle
history, lineage and layer freshness.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.functions import blank_to_null, timestamp_ntz
from vinlake.operators.dedup import latest_per_key
from vinlake.operators.merge import assign_ids, rank_within_key
from vinlake.operators.quality import GOLD_FLAGS, gold_gate_flags
from vinlake.operators.schema import contract_violations
from vinlake.plans.enrichment import enriched_gold, lookups_from
from vinlake.plans.gold import chassis_key, gold_rows, keyed_vehicles, latest_eligible_invoices, merge_gold
from vinlake.plans.runs import RunContext
from vinlake.plans.silver_reports import flagged_raw
from vinlake.plans.silver import standardized_winners
from vinlake.sources.folder import TableFolder
from vinlake.sources.scratch import written

SILVER_COLUMNS = schemas.SILVER_SCHEMA.fieldNames()


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).read("invoice_silver")


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).read("vehicle_gold")


def gold_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver row: rejected, excluded for its destination, eligible."""
    return gold_gate_flags(_silver(spark, tables_dir)).select(
        "id", "rejected", "excluded_destination", "eligible")


def gold_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows gold rejects, unchanged, with one flag per reason."""
    return (gold_gate_flags(_silver(spark, tables_dir)).where("rejected")
            .select(*SILVER_COLUMNS, *GOLD_FLAGS))


def internal_destination_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows dropped only for an internal or missing destination;
    they count neither as rejected nor as selected."""
    ship_to = blank_to_null("ship_to_party_code")
    return (gold_gate_flags(_silver(spark, tables_dir))
            .where(F.col("excluded_destination") & ~F.col("rejected"))
            .select("id", "chassis_serial_number", "chave_de_acesso",
                    ship_to.alias("ship_to_party_code"),
                    F.when(ship_to.isNull(), F.lit("missing")).otherwise(F.lit("internal"))
                    .alias("destination_kind")))


def latest_invoice_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eligible external invoice gold should show for each vehicle."""
    columns = ["id", "chassis_serial_number", "invoice_number", "issuance_date", "chave_de_acesso"]
    return latest_eligible_invoices(_silver(spark, tables_dir), columns).select(
        "chassis_key", F.col("id").alias("silver_id"), "chassis_serial_number", "invoice_number",
        "issuance_date", "chave_de_acesso", F.col("candidates").cast("long"))


def latest_invoice_per_vehicle_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the extract alone: the latest valid external invoice per
    vehicle. Silver ids of a first load follow access-key order, so the
    access key itself breaks the final tie and no ids are needed."""
    std = standardized_winners(flagged_raw(spark, tables_dir), [
        "chassis_serial_number", "invoice_number", "issuance_date", "chave_de_acesso", "total_amount",
        "ship_to_party_code"])
    eligible = gold_gate_flags(std).where("eligible").select(*std.columns)
    winners = latest_per_key(eligible, {"chassis_key": chassis_key()},
                             [F.col("issuance_date"), F.col("invoice_number"), F.col("chave_de_acesso")])
    return winners.select("chassis_key", "chave_de_acesso", "invoice_number", "issuance_date",
                          "total_amount", "id_bronze")


def _change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners = latest_eligible_invoices(_silver(spark, tables_dir), ["id", "dt_carga"]).select(
        "chassis_key", F.col("id").alias("silver_id"), "dt_carga")
    gold = _gold(spark, tables_dir).select(
        chassis_key().alias("chassis_key"), F.col("id").alias("gold_id"), "id_silver", "dt_carga_silver")
    joined = winners.join(gold, "chassis_key", "left")
    change = (F.when(F.col("gold_id").isNull(), F.lit("new"))
              .when(~F.col("id_silver").eqNullSafe(F.col("silver_id"))
                    | ~F.col("dt_carga_silver").eqNullSafe(F.col("dt_carga")), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return joined.select("chassis_key", "silver_id", "gold_id", change.alias("change"))


def gold_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's winner classified as new, changed or unchanged
    against current gold; only new and changed rows are written."""
    return _change_set(spark, tables_dir)


def assign_gold_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for vehicles entering gold: current maximum id plus the rank of
    the chassis key in ascending order."""
    start = int(_gold(spark, tables_dir).agg(F.max("id")).first()[0] or 0)
    new = _change_set(spark, tables_dir).where(F.col("change") == "new").select("chassis_key")
    return assign_ids(new, ["chassis_key"], start, "id").select("chassis_key", "id")


def stale_gold_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows with no current eligible winner (gold never deletes), and
    whether their silver row still exists and is eligible."""
    silver = _silver(spark, tables_dir)
    # Written, so that Spark broadcasts the winners only if they are really few.
    winners = written(latest_eligible_invoices(silver, ["id"]).select("chassis_key"), "vehicle-winners")
    gold = _gold(spark, tables_dir).withColumn("chassis_key", chassis_key())
    stale = written(gold.join(winners, "chassis_key", "left_anti").select("id", "chassis_serial_number", "id_silver"),
                    "stale-vehicles")
    # Only silver rows that a stale row names are kept, so that no task holds the ids of all silver.
    parents = (gold_gate_flags(silver).select(F.col("id").alias("_sid"), F.col("eligible").alias("_elig"))
               .join(stale.select(F.col("id_silver").alias("_sid")), "_sid", "left_semi"))
    return (stale.join(parents, F.col("id_silver") == F.col("_sid"), "left")
            .select("id", "chassis_serial_number", "id_silver",
                    F.col("_sid").isNotNull().alias("silver_row_exists"),
                    F.coalesce(F.col("_elig"), F.lit(False)).alias("silver_row_eligible")))


def gold_shared_access_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access keys held by more than one gold row, with their chassis."""
    gold = _gold(spark, tables_dir)
    return (gold.groupBy(F.trim("chave_de_acesso").alias("access_key"))
            .agg(F.count("*").alias("gold_rows"),
                 F.array_sort(F.collect_set("chassis_serial_number")).alias("chassis"))
            .where(F.col("gold_rows") >= 2))


def chassis_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chassis spelled in more than one way in silver, differing only in
    case; gold treats them as one vehicle."""
    silver = _silver(spark, tables_dir).where(blank_to_null("chassis_serial_number").isNotNull())
    spelling = F.trim("chassis_serial_number")
    return (silver.groupBy(chassis_key().alias("chassis_key"))
            .agg(F.array_sort(F.collect_set(spelling)).alias("spellings"),
                 F.count("*").alias("silver_rows"))
            .where(F.size("spellings") >= 2))


def vehicle_invoice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible silver invoice of each vehicle, ranked newest first."""
    eligible = gold_gate_flags(_silver(spark, tables_dir)).where("eligible") \
        .withColumn("chassis_key", chassis_key())
    ranked = rank_within_key(
        eligible.select("chassis_key", F.col("id").alias("silver_id"), "invoice_number",
                        "issuance_date", "ship_to_party_code", "total_amount"),
        "chassis_key",
        [F.col("issuance_date").desc_nulls_last(), F.col("invoice_number").desc_nulls_last(),
         F.col("silver_id").desc()])
    return ranked.select("chassis_key", "silver_id", "invoice_number", "issuance_date",
                         "ship_to_party_code", "total_amount", "rank")


def rebilled_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles invoiced more than once to external destinations."""
    eligible = gold_gate_flags(_silver(spark, tables_dir)).where("eligible")
    return (eligible.groupBy(chassis_key().alias("chassis_key"))
            .agg(F.count("*").alias("invoices"),
                 F.min("issuance_date").alias("first_issuance"),
                 F.max("issuance_date").alias("last_issuance"),
                 F.count_distinct(F.trim("ship_to_party_code")).alias("ship_to_codes"))
            .where(F.col("invoices") >= 2))


def gold_sales_by_dealer_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and exact billed amount per dealer group and issue month."""
    gold = _gold(spark, tables_dir)
    return (gold.groupBy("dealer_group", F.trunc("issuance_date", "month").alias("month"))
            .agg(F.count("*").alias("vehicles"),
                 F.sum("total_amount").cast("decimal(25,2)").alias("total_amount"),
                 F.count("total_amount").alias("priced_vehicles")))


def gold_vehicles_by_origin_model_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and average price per origin and model year."""
    gold = _gold(spark, tables_dir)
    return (gold.groupBy("origem_chassi", "model_year")
            .agg(F.count("*").alias("vehicles"),
                 F.avg(F.col("total_amount").cast("double")).alias("avg_amount")))


def layer_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and latest load per layer, with rows not yet carried to
    the next layer. The two thresholds are scalars read first, so each
    layer is then one aggregate with no join."""
    t = TableFolder(spark, tables_dir)
    raw, silver, gold = t.read("invoice_raw"), t.read("invoice_silver"), t.read("vehicle_gold")
    silver_latest = silver.agg(F.max("dt_carga")).first()[0]
    gold_latest_silver = gold.agg(F.max("dt_carga_silver")).first()[0]
    load = F.col("dt_carga")
    raw_pending = load.isNotNull() if silver_latest is None \
        else load > timestamp_ntz(silver_latest)
    silver_pending = F.lit(False) if gold_latest_silver is None \
        else F.coalesce(load > timestamp_ntz(gold_latest_silver), F.lit(False))
    raw_row = raw.agg(F.count("*").alias("rows"), F.max("dt_carga").alias("latest_load"),
                      F.count_if(raw_pending).alias("pending_rows"))
    silver_row = silver.agg(F.count("*").alias("rows"), F.max("dt_carga").alias("latest_load"),
                            F.count_if(silver_pending).alias("pending_rows"))
    gold_row = gold.agg(F.count("*").alias("rows"), F.max("dt_carga_gold").alias("latest_load"),
                        F.lit(None).cast("long").alias("pending_rows"))
    return (raw_row.select(F.lit("raw").alias("layer"), "*")
            .unionByName(silver_row.select(F.lit("silver").alias("layer"), "*"))
            .unionByName(gold_row.select(F.lit("gold").alias("layer"), "*")))


def gold_lineage_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gold row traced through silver to its raw row and runs."""
    t = TableFolder(spark, tables_dir)
    silver = t.read("invoice_silver").select(F.col("id").alias("_sid"), F.col("id_bronze").alias("bronze_id"),
                                             F.col("id_execucao").alias("silver_run_id"))
    raw = (t.read("invoice_raw").groupBy(F.col("id").alias("_rid"))
           .agg(F.max("source_file").alias("_raw_source_file")))
    gold = t.read("vehicle_gold")
    return (gold.join(silver, gold.id_silver == F.col("_sid"), "left")
            .join(raw, F.col("bronze_id") == F.col("_rid"), "left")
            .select(F.col("id").alias("gold_id"), F.col("id_silver").alias("silver_id"), "bronze_id",
                    "silver_run_id", F.col("id_execucao").alias("gold_run_id"),
                    F.col("_raw_source_file").alias("source_file"),
                    F.col("_sid").isNotNull().alias("silver_found"),
                    F.col("_rid").isNotNull().alias("bronze_found")))


def lineage_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and gold rows whose recorded parent row or run is missing."""
    t = TableFolder(spark, tables_dir)
    raw_ids = t.read("invoice_raw").select(F.col("id").alias("_p")).distinct()
    silver_ids = t.read("invoice_silver").select(F.col("id").alias("_p"))
    run_ids = t.read("run_log").select(F.col("id_execution").alias("_p")).distinct()
    silver, gold = t.read("invoice_silver"), t.read("vehicle_gold")

    def broken(rows: DataFrame, layer: str, link: str, ref: str, parents: DataFrame) -> DataFrame:
        return (rows.join(parents, rows[ref] == parents["_p"], "left_anti")
                .select(F.lit(layer).alias("layer"), "id", F.lit(link).alias("link"),
                        F.col(ref).alias("missing_id")))

    return (broken(silver, "silver", "bronze", "id_bronze", raw_ids)
            .unionByName(broken(silver, "silver", "run", "id_execucao", run_ids))
            .unionByName(broken(gold, "gold", "silver", "id_silver", silver_ids))
            .unionByName(broken(gold, "gold", "run", "id_execucao", run_ids)))


def gold_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would make a gold load or enrichment fail as a whole: text wider
    than declared, missing required values, and vehicles with several rows,
    in gold as an unchecked load and enrichment would leave it."""
    t = TableFolder(spark, tables_dir)
    context = RunContext()
    merged = written(merge_gold(keyed_vehicles(t.read("invoice_silver")), t.read("vehicle_gold")), "gold-merge")
    start = int(merged.agg(F.max("t.id")).first()[0] or 0)
    new_ids = assign_ids(merged.where("_in_source AND NOT _in_target").select("chassis_key"), ["chassis_key"],
                         start, "_new_id")
    loaded = gold_rows(merged, new_ids, 0, context.run_user, context.clock())
    gold = written(enriched_gold(loaded, lookups_from(t)), "gold-checked")
    broken = contract_violations(gold, "id", schemas.GOLD_WIDTHS, schemas.GOLD_NOT_NULL).withColumnRenamed("access_key", "id")
    shared = gold.groupBy(chassis_key().alias("_k")).agg(F.count("*").alias("n")).where("n > 1 AND _k IS NOT NULL")
    repeated = gold.select("id", chassis_key().alias("_k")).join(shared, "_k", "left_semi").select(
        "id", F.lit("chassis_serial_number").alias("column_name"), F.lit("unique").alias("rule"),
        F.lit(None).cast("int").alias("length"))
    return broken.unionAll(repeated)
