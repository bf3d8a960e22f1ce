"""Read-only views of the silver load over a folder of tables: the gate,
its rejects, the winners and what a load would insert or overwrite.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.functions import (
    blank_to_null, compare_key, four_digit_year, normalize_code, parse_year, timestamp_ntz,
)
from vinlake.operators.merge import assign_ids
from vinlake.operators.quality import SILVER_FLAGS, silver_rule_flags
from vinlake.operators.schema import contract_violations
from vinlake.plans.silver import access_key, latest_valid_versions, standardized_winners
from vinlake.sources.folder import TableFolder
from vinlake.sources.scratch import written

RAW_COLUMNS = schemas.RAW_SCHEMA.fieldNames()


def flagged_raw(spark: SparkSession, tables_dir: str, raw: DataFrame | None = None,
                ncm_codes: DataFrame | None = None) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return silver_rule_flags(raw if raw is not None else t.read("invoice_raw"), t.read("cfop_codes"),
                             ncm_codes if ncm_codes is not None else t.read("ncm_codes"))


def silver_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row (repeats kept) with ``is_valid``: true exactly when it
    passes all silver rules. Valid and invalid rows together are the
    raw table."""
    return flagged_raw(spark, tables_dir).select("id", "is_valid")


def silver_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every raw row failing a silver rule, unchanged, with one
    flag per rule."""
    return flagged_raw(spark, tables_dir).where(~F.col("is_valid")).select(*RAW_COLUMNS, *SILVER_FLAGS)


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows failing each rule, and 'any' for rows failing at least one.
    One aggregate, then unpivoted; reasons without failures show 0."""
    flagged = flagged_raw(spark, tables_dir)
    counts = flagged.agg(*[F.count_if(f).alias(f) for f in SILVER_FLAGS],
                         F.count_if(~F.col("is_valid")).alias("any"))
    names = [*SILVER_FLAGS, "any"]
    return counts.unpivot([], names, "reason", "rejected_rows").select(
        "reason", F.col("rejected_rows").cast("long"))


def latest_per_access_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trimmed access key, the winning valid version and the number of
    distinct valid versions."""
    return latest_valid_versions(flagged_raw(spark, tables_dir), ["id", "dt_carga"]).select(
        "access_key", "id", "dt_carga", F.col("valid_versions").cast("long"))


def superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid versions (distinct ids) that lost to a newer version of their
    access key. Copies of a winner are not listed."""
    flagged = flagged_raw(spark, tables_dir)
    # Both are written, so that Spark broadcasts one only if it is really small.
    winners = written(latest_valid_versions(flagged, ["id"]).select("access_key", F.col("id").alias("winner_id")),
                      "version-winners")
    versions = written(flagged.where("is_valid").select("id", access_key().alias("access_key"), "dt_carga")
                       .repartition("id", "access_key", "dt_carga").distinct(), "valid-versions")
    return (versions.join(winners, "access_key")
            .where(F.col("id") != F.col("winner_id"))
            .select("id", "access_key", "dt_carga", "winner_id"))


def standardize_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed silver values of each winning raw version."""
    return standardized_winners(flagged_raw(spark, tables_dir))


def _winner_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_valid_versions(flagged_raw(spark, tables_dir), ["id"]).select(
        "access_key", F.col("id").alias("id_bronze"), F.upper("access_key").alias("_k"))


def _silver_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = TableFolder(spark, tables_dir).read("invoice_silver")
    return silver.select(compare_key("chave_de_acesso").alias("_k"), F.col("id").alias("silver_id"),
                         F.col("id_bronze").alias("prior_id_bronze"))


def new_access_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning keys the current silver does not hold yet (ignoring case)."""
    return (_winner_keys(spark, tables_dir)
            .join(_silver_keys(spark, tables_dir), "_k", "left_anti")
            .select("access_key", "id_bronze"))


def existing_access_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning keys already in silver, which a load overwrites, and whether
    the winner is the version silver already holds."""
    return (_winner_keys(spark, tables_dir)
            .join(_silver_keys(spark, tables_dir), "_k")
            .select("access_key", "silver_id", "id_bronze", "prior_id_bronze",
                    (F.col("id_bronze") == F.col("prior_id_bronze")).alias("same_version")))


def assign_silver_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for keys entering silver: the current maximum id plus the key's
    rank in ascending key order."""
    silver = TableFolder(spark, tables_dir).read("invoice_silver")
    start = int(silver.agg(F.max("id")).first()[0] or 0)
    new = new_access_keys(spark, tables_dir).select("access_key")
    return assign_ids(new, ["access_key"], start, "id").select("access_key", "id")


def silver_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winners whose cleaned values break a declared width or a required
    value; any row here makes a silver load fail as a whole."""
    std = standardized_winners(flagged_raw(spark, tables_dir))
    return contract_violations(std, "chave_de_acesso", schemas.SILVER_WIDTHS, schemas.SILVER_NOT_NULL)


def silver_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows split into rejected, selected and superseded rows, in
    one aggregate: the winners are the distinct trimmed keys of valid rows."""
    flagged = flagged_raw(spark, tables_dir)
    valid = F.col("is_valid")
    counts = flagged.agg(F.count("*").alias("source_rows"),
                         F.count_if(~valid).alias("rejected_rows"),
                         F.count_distinct(F.when(valid, access_key())).alias("selected_rows"))
    return counts.select(
        "source_rows", "rejected_rows", "selected_rows",
        (F.col("source_rows") - F.col("rejected_rows") - F.col("selected_rows")).alias("superseded_rows"))


def active_fiscal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CFOP codes (as stored) and NCM codes (trimmed, dot-free) that admit
    an invoice to silver."""
    t = TableFolder(spark, tables_dir)
    cfop = (t.read("cfop_codes")
            .where((F.col("ativo") == 1) & (F.upper("cfop_car") == "YES") & F.col("cfop").isNotNull())
            .select(F.lit("cfop").alias("code_type"), F.col("cfop").alias("code")))
    ncm = (t.read("ncm_codes").where(F.col("ativo") == 1)
           .select(F.lit("ncm").alias("code_type"), normalize_code("ncm").alias("code"))
           .where(F.col("code").isNotNull()))
    return cfop.unionByName(ncm).distinct()


def load_batch_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: rows, valid and rejected rows, distinct keys and
    the load-time range."""
    flagged = flagged_raw(spark, tables_dir)
    return flagged.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.count_if("is_valid").alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("rejected_rows"),
        F.count_distinct(access_key()).alias("distinct_keys"),
        F.min("dt_carga").alias("first_load"),
        F.max("dt_carga").alias("last_load"),
    )


def invalid_year_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning year texts that silver or gold turn into NULL."""
    winners = latest_valid_versions(flagged_raw(spark, tables_dir), schemas.YEAR_COLUMNS)
    years = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                               parse_year(c).alias("silver_value")) for c in schemas.YEAR_COLUMNS])
    out = (winners.select("access_key", F.explode(years).alias("y")).select("access_key", "y.*")
           .withColumn("gold_value", four_digit_year(F.col("silver_value"))))
    return out.where(F.col("raw_value").isNotNull()
                     & (F.col("silver_value").isNull() | F.col("gold_value").isNull()))


def silver_as_of(spark: SparkSession, tables_dir: str,
                 as_of: datetime = datetime(2024, 10, 1)) -> DataFrame:
    """Silver's cleaned winners as they stood after loading only the raw
    rows loaded up to ``as_of``; the filter reaches the Parquet scan."""
    t = TableFolder(spark, tables_dir)
    raw = t.read("invoice_raw").where(F.col("dt_carga") <= timestamp_ntz(as_of))
    return standardized_winners(flagged_raw(spark, tables_dir, raw=raw))


# Relative standard deviation of the distinct-key sketch per load month,
# well inside the 2% its report promises for months of thousands of keys.
KEYS_PER_MONTH_RSD = 0.005


def approx_vehicles_per_dealer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles per ship-to code over the valid raw history.

    Every code must be within 5% of its exact count, and many codes bill
    only a handful of vehicles, where a single sketch collision already
    breaks 5%. So the count is exact: Spark plans it as a two-level
    aggregate that first deduplicates (code, vehicle) pairs map-side and
    then counts per code, so the shuffle carries distinct pairs, not rows,
    and a code with a large share of the rows is spread over many tasks."""
    valid = flagged_raw(spark, tables_dir).where("is_valid")
    return (valid.groupBy(blank_to_null("ship_to_party_code").alias("ship_to_party_code"))
            .agg(F.count_distinct(compare_key("chassis_serial_number")).cast("double").alias("est_vehicles")))


def approx_top_ship_to(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` ship-to codes with the most raw rows. Per-code counts are
    combined map-side and the top ``k`` are taken per partition before the
    final merge, so the count is exact at the cost of a sketch."""
    raw = TableFolder(spark, tables_dir).read("invoice_raw")
    counts = (raw.select(blank_to_null("ship_to_party_code").alias("ship_to_party_code"))
              .where(F.col("ship_to_party_code").isNotNull())
              .groupBy("ship_to_party_code").agg(F.count("*").cast("double").alias("est_rows")))
    return counts.orderBy(F.col("est_rows").desc(), F.col("ship_to_party_code")).limit(k)


def approx_keys_per_load_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct valid access keys loaded per month."""
    valid = flagged_raw(spark, tables_dir).where(F.col("is_valid") & F.col("dt_carga").isNotNull())
    return (valid.groupBy(F.trunc(F.col("dt_carga").cast("date"), "month").alias("load_month"))
            .agg(F.approx_count_distinct(access_key(), KEYS_PER_MONTH_RSD).cast("double").alias("est_keys")))


def access_key_chassis_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access keys whose valid versions were sent with more than one
    chassis (compared trimmed and case folded): the corrections that leave
    one invoice on two vehicles in gold. Per key: the distinct chassis
    keys (sorted), their count, the distinct versions and the load-time
    range. Sets are combined map-side and hold one entry per distinct
    chassis of the key."""
    valid = flagged_raw(spark, tables_dir).where("is_valid")
    return (valid.groupBy(access_key().alias("access_key"))
            .agg(F.array_sort(F.collect_set(compare_key("chassis_serial_number"))).alias("chassis"),
                 F.count_distinct("id").alias("versions"),
                 F.min("dt_carga").alias("first_load"),
                 F.max("dt_carga").alias("last_load"))
            .where(F.size("chassis") >= 2)
            .select("access_key", F.size("chassis").cast("long").alias("chassis_keys"), "chassis",
                    "versions", "first_load", "last_load"))
