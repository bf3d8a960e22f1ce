"""Quality gates of the silver and gold loads.

Each gate adds one boolean per rule, coalesced to false/true so a NULL
in a tested column can never drop a row from both sides of a split.
The lookups are reduced to distinct comparison keys before joining, so a
left join against them adds a flag without multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.functions import compare_key, is_access_key, is_blank, normalize_code

SILVER_FLAGS = (
    "bad_cfop", "bad_ncm", "blank_chassis", "blank_invoice_number",
    "null_issuance_date", "bad_access_key",
)
GOLD_FLAGS = ("bad_chassis", "null_issuance_date", "bad_access_key")


def active_cfop_keys(cfop_codes: DataFrame) -> DataFrame:
    """Distinct comparison keys of active vehicle CFOPs. The stored code is
    compared untrimmed; only its case is ignored."""
    return (cfop_codes
            .where((F.col("ativo") == 1) & (F.upper(F.col("cfop_car")) == "YES"))
            .select(F.upper(F.col("cfop")).alias("_cfop_key"))
            .where(F.col("_cfop_key").isNotNull())
            .distinct())


def active_ncm_keys(ncm_codes: DataFrame) -> DataFrame:
    """Distinct comparison keys of active NCMs: trimmed, dot-free, upper."""
    return (ncm_codes
            .where(F.col("ativo") == 1)
            .select(F.upper(normalize_code("ncm")).alias("_ncm_key"))
            .where(F.col("_ncm_key").isNotNull())
            .distinct())


def silver_rule_flags(raw: DataFrame, cfop_codes: DataFrame, ncm_codes: DataFrame) -> DataFrame:
    """Add the six silver rule flags and ``is_valid`` to every raw row.

    One pass over the raw rows: two left joins against distinct
    keys, then plain expressions. Repeated raw rows stay repeated.
    """
    cfop, ncm = active_cfop_keys(cfop_codes), active_ncm_keys(ncm_codes)
    flagged = (raw
               .join(cfop, compare_key("cfop") == F.col("_cfop_key"), "left")
               .join(ncm, F.upper(normalize_code("ncm")) == F.col("_ncm_key"), "left")
               .withColumns({
                   "bad_cfop": F.col("_cfop_key").isNull(),
                   "bad_ncm": F.col("_ncm_key").isNull(),
                   "blank_chassis": is_blank("chassis_serial_number"),
                   "blank_invoice_number": is_blank("invoice_number"),
                   "null_issuance_date": F.col("issuance_date").isNull(),
                   "bad_access_key": ~is_access_key("chave_de_acesso"),
               })
               .drop("_cfop_key", "_ncm_key"))
    any_bad = F.lit(False)
    for flag in SILVER_FLAGS:
        any_bad = any_bad | F.col(flag)
    return flagged.withColumn("is_valid", ~any_bad)


def destination_excluded(c: str = "ship_to_party_code") -> "F.Column":
    """True when the trimmed ship-to is missing or an internal destination
    (case ignored); never NULL."""
    t = compare_key(c)
    return F.coalesce(t.isin(*schemas.INTERNAL_DESTINATIONS), F.lit(True)) | is_blank(c)


def gold_gate_flags(silver: DataFrame) -> DataFrame:
    """Add gold's rejection flags, ``rejected``, ``excluded_destination`` and
    ``eligible``. Rejection ignores the destination, so rows dropped only
    for it are neither rejected nor eligible."""
    chassis = F.trim(F.col("chassis_serial_number"))
    flagged = silver.withColumns({
        "bad_chassis": F.coalesce(F.char_length(chassis) != 17, F.lit(True)) | is_blank(chassis),
        "null_issuance_date": F.col("issuance_date").isNull(),
        "bad_access_key": ~is_access_key("chave_de_acesso"),
        "excluded_destination": destination_excluded(),
    })
    rejected = F.col("bad_chassis") | F.col("null_issuance_date") | F.col("bad_access_key")
    return flagged.withColumns({
        "rejected": rejected,
        "eligible": ~rejected & ~F.col("excluded_destination"),
    })
