"""Additive schema evolution and the declared-contract check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.functions import width_exceeded


def add_missing_columns(gold: DataFrame) -> DataFrame:
    """Bring gold to the enriched shape: a NULL ``division_description``
    right after ``division`` and the five other enrichment columns at the
    end. Columns already present keep their place and values, so the step
    is idempotent."""
    present = set(gold.columns)
    cols = []
    for c in gold.columns:
        cols.append(F.col(c))
        if c == "division" and "division_description" not in present:
            cols.append(F.lit(None).cast("string").alias("division_description"))
    if "division_description" not in present and "division" not in present:
        cols.append(F.lit(None).cast("string").alias("division_description"))
    for c in schemas.ENRICHMENT_COLUMNS:
        if c != "division_description" and c not in present:
            cols.append(F.lit(None).cast("string").alias(c))
    return gold.select(*cols)


def contract_violations(rows: DataFrame, key: str, widths: dict[str, int],
                        not_null: tuple[str, ...]) -> DataFrame:
    """One row per (key, column, rule) broken: 'width' when text has more
    characters than declared (``length`` is the count), 'not_null' when a
    required value is missing (``length`` NULL)."""
    checks = []
    for c, w in widths.items():
        checks.append(F.when(width_exceeded(c, w), F.struct(
            F.lit(c).alias("column_name"), F.lit("width").alias("rule"),
            F.char_length(c).cast("int").alias("length"))))
    for c in not_null:
        checks.append(F.when(F.col(c).isNull(), F.struct(
            F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"),
            F.lit(None).cast("int").alias("length"))))
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (rows.select(F.col(key).alias("access_key"), F.explode(broken).alias("v"))
            .select("access_key", "v.column_name", "v.rule", "v.length"))


def violation_flag(widths: dict[str, int], not_null: tuple[str, ...], prefix: str = ""):
    """True when a row breaks any declared width or required value; one
    SQL expression over ``prefix``-qualified columns."""
    checks = [f"coalesce(char_length({prefix}`{c}`) > {w}, false)" for c, w in widths.items()]
    checks += [f"{prefix}`{c}` IS NULL" for c in not_null]
    return F.expr(" OR ".join(checks))
