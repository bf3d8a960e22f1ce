"""Column specs that turn extract rows into silver rows and silver rows
into gold rows. Each is one ``select`` built from the declared columns.

The expressions are written as Spark SQL text, one string per column,
so a 50-column projection costs one call into the JVM per column rather
than one per nested function; the semantics are those of the column
functions in ``vinlake.functions``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake import schemas


def _q(c: str) -> str:
    return f"`{c}`"


def sql_trim(c: str) -> str:
    return f"trim({_q(c)})"


def sql_blank_to_null(c: str) -> str:
    return f"nullif(trim({_q(c)}), '')"


def sql_normalize_code(c: str) -> str:
    return f"nullif(replace(trim({_q(c)}), '.', ''), '')"


def sql_parse_year(c: str) -> str:
    t = f"trim({_q(c)})"
    return f"CASE WHEN {t} RLIKE '^[0-9]{{4}}\\\\z' THEN CAST({t} AS SMALLINT) END"


def sql_four_digit_year(c: str) -> str:
    return f"CASE WHEN CAST({_q(c)} AS STRING) RLIKE '^[0-9]{{4}}\\\\z' THEN CAST({_q(c)} AS SMALLINT) END"


def _business_sql(name: str, source: str, year_rule) -> str:
    if name in schemas.REQUIRED_TEXT:
        return sql_trim(source)
    if name in schemas.YEAR_COLUMNS:
        return year_rule(source)
    if name == "ncm":
        return sql_normalize_code(source)
    if name in schemas.COPIED_COLUMNS:
        return _q(source)
    return sql_blank_to_null(source)


def standardized_business_columns(year_rule=sql_parse_year,
                                  item_category_source: str = schemas.RAW_ITEM_CATEGORY,
                                  names: Sequence[str] | None = None) -> list[Column]:
    """Cleaned expressions of the business columns (``names``, by default
    all 47), in table order and cast to their declared types."""
    out = []
    for name, dtype, _ in schemas.BUSINESS_COLUMNS:
        if names is not None and name not in names:
            continue
        source = item_category_source if name == "item_category" else name
        expr = _business_sql(name, source, year_rule)
        out.append(F.expr(f"CAST({expr} AS {dtype.simpleString()}) AS {_q(name)}"))
    return out


def standardize_raw(raw: DataFrame, keep: tuple[str, ...] = (),
                    business: Sequence[str] | None = None) -> DataFrame:
    """Clean raw extract rows into silver's business layout: required codes
    trimmed, other text trimmed with blanks NULL, ``ncm`` without dots,
    four-digit years as integers, typed values copied, and the extract's
    ``item_categoy`` renamed. ``id_bronze`` keeps the raw id; ``keep``
    names extra columns passed through unchanged, ``business`` the business
    columns wanted."""
    return raw.select(
        F.col("id").alias("id_bronze"),
        *standardized_business_columns(names=business),
        F.col("dt_carga"),
        F.expr(f"{sql_blank_to_null('source_file')} AS source_file"),
        *keep,
    )


def project_gold(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows in gold's business layout. The cleaning is applied once
    more, and years survive only when their text has four digits."""
    return silver.select(
        F.col("id").alias("id_silver"),
        *standardized_business_columns(sql_four_digit_year, "item_category"),
        F.col("dt_carga").alias("dt_carga_silver"),
        F.expr(f"{sql_blank_to_null('source_file')} AS source_file"),
        *keep,
    )
