"""What the 44 digits of an invoice's access key say, and which invoices are
missing between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinlake.functions import digits_exactly
from vinlake.sources.folder import TableFolder
from vinlake.sources.scratch import written

#: Numbers of a series that are compared in one step.
BLOCK = 4096
#: Digits of an access key before its check digit.
_BODY = 43


def check_digit_ok(key: Column) -> Column:
    """Whether the last of 44 digits is the check digit of the others: they
    are weighted by 2 to 9 from the right, over and over, and summed modulo 11."""
    total = reduce(Column.__add__, [
        (F.ascii(F.substring(key, place, 1)) - 48) * (2 + (_BODY - place) % 8) for place in range(1, _BODY + 1)])
    rest = total % 11
    return F.ascii(F.substring(key, _BODY + 1, 1)) - 48 == F.when(rest < 2, 0).otherwise(11 - rest)


def key_parts(key: Column) -> dict[str, Column]:
    """Month, issuer, document model, series and number of an access key."""
    return {
        "key_month": F.concat(F.lit("20"), F.substring(key, 3, 2), F.lit("-"), F.substring(key, 5, 2)),
        "key_issuer": F.substring(key, 7, 14),
        "key_model": F.substring(key, 21, 2),
        "key_series": F.substring(key, 23, 3).cast("int"),
        "key_number": F.substring(key, 26, 9).cast("long"),
    }


def access_key_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parts of every well-formed access key, one row per raw id.

    ``contradicts`` names the columns of the row that say otherwise, and
    ``supplies`` those that are empty and could be filled from the key.
    """
    raw = TableFolder(spark, tables_dir).read("invoice_raw")
    key = F.trim("chave_de_acesso")
    rows = (raw.where(digits_exactly(key, 44))
            .select("id", key.alias("key"), F.trim("byd_cnpj_number").alias("issuer"),
                    F.trim("invoice_number").alias("number"), F.date_format("issuance_date", "yyyy-MM").alias("month"))
            .dropDuplicates(["id"]))
    parts = rows.withColumns({**key_parts(F.col("key")), "check_ok": check_digit_ok(F.col("key"))})
    zeros = r"^0+(?=.)"
    pairs = [("byd_cnpj_number", F.col("issuer"), F.col("key_issuer")),
             ("invoice_number", F.regexp_replace("number", zeros, ""), F.col("key_number").cast("string")),
             ("issuance_date", F.col("month"), F.col("key_month"))]

    def names(test) -> Column:
        return F.array_compact(F.array(*[F.when(test(own, said), F.lit(column)) for column, own, said in pairs]))

    def empty(own: Column) -> Column:
        return own.isNull() | (own == "")

    return parts.select(
        "id", "key_month", "key_issuer", "key_model", "key_series", "key_number", "check_ok",
        names(lambda own, said: ~empty(own) & (own != said)).alias("contradicts"),
        names(lambda own, said: empty(own)).alias("supplies"))


def invoice_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of invoice numbers that no raw row holds, per issuer, document
    model and series, between numbers that some row holds.

    Numbers are compared with the next one within blocks, and the ends of the
    blocks with each other, so a series of any size is spread over many tasks.
    Keys with a wrong check digit are left out.
    """
    series = ["key_issuer", "key_model", "key_series"]
    key = F.trim("chave_de_acesso")
    keys = (TableFolder(spark, tables_dir).read("invoice_raw").where(digits_exactly(key, 44))
            .select(key.alias("key")).where(check_digit_ok(F.col("key"))))
    numbers = (keys.select("key", *[c.alias(n) for n, c in key_parts(F.col("key")).items() if n != "key_month"])
               .groupBy(*series, "key_number").agg(F.min("key").alias("low"), F.max("key").alias("high"))
               .withColumn("block", F.expr(f"key_number DIV {BLOCK}")))
    numbers = written(numbers, "invoice-numbers")
    after = F.lead(F.struct("key_number", "low"))
    inner = numbers.select(*series, "key_number", "high", after.over(
        Window.partitionBy(*series, "block").orderBy("key_number")).alias("next"))
    blocks = numbers.groupBy(*series, "block").agg(
        F.min(F.struct("key_number", "low")).alias("first"), F.max(F.struct("key_number", "high")).alias("last"))
    between = blocks.select(*series, "last.key_number", "last.high", F.lead("first").over(
        Window.partitionBy(*series).orderBy("block")).alias("next"))
    return (inner.unionAll(between).where("next.key_number > key_number + 1").select(
        *series, (F.col("key_number") + 1).alias("first_missing"), (F.col("next.key_number") - 1).alias("last_missing"),
        (F.col("next.key_number") - F.col("key_number") - 1).alias("missing"),
        F.col("high").alias("key_before"), F.col("next.low").alias("key_after")))


KEY_PARTS_SQL = """
WITH keys AS (
  SELECT DISTINCT id, trim(chave_de_acesso, ' ') AS k, trim(byd_cnpj_number, ' ') AS issuer,
    trim(invoice_number, ' ') AS number, strftime(issuance_date, '%Y-%m') AS month
  FROM invoice_raw WHERE regexp_full_match(trim(chave_de_acesso, ' '), '[0-9]{44}')),
parts AS (
  SELECT *, '20' || k[3:4] || '-' || k[5:6] AS key_month, k[7:20] AS key_issuer, k[21:22] AS key_model,
    CAST(k[23:25] AS INT) AS key_series, CAST(k[26:34] AS BIGINT) AS key_number,
    list_sum([CAST(k[p:p] AS INT) * (2 + (43 - p) % 8) for p in range(1, 44)]) % 11 AS r
  FROM keys)
SELECT id, key_month, key_issuer, key_model, key_series, key_number,
  CAST(k[44:44] AS INT) = CASE WHEN r < 2 THEN 0 ELSE 11 - r END AS check_ok,
  list_filter([CASE WHEN issuer <> '' AND issuer <> key_issuer THEN 'byd_cnpj_number' END,
               CASE WHEN number <> '' AND ltrim(number, '0') <> ltrim(k[26:34], '0') THEN 'invoice_number' END,
               CASE WHEN month <> key_month THEN 'issuance_date' END], lambda x: x IS NOT NULL) AS contradicts,
  list_filter([CASE WHEN coalesce(issuer, '') = '' THEN 'byd_cnpj_number' END,
               CASE WHEN coalesce(number, '') = '' THEN 'invoice_number' END,
               CASE WHEN month IS NULL THEN 'issuance_date' END], lambda x: x IS NOT NULL) AS supplies
FROM parts"""

NUMBER_GAPS_SQL = """
WITH keys AS (
  SELECT DISTINCT trim(chave_de_acesso, ' ') AS k FROM invoice_raw
  WHERE regexp_full_match(trim(chave_de_acesso, ' '), '[0-9]{44}')),
sums AS (
  SELECT k, list_sum([CAST(k[p:p] AS INT) * (2 + (43 - p) % 8) for p in range(1, 44)]) % 11 AS r FROM keys),
numbers AS (
  SELECT k[7:20] AS key_issuer, k[21:22] AS key_model, CAST(k[23:25] AS INT) AS key_series,
    CAST(k[26:34] AS BIGINT) AS n, min(k) AS low, max(k) AS high
  FROM sums WHERE CAST(k[44:44] AS INT) = CASE WHEN r < 2 THEN 0 ELSE 11 - r END GROUP BY ALL),
following AS (
  SELECT *, lead(n) OVER w AS next_n, lead(low) OVER w AS next_low FROM numbers
  WINDOW w AS (PARTITION BY key_issuer, key_model, key_series ORDER BY n))
SELECT key_issuer, key_model, key_series, n + 1 AS first_missing, next_n - 1 AS last_missing,
  next_n - n - 1 AS missing, high AS key_before, next_low AS key_after
FROM following WHERE next_n > n + 1"""
