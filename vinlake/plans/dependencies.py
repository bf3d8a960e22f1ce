"""Which product columns determine others, to build and police a product master."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.functions import blank_to_null
from vinlake.sources.folder import TableFolder
from vinlake.sources.scratch import scratch_folder, written

PRODUCT_COLUMNS = (
    "material", "description", "descricao_do_produto", "ncm", "code_brand_mode", "codigo_da_cor", "descricao_da_cor",
    "tipo_de_pintura", "potencia_motor", "cap_trac_max", "cilindradas_cc", "distancia_entre_eixo", "peso_liquido_ton",
    "peso_bruto_ton", "tipo_de_veiculo", "especie_do_veiculo", "tipo_do_combustivel", "cap_ocup_max")
#: A rule holds if at most this share of its rows breaks it.
TOLERANCE = 0.01

Rule = tuple[int, int, int]  # places of two determinants (equal for one) and of the dependent


def _values(silver: DataFrame, columns: Sequence[str]):
    types = dict(silver.dtypes)
    return F.array(*[blank_to_null(c) if types[c] == "string" else F.col(c).cast("string") for c in columns])


def _applied(products: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every rule on every product that has all its columns."""
    listed = ", ".join(f"struct({i} AS rule, {a} AS a, {b} AS b, {c} AS c)" for i, (a, b, c) in enumerate(rules))
    return (products.select("*", F.explode(F.expr(f"array({listed})")).alias("r"))
            .select("product", "n", "r.rule", *[F.col("values")[F.col(f"r.{x}")].alias(x) for x in "abc"])
            .where("a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL"))


def _usual(applied: DataFrame) -> DataFrame:
    """Per rule and determinants, how many rows there are and which value most of them have."""
    return (applied.groupBy("rule", "a", "b", "c").agg(F.sum("n").alias("n"))
            .groupBy("rule", "a", "b").agg(F.sum("n").alias("used"), F.max(F.struct("n", "c")).alias("usual")))


def _holding(products: DataFrame, rules: Sequence[Rule]) -> dict[Rule, tuple[int, int]]:
    """Used and breaking rows of the rules that hold: at most one entry per rule."""
    if not rules:
        return {}
    sums = _usual(_applied(products, rules)).groupBy("rule").agg(
        F.sum("used").alias("used"), (F.sum("used") - F.sum("usual.n")).alias("breaking"))
    return {rules[r.rule]: (r.used, r.breaking) for r in sums.where(F.col("breaking") <= F.col("used") * TOLERANCE).collect()}


def _breaking(products: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The products that break a rule: ``values``, ``rule``, their ``value`` and the ``usual`` one.

    A product has a row per rule here, which Spark's estimate leaves out, so
    the joins are told to shuffle instead of sending all of that to every task.
    """
    applied = _applied(products, rules)
    mixed = _usual(applied).where("used > usual.n").drop("used")
    return (applied.join(mixed.hint("merge"), ["rule", "a", "b"]).where("c != usual.c")
            .select("product", "rule", F.col("c").alias("value"), F.col("usual.c").alias("usual"))
            .join(products.select("product", "values").hint("merge"), "product").drop("product"))


def find_dependencies(silver: DataFrame, breaking_path: str, columns: Sequence[str] = PRODUCT_COLUMNS) -> DataFrame:
    """The rules that hold among ``columns`` of silver: one or two
    ``determinants`` (ascending) and a ``dependent``, with the rows that have
    all of them and the fewest that would have to go for the rule to be exact.

    Text is trimmed, and blanks count as missing. A pair of determinants is
    listed only if neither of them holds alone. Rows that break a listed rule
    are written to ``breaking_path``: the rule, the silver ``id``, its
    ``value`` and the ``usual`` one.

    Rows are first reduced to distinct products with their counts, and pairs
    are tried only where one column does not suffice.
    """
    columns = sorted(columns)
    values = _values(silver, columns)
    products = written(silver.groupBy(values.alias("values")).agg(F.count("*").alias("n"))
                       .withColumn("product", F.monotonically_increasing_id()), "products")
    places = range(len(columns))
    alone = _holding(products, [(a, a, c) for a in places for c in places if a != c])
    pairs = _holding(products, [(a, b, c) for a, b in combinations(places, 2) for c in places
                                if c not in (a, b) and (a, a, c) not in alone and (b, b, c) not in alone])
    rules = {**alone, **pairs}
    spark = silver.sparkSession
    named = [(i, [columns[p] for p in dict.fromkeys(rule[:2])], columns[rule[2]], *counts)
             for i, (rule, counts) in enumerate(rules.items())]
    found = spark.createDataFrame(named, "rule int, determinants array<string>, dependent string, used_rows long, breaking_rows long")
    broken = (_breaking(products, list(rules)) if rules else
              spark.createDataFrame([], "values array<string>, rule int, value string, usual string"))
    (silver.select("id", values.alias("values")).join(broken.hint("merge"), "values").join(F.broadcast(found), "rule")
     .select("determinants", "dependent", "id", "value", "usual").write.parquet(breaking_path))
    return found.drop("rule")


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product columns of silver determine others."""
    return find_dependencies(TableFolder(spark, tables_dir).read("invoice_silver"), scratch_folder(spark, "rule-breaking-rows"))
