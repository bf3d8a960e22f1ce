"""Dimension lookups of gold enrichment.

Every lookup is first reduced to one row per comparison key (the greatest
cleaned value tuple, NULLs lowest, among rows passing its filter), so a
gold row can match at most once and a join never multiplies rows. The
four steps read only the input gold row, never each other's output, so
they run as one pass of four joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake.functions import blank_to_null, changed, chassis_origin, compare_key, is_blank, pad_code

OPENED_STORE = "OPENED STORE"
PLACEHOLDER = "-"


@dataclass(frozen=True)
class LookupStep:
    """How one enrichment step reads gold and which columns it sets."""

    name: str
    gold_key: str
    targets: tuple[str, ...]
    skip_placeholder: bool


DEALER = LookupStep("dealer", "ship_to_party_code", ("store_name_crm", "dealer_group"), False)
PAYMENT = LookupStep("payment", "payment_condition", ("payment_condition_description_dim",), True)
PLANT = LookupStep("plant", "plant_code", ("plant_description",), True)
DIVISION = LookupStep("division", "division", ("division_description",), False)
STEPS = (DEALER, PAYMENT, PLANT, DIVISION)

# Counter name of each step in the enrichment summary, in summary order.
STEP_COUNTERS = {
    "dealer": "dealer_updated_rows",
    "payment": "payment_updated_rows",
    "plant": "plant_updated_rows",
    "origin": "origem_chassi_updated_rows",
    "division": "division_updated_rows",
}


def _not_placeholder(c: Column) -> Column:
    return ~is_blank(c) & (F.coalesce(F.trim(c), F.lit("")) != PLACEHOLDER)


def lookup_candidates(dealers: DataFrame, payments: DataFrame, plants: DataFrame,
                      order_types: DataFrame) -> DataFrame:
    """All lookup rows that pass their step's filter, in one layout:
    ``lookup``, ``lookup_key`` (upper-cased comparison key), ``value_1``,
    ``value_2``. Repeated rows stay."""
    dealer = dealers.where(F.upper(F.col("status_store")) == OPENED_STORE).select(
        F.lit(DEALER.name).alias("lookup"),
        F.upper(pad_code("sap_code", 10)).alias("lookup_key"),
        blank_to_null("store_name_crm").alias("value_1"),
        blank_to_null("dealer_group").alias("value_2"),
    ).where(F.col("lookup_key").isNotNull())

    def coded(df: DataFrame, step: LookupStep, key: str, value: str, skip_dash: bool) -> DataFrame:
        keep = _not_placeholder(F.col(key)) & _not_placeholder(F.col(value)) if skip_dash \
            else ~is_blank(key) & ~is_blank(value)
        return df.where(keep).select(
            F.lit(step.name).alias("lookup"),
            compare_key(key).alias("lookup_key"),
            F.trim(F.col(value)).alias("value_1"),
            F.lit(None).cast("string").alias("value_2"),
        )

    payment = coded(payments, PAYMENT, "cond_pgto_sap", "payment_term_description_bp", True)
    plant = coded(plants, PLANT, "plant_code", "plant_description", True)
    division = coded(order_types, DIVISION, "sales_order_type", "sales_order_type_description", False)
    return dealer.unionByName(payment).unionByName(plant).unionByName(division)


def resolve_lookups(dealers: DataFrame, payments: DataFrame, plants: DataFrame,
                    order_types: DataFrame) -> DataFrame:
    """One usable row per (lookup, lookup_key): the greatest
    (value_1, value_2) with NULLs lowest."""
    best = F.max(F.struct("value_1", "value_2")).alias("_best")
    return (lookup_candidates(dealers, payments, plants, order_types)
            .groupBy("lookup", "lookup_key").agg(best)
            .select("lookup", "lookup_key", "_best.value_1", "_best.value_2"))


def gold_match_key(step: LookupStep) -> Column:
    """The comparison key a gold row offers to ``step``, or NULL when the
    row cannot match (blank, and for payment and plant also '-')."""
    key = F.col(step.gold_key)
    usable = _not_placeholder(key) if step.skip_placeholder else ~is_blank(key)
    return F.when(usable, compare_key(key))


def apply_lookups(gold: DataFrame, resolved: DataFrame, steps: Sequence[LookupStep] = STEPS) -> DataFrame:
    """Join each gold row to its resolved lookup rows for ``steps``.

    Adds, per step, ``<step>_matched`` and the looked-up values as
    ``<step>_<target>``; gold's own columns are untouched. Each step is
    a left join with one row per key, which Spark broadcasts while it is
    small, so gold is not shuffled.
    """
    sides = [resolved.where(F.col("lookup") == step.name).select(
        F.col("lookup_key").alias(f"_{step.name}_key"),
        F.lit(True).alias(f"{step.name}_matched"),
        *[F.col(v).alias(f"{step.name}_{t}") for t, v in zip(step.targets, ("value_1", "value_2"))],
    ) for step in steps]
    out = gold
    for step, side in zip(steps, sides):
        out = out.join(side, gold_match_key(step) == F.col(f"_{step.name}_key"), "left") \
            .drop(f"_{step.name}_key")
        out = out.withColumn(f"{step.name}_matched", F.coalesce(F.col(f"{step.name}_matched"), F.lit(False)))
    return out


def enriched_value(step: LookupStep, target: str) -> Column:
    """New value of ``target``: the lookup value (NULLs included) on a
    match, the stored value otherwise."""
    return F.when(F.col(f"{step.name}_matched"), F.col(f"{step.name}_{target}")).otherwise(F.col(target))


def step_changed(step: LookupStep) -> Column:
    """True when the step changes any of its columns, null-safely."""
    out = F.lit(False)
    for target in step.targets:
        out = out | changed(target, enriched_value(step, target))
    return out


def origin_changed() -> Column:
    return changed("origem_chassi", chassis_origin("chassis_serial_number"))


def enrich_columns(gold_columns: list[str]) -> list[Column]:
    """The enriched gold row in ``gold_columns`` order: each step's targets
    take their new values and origem_chassi is recomputed."""
    replaced = {t: enriched_value(s, t) for s in STEPS for t in s.targets}
    replaced["origem_chassi"] = chassis_origin("chassis_serial_number")
    return [replaced[c].alias(c) if c in replaced else F.col(c) for c in gold_columns]
