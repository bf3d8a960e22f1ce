"""Read-only views of gold enrichment: resolved lookups, their duplicate
keys, each step's effect per gold row, unmatched dealer codes, coverage
and price percentiles.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.functions import blank_to_null, chassis_origin, changed
from vinlake.operators.enrich import (
    DEALER, DIVISION, PAYMENT, PLANT, STEPS, LookupStep, apply_lookups, enriched_value,
    lookup_candidates, step_changed,
)
from vinlake.operators.schema import add_missing_columns
from vinlake.plans.enrichment import enriched_gold, lookups_from
from vinlake.sources.folder import TableFolder


def resolved_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One usable row per lookup key after each lookup's filter."""
    return lookups_from(TableFolder(spark, tables_dir))


def duplicate_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys with several candidate rows after filtering, where a
    plain join would multiply gold rows."""
    t = TableFolder(spark, tables_dir)
    cands = lookup_candidates(t.read("dealer_stores"), t.read("payment_terms"),
                              t.read("plant_codes"), t.read("order_types"))
    return (cands.groupBy("lookup", "lookup_key")
            .agg(F.count("*").alias("candidate_rows"),
                 F.count_distinct(F.struct("value_1", "value_2")).alias("distinct_values"))
            .where(F.col("candidate_rows") >= 2))


def _applied(spark: SparkSession, tables_dir: str, steps: Sequence[LookupStep] = STEPS) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return apply_lookups(add_missing_columns(t.read("vehicle_gold")), lookups_from(t), steps)


def _step_report(spark: SparkSession, tables_dir: str, step: LookupStep) -> DataFrame:
    applied = _applied(spark, tables_dir, [step])
    return applied.select(
        "id", F.col(f"{step.name}_matched").alias("matched"),
        *[enriched_value(step, t).alias(t) for t in step.targets],
        step_changed(step).alias("changed"))


def dealer_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dealer step per gold row: match, new values, whether they change."""
    return _step_report(spark, tables_dir, DEALER)


def payment_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment-term step per gold row."""
    return _step_report(spark, tables_dir, PAYMENT)


def plant_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant step per gold row."""
    return _step_report(spark, tables_dir, PLANT)


def division_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The division step per gold row (gold's division, looked up in the
    sales-order-type lookup)."""
    return _step_report(spark, tables_dir, DIVISION)


def chassis_origin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported or national per gold vehicle, from the chassis' first
    character, and whether the stored value changes."""
    gold = add_missing_columns(TableFolder(spark, tables_dir).read("vehicle_gold"))
    origin = chassis_origin("chassis_serial_number")
    return gold.select("id", origin.alias("origem_chassi"), changed("origem_chassi", origin).alias("changed"))


def unmatched_dealer_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold ship-to codes that match no opened dealer, flagging codes that
    would match once zero-padded to 10 digits."""
    t = TableFolder(spark, tables_dir)
    keys = lookups_from(t).where(F.col("lookup") == DEALER.name).select(F.col("lookup_key").alias("_key"))
    codes = (t.read("vehicle_gold")
             .select(blank_to_null("ship_to_party_code").alias("ship_to_party_code"))
             .where(F.col("ship_to_party_code").isNotNull())
             .groupBy("ship_to_party_code").agg(F.count("*").alias("gold_rows")))
    unmatched = codes.join(keys, F.upper("ship_to_party_code") == F.col("_key"), "left_anti")
    padded = F.when(F.col("ship_to_party_code").rlike("^[0-9]{1,9}\\z"),
                    F.lpad("ship_to_party_code", 10, "0"))
    hit = keys.select(F.col("_key").alias("_padded_key"), F.lit(True).alias("_hit"))
    return (unmatched.join(hit, padded == F.col("_padded_key"), "left")
            .select("ship_to_party_code", "gold_rows",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("unpadded_match")))


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled and empty rows per enrichment column after enrichment."""
    t = TableFolder(spark, tables_dir)
    enriched = enriched_gold(t.read("vehicle_gold"), lookups_from(t))
    cols = ["store_name_crm", "dealer_group", "payment_condition_description_dim",
            "plant_description", "origem_chassi", "division_description"]
    counts = enriched.agg(F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in cols])
    return (counts.unpivot(["_rows"], cols, "column_name", "filled_rows")
            .select("column_name", F.col("filled_rows").cast("long"),
                    (F.col("_rows") - F.col("filled_rows")).cast("long").alias("null_rows")))


# Relative rank accuracy of the percentile sketch; 1 / ACCURACY bounds
# the rank error, far inside the 1% value tolerance for priced vehicles.
PERCENTILE_ACCURACY = 20000


def approx_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the billed amount per product
    description, from a mergeable quantile sketch per group."""
    gold = TableFolder(spark, tables_dir).read("vehicle_gold").where(F.col("total_amount").isNotNull())
    pct = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99],
                              PERCENTILE_ACCURACY)
    return (gold.groupBy(F.trim("description").alias("description"))
            .agg(F.count("*").alias("n"), pct.alias("_p"))
            .select("description", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99")))


#: How much each rule says for a suggestion; a name counts by its similarity.
CODE_STRENGTH, TAX_ID_STRENGTH, NAME_STRENGTH = 0.9, 0.8, 0.7
MIN_NAME_SIMILARITY = 0.7
LEGAL_FORMS = ("LTDA", "SA", "S", "A", "ME", "EPP", "EIRELI")


def _name_words(name: str) -> Column:
    """Distinct words of a name without case, accents and legal forms."""
    plain = F.translate(F.upper(name), "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ", "AAAAAEEEEIIIIOOOOOUUUUCN")
    words = F.split(F.trim(F.regexp_replace(plain, "[^A-Z0-9]+", " ")), " ")
    return F.array_distinct(F.filter(words, lambda w: ~w.isin("", *LEGAL_FORMS)))


def _same_name(codes: DataFrame, dealers: DataFrame) -> DataFrame:
    """Codes and dealers with similar names.

    Names of ``n`` words that are similar enough share at least
    ``MIN_NAME_SIMILARITY * n`` of them, so they also share one of the rarest
    words that are left when one less than that is set aside.
    """
    theirs = dealers.select("dealer_key", _name_words("store_name_crm").alias("_theirs"))
    uses = theirs.select(F.explode("_theirs").alias("_word")).groupBy("_word").agg(F.count("*").alias("_uses"))

    def by_word(df: DataFrame, words: str) -> DataFrame:
        # The small amount keeps products such as 0.7 * 10 from rounding up.
        rarest = F.size(words) - F.ceil(F.size(words) * MIN_NAME_SIMILARITY - 1e-9).cast("int") + 1
        ranked = (df.withColumn("_word", F.explode(words)).join(uses, "_word", "left").groupBy(df.columns)
                  .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("_uses", F.lit(0)).alias("uses"), F.col("_word").alias("word")))).alias("_ranked")))
        return ranked.select(*df.columns, F.explode(F.slice("_ranked", F.lit(1), rarest)["word"]).alias("_word"))

    ours = codes.select("ship_to_party_code", _name_words("ship_to_party_name").alias("_ours")).distinct()
    similarity = F.size(F.array_intersect("_ours", "_theirs")) / F.size(F.array_union("_ours", "_theirs"))
    return (by_word(ours, "_ours").join(by_word(theirs, "_theirs"), "_word")
            .withColumn("_similarity", similarity).where(F.col("_similarity") >= MIN_NAME_SIMILARITY)
            .groupBy("ship_to_party_code", "dealer_key").agg((F.max("_similarity") * NAME_STRENGTH).alias("strength")))


def dealer_match_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For gold ship-to codes that match no opened dealer, suggest opened
    dealers that look like the intended one: one row per code and dealer.

    ``rules`` names what agrees: ``code`` (equal but for leading zeros),
    ``tax_id`` (gold bills the same tax id under the dealer's code) and
    ``name`` (most words are shared). ``score``, from 0 to 1, rises with
    each. All rules are equi-joins, so codes and dealers are never compared
    pair by pair. ``gold_rows`` counts the gold rows with the code.
    """
    t = TableFolder(spark, tables_dir)
    dealers = lookups_from(t).where(F.col("lookup") == DEALER.name).select(
        F.col("lookup_key").alias("dealer_key"), F.col("value_1").alias("store_name_crm"), F.col("value_2").alias("dealer_group"))
    unmatched = unmatched_dealer_codes(spark, tables_dir).select("ship_to_party_code", "gold_rows")
    parties = t.read("vehicle_gold").select(*[blank_to_null(c).alias(c) for c in (
        "ship_to_party_code", "ship_to_party_name", "ship_to_party_cnpj")]).distinct()
    open_parties = parties.join(unmatched, "ship_to_party_code", "left_semi")

    code = F.col("ship_to_party_code")
    plain = F.when(code.rlike("^0*[0-9]{1,10}\\z"), F.lpad(F.regexp_replace(code, "^0+", ""), 10, "0"))
    by_code = unmatched.join(dealers, plain == F.col("dealer_key")).withColumn("strength", F.lit(CODE_STRENGTH))
    owners = (parties.join(dealers, F.upper(code) == F.col("dealer_key"))
              .select("ship_to_party_cnpj", "dealer_key").distinct())
    by_tax_id = (open_parties.select("ship_to_party_code", "ship_to_party_cnpj").distinct().join(owners, "ship_to_party_cnpj")
                 .withColumn("strength", F.lit(TAX_ID_STRENGTH)))
    found = None
    for rule, pairs in (("code", by_code), ("tax_id", by_tax_id), ("name", _same_name(open_parties, dealers))):
        pairs = pairs.select("ship_to_party_code", "dealer_key", F.lit(rule).alias("rule"), "strength").distinct()
        found = pairs if found is None else found.unionByName(pairs)
    scored = found.groupBy("ship_to_party_code", "dealer_key").agg(
        F.array_sort(F.collect_set("rule")).alias("rules"),
        F.round(1 - F.exp(F.sum(F.log(1 - F.col("strength")))), 4).alias("score"))
    return (scored.join(unmatched, "ship_to_party_code").join(dealers, "dealer_key")
            .select("ship_to_party_code", "gold_rows", "dealer_key", "store_name_crm", "dealer_group", "rules", "score"))
