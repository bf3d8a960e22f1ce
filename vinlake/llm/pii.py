"""Personal data in texts, by patterns of form and learned contexts.

Identifiers of a known form (e-mail and IP addresses, payment cards, phone
numbers) are found by pattern. They also serve as seeds: the one to three
words before them are candidate contexts, and contexts and the tokens they
introduce form a graph whose scores are raised in turn. A context is as good
as the tokens it introduces, a token as good as its contexts. A token that got
a high score supports further contexts like a seed, so contexts that never
introduce an identifier of a known form are learned as well. Contexts that end
up with a high score mark further tokens that no pattern of form knows.

Everything runs as DataFrame expressions inside the JVM. Texts are read
once; only spans, candidate tokens and their contexts go further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake.sources.scratch import written

#: Forms of identifiers. Possessive repeats and the look-behinds keep the
#: search linear in the text; they match what the plain patterns match.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
         r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A token with a digit or an at sign: what a learned context may mark.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
KINDS = ("email", "ip", "card", "phone", "learned")


def spans(text: Column, pattern: str, chunk: int = 256) -> Column:
    """All matches of ``pattern``, left to right: where each starts and ends
    in characters, its text, and up to 60 characters before it since the
    last match. Offsets are summed chunk by chunk, so that a text with very
    many matches stays cheap."""
    none = F.array().cast(_SPAN)

    def step(at: Column, part: Column) -> Column:
        start = at["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        found = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                         F.right(part["gap"], F.lit(60)).alias("before"))
        return F.struct(end.alias("at"), F.concat(at["out"], F.array(found)).alias("out"))

    def walk(at: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(at["at"].alias("at"), none.alias("out")), step,
                           lambda r: F.struct(r["at"].alias("at"),
                                              F.concat(at["out"], F.array(r["out"])).alias("out")))

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    matched = F.filter(parts, lambda p: p["value"].isNotNull())
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(matched) - 1) / chunk).cast("int")),
                         lambda i: F.slice(matched, i * chunk + 1, F.lit(chunk)))
    found = F.flatten(F.aggregate(
        chunks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out")), walk,
        lambda r: r["out"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> dict[str, Column]:
    """Identifiers of a known form by kind. Matches that fail their kind's
    check (IP parts to 255, 16 to 19 card digits with a right check digit,
    8 to 15 phone digits) are dropped."""
    none = F.array().cast(_SPAN)
    with_digit = text.rlike("[0-9]")
    return {
        "email": F.when(F.contains(text, F.lit("@")), spans(text, EMAIL)).otherwise(none),
        "ip": F.filter(F.when(with_digit, spans(text, IP)).otherwise(none),
                       lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(F.when(with_digit, spans(text, CARD)).otherwise(none),
                         lambda s: F.length(_digits(s["value"])).between(16, 19) & F.call_function("luhn_check", _digits(s["value"]))),
        "phone": F.filter(F.when(F.contains(text, F.lit("+")), spans(text, PHONE)).otherwise(none),
                          lambda s: F.length(_digits(s["value"])).between(8, 15)),
    }


def learn_contexts(uses: DataFrame, rounds: int = 4, min_support: int = 3, min_score: float = 0.8) -> DataFrame:
    """Contexts that introduce personal data.

    ``uses`` has one row per candidate token and context: ``context`` (words
    before it), ``token`` and ``seed`` (whether it is known personal data).
    Each round a context gets the mean score of its distinct tokens, counting
    one unknown token more. It is trusted if that reaches ``min_score`` and
    ``min_support`` tokens do so too. A token then gets the chance that any of
    its trusted contexts is right; seeds keep the score 1. Returns the
    ``context`` values trusted in the last round.
    """
    edges = written(uses.groupBy("context", "token").agg(F.max("seed").alias("seed")), "pii-edges")
    tokens = edges.groupBy("token").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for turn in range(rounds):
        trusted = written(
            edges.join(written(tokens, "pii-tokens"), "token").groupBy("context")
            .agg((F.sum("score") / (F.count("*") + 1)).alias("context_score"), F.count_if(F.col("score") >= min_score).alias("support"))
            .where((F.col("context_score") >= min_score) & (F.col("support") >= min_support)), "pii-contexts")
        wrong = trusted.select("context", F.log(1 - F.least("context_score", F.lit(0.999))).alias("wrong"))
        tokens = edges.join(wrong, "context", "left").groupBy("token").agg(
            F.when(F.max("seed"), 1.0).otherwise(1 - F.exp(F.coalesce(F.sum("wrong"), F.lit(0.0)))).alias("score"))
    return trusted.select("context")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data in each text.

    Returns one row per input row, repeats included: ``id_col`` and, for
    each of ``KINDS``, an array of spans (``start``, ``end`` in characters,
    end exclusive, and ``value``) in the order of the text. NULL and empty
    texts have none. Learned spans never overlap those of a known form.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    candidates = F.when(text.rlike("[0-9@]"), spans(text, TOKEN)).otherwise(F.array().cast(_SPAN))
    rows = written(docs.select(F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"),
                               *[s.alias(k) for k, s in base_spans(text).items()],
                               candidates.alias("candidates")), "pii-spans")
    known = F.concat(*KINDS[:-1])
    before = F.lower("c.before")
    contexts = F.array_distinct(F.array(*[
        F.regexp_extract(before, rf"((?:\S+\s+){{{n}}}\S+)\s+$", 1) for n in range(3)]))
    uses = written(
        rows.where(F.size("candidates") > 0)
        .select("_row", F.explode("candidates").alias("c"), known.alias("known"))
        .select("_row", F.struct("c.start", "c.end", "c.value").alias("span"), contexts.alias("contexts"),
                F.lower("c.value").alias("token"),
                F.exists("known", lambda k: (k["start"] < F.col("c.end")) & (k["end"] > F.col("c.start"))).alias("seed")),
        "pii-uses").withColumn("context", F.explode("contexts")).where("context <> ''")
    learned = (uses.where(~F.col("seed")).join(learn_contexts(uses), "context", "left_semi")
               .groupBy("_row").agg(F.sort_array(F.collect_set("span")).alias("learned")))
    plain = [F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                               s["value"].alias("value"))).alias(k) for k in KINDS[:-1]]
    return (rows.join(learned, "_row", "left")
            .select(F.col("_id").alias(id_col), *plain,
                    F.coalesce("learned", F.array().cast("array<struct<start:int,end:int,value:string>>")).alias("learned")))


def span_list(kinds: tuple[str, ...]) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, kind by kind."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*[named(kind) for kind in kinds]), ",")
