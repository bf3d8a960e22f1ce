"""Which addresses a crawl should keep, by rules and by a learned model.

Rules name hosts and the start of paths. What no rule covers is judged by
logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake.sources.scratch import written

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Lengths of the n-grams.
GRAMS = (3, 4)


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash,
    with A-Z lower-cased; empty for NULL and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def ruling(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path)
    and ``verdict``; of equally long ones that with the longer host. NULL if
    none fits. Meant for lists of up to some hundred rules."""
    fitting = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True)]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _grams(host: Column, path: Column) -> Column:
    """The n-grams of host and path, each marked with its part and framed by line breaks."""
    return F.concat(*[
        F.transform(F.regexp_extract_all(F.concat(F.lit("\n"), part, F.lit("\n")), F.lit(f"(?s)(?=(.{{{n}}}))"), 1),
                    lambda gram, name=name: F.concat(F.lit(name), gram))
        for name, part in (("h", host), ("p", path)) for n in GRAMS])


def train(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked", max_labelled: int = 20_000,
          buckets: int = 1 << 16) -> PipelineModel | None:
    """Fit the model on addresses labelled true (block) or false (allow).

    At most ``max_labelled`` distinct addresses are used, those with the
    smallest hash; one with both labels counts as blocked. Rows without an
    address or a label are ignored. Without any row there is no model (None).
    """
    url = F.col("url")
    sample = written(
        labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label"))
        .where("url IS NOT NULL AND label IS NOT NULL").groupBy("url").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("url"), "url").limit(max_labelled)
        .select("label", _grams(host_of(url), path_of(url)).alias("grams")), "labelled-urls")
    if not sample.head(1):
        return None
    hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=1e-3, standardization=False).fit(hashing.transform(sample))
    return PipelineModel([hashing, model])


def judge(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel | None, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the ``rule``
    that covers it (NULL if none), the ``verdict`` (allow or block) of the
    rule or else of the model, and the model's ``score`` from 0 to 1, higher
    for addresses likelier to be blocked. Without a model nothing is blocked
    but by rules. Other columns are ignored."""
    parts = pages.select(F.col(id_col).alias("_id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    if model is None:
        scored = parts.withColumn("score", F.lit(0.0))
    else:
        scored = (model.transform(parts.withColumn("grams", _grams(F.col("host"), F.col("path"))))
                  .withColumn("score", vector_to_array("probability")[1]))
    ruled = scored.withColumn("ruling", ruling(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return ruled.select(F.col("_id").alias(id_col), "host", "path", "ruling.rule",
                        F.coalesce("ruling.verdict", learned).alias("verdict"), "score")
