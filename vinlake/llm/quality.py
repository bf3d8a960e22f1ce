"""Text quality by pairwise ranking.

A Bradley-Terry model gives every text a strength such that, of two texts,
the better one is the likelier to be the stronger. It is fitted on
preference pairs, one text labelled good and one labelled bad each, by
logistic loss on the differences of their features. Every labelled text is in
such pairs. The threshold is the quantile of all labelled scores at the share
of bad labels.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake.llm.words import word_lists
from vinlake.operators.merge import global_positions
from vinlake.sources.scratch import written

#: Scores from here on count as good quality.
THRESHOLD = 0.3
_UPPER, _LOWER, _DIGITS = range(65, 91), range(97, 123), range(48, 58)
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]


def features(text: str | None) -> np.ndarray:
    """Shares of letters, digits, white space and each ASCII mark, and how
    long and how repetitive the words are. Language and length weigh little.
    A text of several blocks has the mean of its blocks' word figures."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) / max(1, len(data))
    figures, blocks = np.zeros(3), 0
    for words in word_lists(data):
        n = max(1, len(words))
        figures += [len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n, sum(map(len, words)) / n]
        blocks += 1
    shares = [counts[list(group)].sum() for group in (_UPPER, _LOWER, _DIGITS, range(128, 256))]
    return np.sqrt([*shares, counts[32], counts[10], *counts[_MARKS], *figures / max(1, blocks)])


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``score`` maps a text column to scores."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, increasing with strength, and ``THRESHOLD`` at the cut."""
        odds = THRESHOLD / (1 - THRESHOLD)
        return odds / (odds + np.exp(self.cut - self.strengths(rows)))

    def score(self, text: Column) -> Column:
        """Quality scores of a text column; NULL counts as the empty text."""
        @F.pandas_udf("double")
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(np.array([features(t) for t in texts]).reshape(len(texts), len(self.weights))))

        return run(text)


def _preferences(labelled: DataFrame, good: int, bad: int, comparisons: int) -> DataFrame:
    """Pairs of a good and a bad text: the ``gap`` between their ``_standard``
    features, and whether the first ``won``. Each text of the commoner label
    meets ``comparisons`` of the rarer one, which take turns."""
    placed = (global_positions(labelled, ["_good", F.xxhash64("_id"), "_id"])
              .withColumn("_place", F.col("_position") - 1 - F.when(F.col("_good"), bad).otherwise(0)))
    rarer = F.col("_good") == F.lit(good < bad)
    partners = placed.where(rarer).select(F.col("_place").alias("_partner"), F.col("_standard").alias("_other"))
    side = 1 - F.col("_turn") % 2 * 2  # every other pair is turned round, so that the first wins half of them
    return (placed.where(~rarer).withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(comparisons - 1))))
            .withColumn("_partner", (F.col("_place") * comparisons + F.col("_turn")) % min(good, bad))
            .join(partners, "_partner")
            .select(array_to_vector(F.zip_with("_standard", "_other", lambda a, b: (a - b) * side)).alias("gap"),
                    (F.col("_good") == (side == 1)).cast("double").alias("won")))


def fit(labelled: DataFrame, comparisons: int = 4) -> QualityModel:
    """Fit on all rows of ``labelled``, one per text: ``_id``, ``_good`` and
    ``_features``. Without texts of both labels nothing can be ranked, and
    every text scores ``THRESHOLD``."""
    width = len(features(""))
    good, bad = labelled.agg(F.count_if("_good"), F.count_if(~F.col("_good"))).first()
    if not good or not bad:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    spread = labelled.select(Summarizer.metrics("mean", "std").summary(array_to_vector("_features")).alias("s")).first().s
    mean, scale = spread["mean"].toArray(), spread["std"].toArray() + 1e-3
    means, scales = (F.array(*[F.lit(float(v)) for v in values]) for values in (mean, scale))
    standard = F.transform("_features", lambda x, i: F.greatest(F.lit(-8.0), F.least(
        F.lit(8.0), (x - F.get(means, i)) / F.get(scales, i))))
    pairs = _preferences(labelled.select("_id", "_good", standard.alias("_standard")), good, bad, comparisons)
    ranking = LogisticRegression(featuresCol="gap", labelCol="won", fitIntercept=False, standardization=False, regParam=1e-2)
    model = QualityModel(mean, scale, ranking.fit(pairs).coefficients.toArray(), 0.0)

    @F.pandas_udf("double")
    def strength(rows: pd.Series) -> pd.Series:
        return pd.Series(model.strengths(np.array(rows.tolist()).reshape(len(rows), width)))

    ranked = global_positions(labelled.select("_id", strength("_features").alias("_strength")), ["_strength", "_id"])
    cut = ranked.where(F.col("_position").isin(bad, bad + 1)).agg(F.avg("_strength")).first()[0]
    return replace(model, cut=cut)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
          id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit a model on all texts of ``docs`` that ``labels`` marks 1 or 0.

    Features are taken before the labels are joined, so that no text is
    shuffled, and are written to the checkpoint folder; only sums over them
    reach Spark's driver. Rows without an id, a label or a text row are
    ignored, and of repeated ids one row counts.
    """
    marked = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .where("_id IS NOT NULL AND _label IS NOT NULL")
              .groupBy("_id").agg(F.min("_label").alias("_label")))
    extract = F.pandas_udf(lambda texts: pd.Series([features(t) for t in texts]), "array<double>")
    return fit(written(docs.select(F.col(id_col).alias("_id"), extract(text_col).alias("_features"))
                       .join(marked.hint("merge"), "_id")
                       .groupBy("_id").agg(F.min(F.struct("_label", "_features")).alias("row"))
                       .select("_id", (F.col("row._label") == 1).alias("_good"), "row._features"), "labelled-features"))
