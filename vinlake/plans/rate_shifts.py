"""From which load days on the share of rejected rows changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators.quality import SILVER_FLAGS
from vinlake.plans.silver_reports import flagged_raw


def _surprise(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return -part * np.log(np.where(part > 0, part / whole, 1.0))


def periods(rows: np.ndarray, failed: np.ndarray, penalty: float) -> list[int]:
    """The first day of each period when days with ``rows`` and ``failed``
    rows are divided at least cost. A period costs ``penalty`` and how ill its
    days fit one common share. Of equal divisions, the one with fewest
    periods counts, then the one whose periods start earliest."""
    n, k = (np.concatenate([[0], np.cumsum(a)]).astype(float) for a in (rows, failed))
    best: list[tuple[int, tuple[int, ...]]] = [(0, ())]
    costs = np.zeros(len(n))
    for end in range(1, len(n)):
        size, bad = n[end] - n[:end], k[end] - k[:end]
        total = costs[:end] + penalty + _surprise(bad, size) + _surprise(size - bad, size)
        costs[end] = total.min()
        equal = np.flatnonzero(total <= costs[end] + 1e-9 * max(1.0, costs[end]))
        best.append(min((best[start][0] + 1, (*best[start][1], int(start))) for start in equal))
    return list(best[-1][1])


def share_periods(counts: DataFrame) -> DataFrame:
    """Divide the days of every reason into periods of a steady share.

    ``counts`` has one row per ``reason`` and ``day`` that occurs, with
    ``rows`` and ``failed``: a reason has as many rows as there are days, so
    one task takes all of them.
    """
    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = periods(days["rows"].to_numpy(), days["failed"].to_numpy(), np.log(days["rows"].sum()))
        grouped = days.groupby(np.searchsorted(starts, days.index, side="right"))
        out = grouped.agg(first_day=("day", "first"), last_day=("day", "last"), raw_rows=("rows", "sum"),
                          failed_rows=("failed", "sum"))
        out.insert(0, "reason", days["reason"].iloc[0])
        return out.assign(share=out["failed_rows"] / out["raw_rows"])

    return counts.groupBy("reason").applyInPandas(
        run, "reason string, first_day date, last_day date, raw_rows long, failed_rows long, share double")


def rejection_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of load days over which each silver rule, and any of them,
    rejects a steady share of the raw rows. A new period marks a lasting
    change, such as after a broken extract or a changed lookup."""
    flagged = flagged_raw(spark, tables_dir).where("dt_carga IS NOT NULL")
    days = flagged.groupBy(F.to_date("dt_carga").alias("day")).agg(
        F.count("*").alias("rows"), *[F.count_if(f).alias(f) for f in SILVER_FLAGS], F.count_if(~F.col("is_valid")).alias("any"))
    return share_periods(days.unpivot(["day", "rows"], [*SILVER_FLAGS, "any"], "reason", "failed"))
