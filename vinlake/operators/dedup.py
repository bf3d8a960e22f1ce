"""Keep the latest row per key.

Implemented as a grouped ``max_by`` over a struct of the whole row,
ordered by a struct of the sort keys. Struct ordering puts NULLs lowest,
which is what "greatest, nulls lowest" asks for. Unlike a window, the
aggregate is combined map-side before the shuffle, so a key holding a
third of all rows sends one candidate per map task, not all its rows.
That sorts all rows of a task. A file with one large row group is read by a
single task, so its rows are dealt to many tasks first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake.operators.packing import packed, unpacked

#: Rows of up to this many columns gain nothing from packing.
FEW_COLUMNS = 8


def latest_per_key(df: DataFrame, keys: dict[str, Column], order: list[Column],
                   extra: dict[str, Column] | None = None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``keys`` maps output key names to key expressions over ``df``;
    ``extra`` maps names to aggregate expressions computed over the whole
    group in the same pass (such as candidate counts). The result has the
    key columns, then ``columns`` (by default all of ``df``) taken from the
    winning row, then the extra columns. The columns are packed into one
    struct, so only those named are read from storage; wide rows are shuffled
    with their texts joined to one.
    """
    extra, columns = extra or {}, list(columns or df.columns)
    wide = len(columns) > FEW_COLUMNS
    payload = packed(df, columns) if wide else F.struct(*columns)
    ranked = df.select("*", *[e.alias(n) for n, e in keys.items()], payload.alias("_row"),
                       F.struct(*order).alias("_order")).repartition("_order", *keys.keys())
    aggs = [F.max_by("_row", "_order").alias("_win")]
    aggs += [e.alias(n) for n, e in extra.items()]
    grouped = ranked.groupBy(*keys.keys()).agg(*aggs)
    if wide:
        grouped = unpacked(grouped, {"_win": (df.schema, columns)})
    return grouped.select(*keys.keys(), "_win.*", *extra.keys())
