"""Wide rows packed for a shuffle.

A row of fifty columns spends most of its shuffled bytes on the offsets and
padding of its many short texts. Joined to one text, they take about half the
room, and sorts hold as many more rows in memory. Every value comes back as it
was, NULLs, empty texts and the two characters used as marks included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_END, _MARK = "\x01", "\x02"


def _texts(schema: T.StructType, columns: Sequence[str]) -> list[str]:
    return [c for c in columns if schema[c].dataType == T.StringType()]


def packed(df: DataFrame, columns: Sequence[str]) -> Column:
    """``columns`` of ``df`` as one struct, their texts joined to one."""
    schema = df.schema
    texts = _texts(schema, columns)
    marked = [f"coalesce(replace(replace(`{c}`, '{_MARK}', '{_MARK}a'), '{_END}', '{_MARK}b'), '{_MARK}')" for c in texts]
    joined = F.expr(f"concat_ws('{_END}', {', '.join(marked)})") if texts else F.lit("")
    return F.struct(joined.alias("_texts"), *[F.col(c) for c in columns if c not in texts])


def unpacked(df: DataFrame, rows: dict[str, tuple[T.StructType, Sequence[str]]]) -> DataFrame:
    """``df`` with the packed structs named in ``rows`` as plain structs again.
    Each comes with the schema and columns it was packed from; a NULL stays NULL."""
    parts = df.withColumns({f"_parts_{name}": F.split(f"{name}._texts", _END, -1) for name in rows})
    whole = {}
    for name, (schema, columns) in rows.items():
        place = {c: i for i, c in enumerate(_texts(schema, columns))}
        values = [f"replace(replace(nullif(get(_parts_{name}, {place[c]}), '{_MARK}'), '{_MARK}b', '{_END}'), '{_MARK}a', '{_MARK}')"
                  if c in place else f"{name}.`{c}`" for c in columns]
        fields = ", ".join(f"'{c}', {v}" for c, v in zip(columns, values))
        whole[name] = F.expr(f"CASE WHEN {name} IS NOT NULL THEN named_struct({fields}) END")
    return parts.withColumns(whole).drop(*[f"_parts_{name}" for name in rows])


def join_packed(wide: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """``wide.join(other, on, how)`` for an inner or left join, with the rows of ``wide`` shuffled packed."""
    carried = [c for c in wide.columns if c not in on]
    joined = wide.select(*on, packed(wide, carried).alias("_row")).join(other, list(on), how)
    return unpacked(joined, {"_row": (wide.schema, carried)}).select(
        *on, "_row.*", *[c for c in other.columns if c not in on])
