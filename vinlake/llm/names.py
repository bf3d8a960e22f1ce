"""Column names that do not clash with those of the caller."""

from pyspark.sql import DataFrame


def unused(name: str, df: DataFrame) -> str:
    """``name``, with underscores added until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
