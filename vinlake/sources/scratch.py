"""Intermediate tables in the shared checkpoint folder.

A step whose result is read more than once, or whose lineage should end,
is written there as Parquet and read back: the files survive the loss of
any executor, and Spark plans the next step from their real sizes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vinlake.session import checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a new folder in the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table written to the shared checkpoint folder."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
