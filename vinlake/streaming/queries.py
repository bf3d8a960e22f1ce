"""The streaming jobs as queries over a folder of tables.

Each function starts a store on top of ``tables_dir``, streams the
source table's files through the job until everything available has
been processed (``availableNow``), and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vinlake.operators.runlog import next_run_id
from vinlake.plans.job_queries import QUERY_CLOCK, QUERY_USER
from vinlake.plans.runs import RunContext, fixed_clock
from vinlake.sources.tables import TableStore, table_path


def _store(spark: SparkSession, tables_dir: str) -> TableStore:
    return TableStore.scratch(spark, seed_dir=tables_dir, prefix="vinlake-stream")


def _ctx(store: TableStore) -> RunContext:
    return RunContext(QUERY_USER, fixed_clock(QUERY_CLOCK), run_id=next_run_id(store.read_log()))
