"""Run-log events and the current state of each run.

The log is append-only: a run writes a RUNNING event when it starts and
a SUCCESS or ERROR event when it ends, and a delivery may repeat an
event. A run's state is its latest event, computed with one grouped
aggregate, so it does not depend on arrival order or repeats.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.operators.dedup import latest_per_key
from vinlake.sources.tables import literal_frame

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
ERROR = "ERROR"
COUNTERS = ("source_rows", "selected_rows", "inserted_rows", "updated_rows", "rejected_rows")
LOG_COLUMNS = [f.name for f in schemas.RUN_LOG_SCHEMA.fields]


@dataclass
class RunEvent:
    """One run-log event, built on the driver and appended as one row."""

    id_execution: int
    procedure_name: str
    source_table: str
    target_table: str
    execution_status: str
    started_at: datetime
    executed_by: str
    finished_at: datetime | None = None
    counters: dict[str, int] = field(default_factory=dict)
    error_code: str | None = None
    error_message: str | None = None
    execution_duration_seconds: int | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = (
            self.id_execution, self.procedure_name, self.source_table, self.target_table,
            self.execution_status, self.started_at, self.finished_at,
            *[int(self.counters.get(c, 0) or 0) for c in COUNTERS],
            self.executed_by, self.error_code, self.error_message,
            self.execution_duration_seconds, self.started_at,
        )
        return literal_frame(spark, schemas.RUN_LOG_SCHEMA, [row])


def next_run_id(log: DataFrame) -> int:
    """One more than the greatest run id logged so far (1 for an empty log).
    One writer at a time is assumed."""
    top = log.agg(F.max("id_execution")).first()[0]
    return int(top or 0) + 1


def run_states(log: DataFrame) -> DataFrame:
    """One row per run with all 17 columns of its latest event.

    A final (non-RUNNING) event beats the RUNNING one; among several
    distinct final events the greatest (finished_at, created_at) wins,
    NULLs lowest. Exact repeats cannot change the result. The remaining
    columns only break ties between events that differ elsewhere, so the
    answer is deterministic.
    """
    order = [
        (F.col("execution_status") != RUNNING),
        F.col("finished_at"), F.col("created_at"),
        *[F.col(c) for c in LOG_COLUMNS if c not in ("id_execution", "finished_at", "created_at")],
    ]
    state = latest_per_key(log, {"_run": F.col("id_execution")}, order)
    return state.select(*LOG_COLUMNS)
