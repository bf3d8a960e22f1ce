"""Run bookkeeping shared by the jobs: clocks, run ids and the
RUNNING → SUCCESS / ERROR events around each stage."""

from __future__ import annotations

import getpass
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vinlake import schemas
from vinlake.operators.runlog import COUNTERS, ERROR, RUNNING, SUCCESS, RunEvent, next_run_id
from vinlake.operators.schema import contract_violations, violation_flag
from vinlake.sources.tables import TableStore, literal_frame

Clock = Callable[[], datetime]


def system_clock() -> datetime:
    """Current UTC time without zone, cut to whole seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def fixed_clock(at: datetime) -> Clock:
    """A clock that always reads ``at``, so reruns are reproducible."""
    at = at.replace(microsecond=0)
    return lambda: at


def default_user() -> str:
    try:
        return getpass.getuser()
    except Exception:
        return "unknown"


@dataclass
class RunContext:
    """Who runs a stage, which clock it reads, and optionally its run id."""

    run_user: str = field(default_factory=default_user)
    clock: Clock = system_clock
    run_id: int | None = None
    # Called with the procedure name right after a run is logged as
    # started; an exception it raises fails the run like any other error.
    on_start: Callable[[str], None] | None = None


class StageError(RuntimeError):
    """A stage failed; carries the code and message that were logged."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


def _require_contract(rows: DataFrame, layer: str, key: str, widths: dict[str, int],
                      not_null: tuple[str, ...]) -> None:
    broken = rows.where(violation_flag(widths, not_null))
    sample = contract_violations(broken, key, widths, not_null).limit(3).collect()
    if sample:
        detail = "; ".join(f"{r.access_key} {r.column_name} {r.rule}" for r in sample)
        raise StageError(f"{layer.upper()}_CONTRACT_VIOLATION-23000", f"rows break the {layer} contract: {detail}")


def require_silver_contract(rows: DataFrame) -> None:
    """Fail the stage when a cleaned row breaks silver's declared widths or
    lacks a required value; the message names up to three."""
    _require_contract(rows, "silver", "chave_de_acesso", schemas.SILVER_WIDTHS, schemas.SILVER_NOT_NULL)


def require_gold_contract(rows: DataFrame, widths: dict[str, int], not_null: tuple[str, ...]) -> None:
    """Fail the stage when a gold row it would write breaks a declared
    width or lacks a required value; the message names up to three."""
    _require_contract(rows, "gold", "chassis_serial_number", widths, not_null)


def require_unique_keys(repeated: int, merged: DataFrame, layer: str, key: str) -> None:
    """Fail the stage when ``repeated`` stored rows of a presence merge share
    their key; the message names up to three keys."""
    if repeated:
        keys = merged.where("_repeated").select(key).distinct().orderBy(key).limit(3).collect()
        raise StageError(f"{layer.upper()}_CONTRACT_VIOLATION-23000",
                         f"{repeated} {layer} rows share their key: {', '.join(r[0] for r in keys)}")


def error_code_of(exc: BaseException) -> tuple[str, str]:
    """Error code and message to log: Spark's error condition and SQLSTATE
    when the failure carries them, the exception type otherwise."""
    if isinstance(exc, StageError):
        return exc.code, str(exc)
    condition = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    state = getattr(exc, "getSqlState", None)
    cond = condition() if callable(condition) else None
    sqlstate = state() if callable(state) else None
    if cond:
        return f"{cond}-{sqlstate or 'XXXXX'}"[:100], str(exc)
    return type(exc).__name__[:100], str(exc)


@dataclass
class StageRun:
    """The state of one logged stage while it runs."""

    run_id: int
    procedure: str
    started_at: datetime
    counters: dict[str, int] = field(default_factory=lambda: {c: 0 for c in COUNTERS})
    event: RunEvent | None = None


@contextmanager
def logged_run(store: TableStore, procedure: str, source: str, target: str,
               ctx: RunContext) -> Iterator[StageRun]:
    """Log a RUNNING event, run the body, then log SUCCESS with the
    counters the body set, or ERROR with the counters planned so far and
    the error, which is raised again."""
    store.ensure("run_log", schemas.RUN_LOG_SCHEMA)
    spark = store.spark
    run_id = ctx.run_id if ctx.run_id is not None else next_run_id(store.read_log())
    started = ctx.clock()
    store.append_events(RunEvent(run_id, procedure, source, target, RUNNING, started,
                                 ctx.run_user).to_frame(spark))
    run = StageRun(run_id, procedure, started)
    try:
        if ctx.on_start is not None:
            ctx.on_start(procedure)
        yield run
    except BaseException as exc:
        code, message = error_code_of(exc)
        finished = ctx.clock()
        run.event = RunEvent(run_id, procedure, source, target, ERROR, started, ctx.run_user,
                             finished, dict(run.counters), code, message,
                             int((finished - started).total_seconds()))
        store.append_events(run.event.to_frame(spark))
        raise
    finished = ctx.clock()
    run.event = RunEvent(run_id, procedure, source, target, SUCCESS, started, ctx.run_user,
                         finished, dict(run.counters),
                         execution_duration_seconds=int((finished - started).total_seconds()))
    store.append_events(run.event.to_frame(spark))


LOAD_SUMMARY_SCHEMA = T.StructType([
    T.StructField("execution_id", T.LongType()),
    T.StructField("execution_status", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("execution_duration_seconds", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in COUNTERS],
])


def load_summary(spark: SparkSession, event: RunEvent) -> DataFrame:
    """The single result row of a load: id, status, times and counters."""
    row = (event.id_execution, event.execution_status, event.started_at, event.finished_at,
           event.execution_duration_seconds, *[int(event.counters.get(c, 0)) for c in COUNTERS])
    return literal_frame(spark, LOAD_SUMMARY_SCHEMA, [row])
