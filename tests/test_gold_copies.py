"""Gold's history and recovery, on copies made up for the tests and on the given ones."""

import pytest
from compare import duckdb_rows, normalize
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.plans import job_queries
from vinlake.plans.enrichment import enrich_gold
from vinlake.plans.gold import load_gold
from vinlake.plans.runs import RunContext
from vinlake.sources.tables import TableStore

NAMES = schemas.SNAPSHOT_SCHEMA.fieldNames()


def copies(spark, rows):
    """(id_snapshot, snapshot_run, id, material) as snapshot rows."""
    given = spark.createDataFrame(rows, "id_snapshot long, snapshot_run long, id long, material string")
    return given.select([F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.SNAPSHOT_SCHEMA.fields])


def events(spark, runs):
    given = spark.createDataFrame([(run, status) for run, status in runs], "id_execution long, execution_status string")
    return given.select([F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.RUN_LOG_SCHEMA.fields])


LATEST_COPIES_SQL = """
WITH ended AS (SELECT id_execution FROM run_log GROUP BY id_execution
               HAVING arg_max(execution_status, (coalesce(finished_at, started_at), execution_status <> 'RUNNING')) = 'SUCCESS')
SELECT id_snapshot FROM gold_snapshots WHERE snapshot_run IN (SELECT id_execution FROM ended)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_run DESC, id_snapshot DESC) = 1"""


def test_restored_gold_equals_loads_on_the_latest_copies(spark, sf001):
    restored = job_queries.restore_gold_from_copies(spark, sf001)
    store = TableStore.scratch(spark, seed_dir=sf001)
    latest = spark.createDataFrame(duckdb_rows(sf001, LATEST_COPIES_SQL)[1], "id_snapshot long")
    prior = store.read("gold_snapshots").join(latest, "id_snapshot", "left_semi").select(schemas.GOLD_SCHEMA.fieldNames())
    store.publish("vehicle_gold", prior)
    load_gold(store, RunContext("tester"))
    enrich_gold(store, RunContext("tester"))
    fixed = [c for c in schemas.GOLD_SCHEMA.fieldNames() if c not in ("dt_carga_gold", "id_execucao", "usuario")]
    assert normalize(map(tuple, restored.select(fixed).collect())) == \
        normalize(map(tuple, store.read("vehicle_gold").select(fixed).collect()))
    assert restored.join(prior, ["id", "chassis_serial_number"]).count() >= 0.99 * prior.count()
