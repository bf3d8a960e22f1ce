"""A delivery loaded alone leaves the silver that a full load leaves."""

from compare import normalize

from vinlake import schemas
from vinlake.plans import job_queries
from vinlake.plans.silver import load_silver

FIXED = [c for c in schemas.SILVER_SCHEMA.fieldNames() if c not in ("id", "id_execucao", "usuario")]


def rows(df):
    return normalize(map(tuple, df.select(FIXED).collect()))


def test_two_loads_equal_one(spark, sf001):
    delta = job_queries.silver_delta_load(spark, sf001)
    assert rows(delta) == rows(job_queries.load_silver(spark, sf001))
    assert delta.select("id").distinct().count() == delta.count()
