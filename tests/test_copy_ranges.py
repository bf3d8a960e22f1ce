"""Differing chassis ranges of two gold copies, against a full join and on rows made up for the tests."""

from compare import assert_same_rows
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.plans.copy_ranges import RANGE_DIFF_SQL, differing_ranges, snapshot_range_diff


def gold(spark, rows):
    """(id, chassis, material, description) as gold rows."""
    given = spark.createDataFrame(rows, "id long, chassis_serial_number string, material string, description string")
    return given.select([F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.GOLD_SCHEMA.fields])


def ranges(before, after, levels=(0, 2, 4)):
    return {(r.length, r.opening): tuple(r)[2:] for r in differing_ranges(before, after, levels).collect()}


def test_changes_add_up_along_the_tree(spark):
    before = gold(spark, [(1, "AABB1", "x", None), (2, "AABB2", "x", None), (3, "AACC1", "x", None),
                          (4, "DDEE1", "x", "y"), (5, None, "x", None), (6, "ZZ", "x", None)])
    after = gold(spark, [(1, "AABB1", None, "x"),                       # a value moved to the next column
                         (2, "AABB2", "x", None), (3, "AACC1", "x", None), (4, "DDEE1", "x", "y"),
                         (5, None, "z", None), (7, "ZZ", "x", None)])   # another row of the same vehicle
    assert ranges(before, after) == {
        (0, ""): (6, 6, 1, 1, 2), (2, "AA"): (3, 3, 0, 0, 1), (4, "AABB"): (2, 2, 0, 0, 1),
        (2, ""): (1, 1, 0, 0, 1), (4, ""): (1, 1, 0, 0, 1), (2, "ZZ"): (1, 1, 1, 1, 0), (4, "ZZ"): (1, 1, 1, 1, 0)}


def test_equal_and_empty_copies(spark):
    some = gold(spark, [(1, "AABB1", "x", None), (2, "aabb2 ", "x", None)])
    none = some.where("false")
    assert ranges(some, some) == {} and ranges(none, none) == {}
    assert ranges(none, some) == {(0, ""): (0, 2, 2, 0, 0), (2, "AA"): (0, 2, 2, 0, 0), (4, "AABB"): (0, 2, 2, 0, 0)}


def test_ranges_equal_a_full_join(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(snapshot_range_diff(spark, tables), tables, RANGE_DIFF_SQL)
