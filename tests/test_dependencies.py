"""Column dependencies against a plain Python version, on made-up products."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from vinlake.plans.dependencies import _breaking, find_dependencies

COLUMNS = ["color", "kind", "maker", "model", "weight"]


def plain(rows):
    def rule(determinants, dependent):
        groups = defaultdict(Counter)
        for row in rows:
            if all(row[c] is not None for c in (*determinants, dependent)):
                groups[tuple(row[c] for c in determinants)][row[dependent]] += 1
        used = sum(map(Counter.total, groups.values()))
        return used, used - sum(max(g.values()) for g in groups.values())

    def holds(found):
        return found[0] > 0 and found[1] <= found[0] / 100

    out = {}
    for c in COLUMNS:
        others = [d for d in COLUMNS if d != c]
        alone = {d: rule([d], c) for d in others}
        out |= {((d,), c): found for d, found in alone.items() if holds(found)}
        out |= {(pair, c): rule(pair, c) for pair in combinations(others, 2)
                if not any(holds(alone[d]) for d in pair) and holds(rule(pair, c))}
    return out


def test_rules_and_the_rows_that_break_them(spark, tmp_path):
    draw, rows = random.Random(2), []
    for i in range(900):
        model = draw.randrange(12)
        row = {"id": i, "model": f"M{model}", "maker": f"B{model % 4}", "kind": draw.choice(["car", "van"]), "weight": None}
        row["color"] = f"c{model % 3}{row['kind']}"
        row["weight"] = model % 4 * 10 + (row["kind"] == "car")
        if i % 150 == 0:
            row["maker"] = "odd"
        for c in COLUMNS:
            if draw.random() < 0.05:
                row[c] = None
        rows.append(row)
    silver = spark.createDataFrame([(r["id"], *[f" {r[c]} " if isinstance(r[c], str) else r[c] for c in COLUMNS]) for r in rows]
                                   + [(5000, " ", "", None, " ", None)],
                                   "id long, color string, kind string, maker string, model string, weight int")
    path = str(tmp_path / "breaking")
    got = {(tuple(r.determinants), r.dependent): (r.used_rows, r.breaking_rows)
           for r in find_dependencies(silver, path, COLUMNS).collect()}
    want = plain(rows)
    assert got == want and {len(d) for d, _ in want} == {1, 2}
    broken = Counter((tuple(r.determinants), r.dependent) for r in spark.read.parquet(path).collect())
    assert broken == Counter({rule: counts[1] for rule, counts in want.items() if counts[1]}) and broken

    none = find_dependencies(silver.limit(0), str(tmp_path / "none"), COLUMNS)
    assert none.count() == 0 and spark.read.parquet(str(tmp_path / "none")).count() == 0


def test_products_times_rules_are_not_broadcast(spark, tmp_path):
    (spark.range(50).selectExpr("array(string(id % 5), string(id % 5 % 2), string(id % 7)) AS values", "1L AS n", "id AS product")
     .write.parquet(str(tmp_path / "products")))
    broken = _breaking(spark.read.parquet(str(tmp_path / "products")), [(0, 0, 1), (0, 0, 2), (0, 1, 2)])
    assert broken.count() > 0 and "Broadcast" not in broken._jdf.queryExecution().executedPlan().toString()
