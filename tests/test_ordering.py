import random
import statistics

import pytest
from pyspark.sql import functions as F

from ridgeline.operators.ordering import group_medians, number_rows, running_max_before


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_number_rows_equals_sorted_positions(spark, seed):
    rng = random.Random(seed)
    # few distinct keys (many ties), some nulls, unique ids as the last key
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 5)) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id BIGINT, k STRING, v INT").repartition(7)
    got = number_rows(df, [F.col("k").asc_nulls_last(), "v", "id"]).orderBy("pos").collect()
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[2], r[0]))
    assert [r.pos for r in got] == list(range(1, 2001))
    assert [r.id for r in got] == [r[0] for r in want]


@pytest.mark.parametrize("seed,chunk", [(1, 3), (2, 50), (3, 100000)])
def test_running_max_equals_brute_force(spark, seed, chunk):
    rng = random.Random(seed)
    rows = []
    for i in range(1500):
        group = "hot" if rng.random() < 0.6 else rng.choice(["g1", "g2", "g3"])
        rows.append((group, i, None if rng.random() < 0.05 else rng.randint(-1000, 1000)))
    df = spark.createDataFrame(rows, "g STRING, n BIGINT, v INT").repartition(5)
    got = {(r.g, r.n): r.m for r in running_max_before(df, "g", "n", "v", "m", chunk_rows=chunk).collect()}
    best = {}
    for g, n, v in sorted(rows, key=lambda r: r[1]):
        assert got[(g, n)] == best.get(g)
        if v is not None:
            best[g] = v if best.get(g) is None else max(best[g], v)


def test_group_medians_are_exact(spark):
    rng = random.Random(4)
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 9)}", rng.choice([-1.5, 0.25, 3.0, rng.random()])) for _ in range(999)]
    rows += [("one", 2.0), ("two", 1.0), ("two", 4.0), (None, 7.0)]
    got = {r.g: r["median"] for r in group_medians(spark.createDataFrame(rows, "g string, v double").repartition(5), "g", "v").collect()}
    want = {}
    for g, v in rows:
        want.setdefault(g, []).append(v)
    assert {g: statistics.median(v) for g, v in want.items() if g is not None} == {g: m for g, m in got.items() if g is not None}
