import datetime
import random

import pytest

from ridgeline.operators.silence import silent_periods

START = datetime.datetime(1969, 12, 28)


def brute_force(rows, gap):
    newest = max(at for _, at in rows if at)
    out = set()
    for station in {s for s, _ in rows}:
        times = sorted({at for s, at in rows if s == station and at})
        for a, b in zip(times, times[1:] + [None]):
            seconds = ((b or newest) - a).total_seconds()
            if seconds > gap:
                out.add((station, a, b, seconds / 3600))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abbbbc"), START + datetime.timedelta(hours=rng.randrange(600))) for _ in range(150)]
    day = datetime.timedelta(days=1)
    rows += [("exact", START), ("exact", START + day), ("exact", START + 2 * day + datetime.timedelta(microseconds=1)),
             ("once", START), ("never", None), (None, START)] + rows[:20]
    rng.shuffle(rows)
    expected = brute_force(rows, 86400)
    got = [tuple(r) for r in silent_periods(spark.createDataFrame(rows, "s string, at timestamp_ntz")
                                            .selectExpr("s", "cast(at as timestamp) at"), "s", "at", 86400)
           .selectExpr("s", "cast(silent_from as timestamp_ntz)", "cast(silent_until as timestamp_ntz)", "hours").collect()]
    assert len(got) == len(expected) and any(r[2] for r in got)
    key = lambda r: (str(r[0]), r[1])
    for g, w in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert g[:3] == w[:3] and g[3] == pytest.approx(w[3])


def test_empty_table(spark):
    assert silent_periods(spark.createDataFrame([], "s string, at timestamp"), "s", "at", 86400).count() == 0
