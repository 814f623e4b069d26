import random

import numpy as np
import pytest

from ridgeline.operators.rank_blocks import pack, settled_ranks, unpack


def ranked(pairs, tolerance, most):
    """Iterations one edge at a time: the last iteration's number and ranks."""
    degree = {}
    for src, _ in pairs:
        degree[src] = degree.get(src, 0) + 1
    ranks = dict.fromkeys(degree, 1.0)
    for i in range(1, most + 1):
        total = {}
        for src, dst in pairs:
            if src in ranks:
                total[dst] = total.get(dst, 0.0) + ranks[src] / degree[src]
        before, ranks = ranks, {node: 0.15 + 0.85 * x for node, x in total.items()}
        if before.keys() == ranks.keys() and max((abs(ranks[n] - before[n]) for n in ranks), default=0.0) <= tolerance:
            return i, ranks
    return most, ranks


@pytest.mark.parametrize("links_per_part, most", [(2_000_000, 100), (40, 100), (40, 3), (40, 0)])
def test_ranks_settle_as_edge_by_edge(spark, links_per_part, most):
    rng = random.Random(3)
    pairs = [(f"n{rng.randrange(60)}", f"n{rng.randrange(80)}") for _ in range(300)] + [("n1", "n2")] * 5
    pairs += [("hub", f"n{i}") for i in range(60)] + [("n5", "hub"), ("n7", "n7"), ("", "5\r"), ("5\r", "é")]
    pairs += [(f"c{i}", f"c{i + 1}") for i in range(9)]                     # drops out node by node
    pairs += [("late", f"h{i % 45}") for i in range(50)] + [("start", "late"), ("h1", "end")]     # a hub that drops out
    last, out = settled_ranks(spark.createDataFrame(pairs, "src STRING, dst STRING"), 1e-6, most, links_per_part=links_per_part)
    expected, ranks = ranked(pairs, 1e-6, most)
    rows = out.collect()
    assert last == expected and len(rows) == len(ranks)
    assert {r.node: r.rank for r in rows} == pytest.approx(ranks, abs=1e-10)


def test_small_numbers_take_little_room():
    rng = np.random.default_rng(1)
    small = rng.integers(-500, 500, 10_000)
    wide = np.array([0, -1, 2**62, -(2**62)])
    assert (unpack(pack(small), len(small)) == small).all() and (unpack(pack(wide), 4) == wide).all()
    assert len(pack(small)) < 2 * len(small)
