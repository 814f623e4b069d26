import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.llm import language_model
from ridgeline.llm.language_model import score_texts
from ridgeline.llm.seating import seat


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x20\x09-\x0d]+", lowered) + [None]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as word", "'x' as shard", "2 as texts")


@pytest.fixture
def many_shards(monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_WORDS", 300)
    monkeypatch.setattr(language_model, "GROUP_WORDS", 500)


def corpus(n=400):
    """Made-up texts in which the word after 'red' or 'blue' depends on it."""
    rng = np.random.default_rng(3)
    after = {"red": [f"rose{i}" for i in range(40)], "blue": [f"sea{i}" for i in range(40)]}
    rows = []
    for i in range(n):
        words = [w for c in rng.choice(["red", "blue"], rng.integers(1, 12)) for w in (c, str(rng.choice(after[c])))]
        rows.append((i, " ".join(words)))
    return rows + [(n, None), (n + 1, ""), (None, "red Rose1\x0bROSE2 \U0001f339"), (7, rows[7][1]), (8, "another\ttext of a repeated id"),
                   (n + 2, "sea1 " * 3000)]


def test_counts_and_base_score(spark, many_shards):
    rows = corpus()
    learnt = Counter(t for i, text in rows if i is None or i % 10 for t in tokens(text))
    total, vocabulary = sum(learnt.values()), len(learnt)
    want = sorted((i if i is not None else -1, len(t := tokens(text)), sum(w in learnt for w in t), round(sum(
        math.log10((learnt[w] + 0.1) / (total + 0.1 * (vocabulary + 1))) for w in t), 6)) for i, text in rows)
    got = score_texts(documents(spark, rows).repartition(3), F.coalesce(F.expr("doc_id % 10 != 0"), F.lit(True)), max_contexts=20).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    assert all(r.learnt == (r.doc_id is None or r.doc_id % 10 != 0) and r.score < 0 for r in got)


def test_context_makes_held_out_texts_likelier(spark, many_shards):
    got = [r for r in score_texts(documents(spark, corpus()), F.col("doc_id") % 10 != 0, max_contexts=20).collect() if not r.learnt]
    assert sum(r.score for r in got) > 0.9 * sum(r.base_score for r in got)
    assert np.mean([r.score > r.base_score for r in got]) > 0.8


def test_probabilities_sum_to_one(spark, many_shards):
    """Without frequent words there is one context: all words, an unknown one and the end share it."""
    rows = [(i, f"w{i % 37} w{i % 11} the") for i in range(200)]
    vocabulary = sorted({w for _, t in rows for w in t.split()})
    probes = [(1000, None), *[(1001 + i, w) for i, w in enumerate(vocabulary)], (2000, "unknown")]
    got = {r.doc_id: 10 ** r.score for r in score_texts(documents(spark, rows + probes), F.col("doc_id") < 1000, max_contexts=1).collect()}
    end = got[1000]
    assert end + sum(got[i] for i, _ in probes[1:]) / end == pytest.approx(1, abs=1e-5)


def test_seats_follow_the_restaurant_process():
    """Tables of one dish in a restaurant of its own, against all seatings of four customers."""
    strength, discount, chance = 1.0, 0.5, 0.3
    exact = Counter()

    def fill(tables, weight, waiting):
        if not waiting:
            exact[len(tables)] += weight
            return
        fill(tables + [1], weight * (strength + discount * len(tables)) * chance, waiting - 1)
        for i, size in enumerate(tables):
            fill(tables[:i] + [size + 1] + tables[i + 1:], weight * (size - discount), waiting - 1)

    fill([1], 1.0, 3)
    n = 60_000
    drawn = seat(np.full(n, 4), np.zeros(n), np.full(n, chance), strength, discount, np.random.default_rng(1), draws=50)
    for tables, weight in exact.items():
        assert abs((drawn == tables).mean() - weight / sum(exact.values())) < 0.01
    assert set(seat(np.array([0, 1]), np.zeros(2), np.full(2, 0.5), 1, 0.5, np.random.default_rng(1))) == {0, 1}


def test_tables_without_texts_or_without_any_to_learn_from(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert [(r.score, r.base_score, r.n_known, r.train_tokens) for r in score_texts(docs, F.lit(False)).collect()] == [(0, 0, 0, 0)] * 2
