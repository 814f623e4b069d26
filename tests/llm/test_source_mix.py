import numpy as np
from pyspark.sql import functions as F

from ridgeline.llm.source_mix import mix_documents, rake, sampling_probabilities


def tempered_shares(totals: dict[str, float], power: float = 0.7) -> dict[str, float]:
    """Target shares between the natural ones (``power`` 1) and equal ones (``power`` 0)."""
    raised = {k: v ** power for k, v in totals.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def raked(spark, tokens, targets, keep):
    """Probabilities and expected shares of each grouping, for an array of tokens with one axis per grouping."""
    columns = [f"c{i}" for i in range(tokens.ndim)]
    total = keep * float(tokens.sum())
    rows = [(*map(int, at), float(tokens[at]), *(total * float(t[i]) for t, i in zip(targets, at))) for at in np.ndindex(tokens.shape)]
    cells = spark.createDataFrame(rows, [*columns, "n", *(f"wanted_{c}" for c in columns)])
    p = np.zeros(tokens.shape)
    for row in rake(cells, columns, keep, [True] * tokens.ndim, tolerance=1e-9).collect():
        p[tuple(row[c] for c in columns)] = row.probability
    axes = range(tokens.ndim)
    return p, [(p * tokens).sum(tuple(a for a in axes if a != axis)) / (p * tokens).sum() for axis in axes]


def test_rake_meets_all_targets(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1000, 5000, (5, 3, 4)).astype(float)
    targets = [rng.dirichlet(np.full(n, 30)) for n in tokens.shape]
    probabilities, shares = raked(spark, tokens, targets, keep=0.3)
    for have, want in zip(shares, targets):
        assert np.abs(have - want).max() < 1e-6
    assert probabilities.max() <= 1
    assert abs((probabilities * tokens).sum() / tokens.sum() - 0.3) < 1e-6


def test_small_groups_are_taken_whole(spark):
    probabilities, _ = raked(spark, np.array([[10.0, 10.0], [1000.0, 1000.0]]), [np.array([0.5, 0.5]), np.array([0.5, 0.5])], keep=0.5)
    assert np.allclose(probabilities[0], 1)


def test_every_source_has_its_own_target(spark):
    rows = spark.range(1000).selectExpr("if(id = 0, null, concat('s', id)) as source", "'en' as lang", "100L as n_tokens")
    equal = sampling_probabilities(rows, ["source", "lang"]).collect()
    assert len(equal) == 1000 and all(abs(r.probability - 0.5) < 1e-6 for r in equal)
    sizes = rows.withColumn("n_tokens", F.when(F.col("source") < "s5", 100).otherwise(1000))
    found = {(r.source or "") < "s5" and r.source is not None: r.probability for r in sampling_probabilities(sizes, ["source", "lang"]).collect()}
    assert abs(found[True] / found[False] - 10 ** 0.3) < 1e-3


def table(spark, n):
    return (spark.range(n).selectExpr(
        "id as doc_id", "if(id % 3 = 0, concat('s', id % 7), 'hot') as source",
        "case when id % 50 = 0 then null when id % 2 = 0 then 'en' else 'de' end as lang",
        "if(id % 90 = 0, null, concat('some common words and ', hex(id * 7919), ' differently', id % 11)) as text")
        .withColumn("cell", F.lit(1)).withColumn("topic", F.lit("x")).withColumn("probability", F.lit(2)))


def test_sample_follows_targets_and_is_repeatable(spark):
    docs = table(spark, 20_000)
    drawn = mix_documents(docs, keep=0.4)
    assert drawn.columns == [*docs.columns, "sampling_probability"]
    rows = drawn.select("doc_id", "source").collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in mix_documents(docs, keep=0.4).select("doc_id").collect()}
    assert abs(len(rows) / 20_000 - 0.4) < 0.03
    sizes = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    want = tempered_shares({k: float(v) for k, v in sizes.items()})
    share = sum(r.source == "hot" for r in rows) / len(rows)
    assert abs(share - want["hot"]) < 0.03 and share < sizes["hot"] / 20_000 - 0.05


def test_copies_are_drawn_one_by_one(spark):
    docs = table(spark, 12_000).withColumn("text", F.when(F.col("doc_id") % 3 == 1, "one text that a third of all rows hold")
                                            .otherwise(F.col("text")))
    copies = docs.where("text like 'one text%'")
    for ids in (F.col("doc_id"), F.lit(None).cast("bigint")):
        drawn = mix_documents(docs.withColumn("doc_id", ids), keep=0.4).where("text like 'one text%'")
        expected = drawn.agg(F.avg("sampling_probability")).first()[0]
        assert expected and abs(drawn.count() / copies.count() - expected) < 0.05


def test_empty_table(spark):
    assert mix_documents(table(spark, 10).limit(0)).count() == 0
