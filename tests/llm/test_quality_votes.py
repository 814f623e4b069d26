import os
import re

import numpy as np
from pyspark.sql import functions as F

from ridgeline.llm.quality_votes import fit_votes, keep_good_documents, text_counts, with_quality

WORDS = re.compile("[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


ODD = [None, "", " \n ", "one", "a b c d e a b c d e", "é ü\né ü\n é ü", "x\n\n\nx\nX", "$$ |a| <b>\t\t#", "a " * 400,
       "one two three four five six\none two three four five six", "ß" * 3000]


def test_counts_equal_plain_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "i int, text string")
    rows = df.select("i", text_counts("text").alias("c")).orderBy("i").collect()
    assert [tuple(r.c)[:5] for r in rows] == [plain_counts(t) for t in ODD]


def test_fit_separates_good_texts_from_several_kinds_of_bad_ones():
    rng = np.random.default_rng(5)
    kind = rng.choice(4, 40_000, p=[0.85, 0.08, 0.04, 0.03])
    rates = np.array([[0.004, 0.008, 0.002], [0.95, 0.01, 0.3], [0.01, 0.9, 0.01], [0.01, 0.05, 0.97]])
    votes = np.where(rng.random((40_000, 3)) < rates[kind], 2, 1)
    votes[rng.random(votes.shape) < 0.1] = 0
    patterns, where, counts = np.unique(votes @ 3 ** np.arange(3), return_inverse=True, return_counts=True)
    model = fit_votes(patterns, counts, 3)
    assert abs(model.shares[0] - 0.85) < 0.03
    judged = model.probability(patterns)[where] >= 0.5
    assert judged[kind == 0].mean() > 0.98 and judged[kind > 0].mean() < 0.15
    assert fit_votes(np.zeros(0), np.zeros(0)).probability(np.array([0])) > 0.5


def test_agrees_with_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = with_quality(docs.select("doc_id", text_counts("text").alias("counts")))
    judged = judged.where("not base_failed")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality as label").where("label is not null")
    table = {(r.label, r.kept): r["count"] for r in judged.join(labels, "doc_id").groupBy("label", "kept").count().collect()}
    assert table.get((1, True), 0) > 0.97 * (table.get((1, True), 0) + table.get((1, False), 0))
    assert table.get((0, False), 0) > 0.9 * (table.get((0, False), 0) + table.get((0, True), 0))


def test_filter_keeps_columns_and_takes_empty_tables(spark):
    good = " ".join(f"Word{i}".lower() for i in range(60))
    df = (spark.createDataFrame([(1, good), (2, None), (3, "$$$ ### %%% " * 30), (None, good)], "doc_id bigint, text string")
          .withColumn("counts", F.lit(1)).withColumn("quality", F.lit("x")))
    kept = keep_good_documents(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "None"]
    assert keep_good_documents(df.limit(0)).count() == 0
