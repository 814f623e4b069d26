import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng, n=12):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, copies, near copies, leaks, a common line, and odd rows."""
    rng, path = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: "\n".join(sentence(rng) for _ in range(8)) for i in range(200)}
    item = sentence(rng, 25)
    rows = dict(texts)
    rows |= {300 + i: texts[i] for i in range(20)}                                           # exact copies
    rows |= {400 + i: texts[i + 20] + " added" for i in range(20)}                           # near copies
    rows |= {500 + i: f"{sentence(rng, 40)} {item} {sentence(rng, 40)}" for i in range(10)}
    rows |= {600 + i: sentence(rng, 60) + "\nAll rights reserved by the made-up publisher" for i in range(10)}
    rows |= {700: None, 701: "", 702: "too short", 703: "spam " * 500}
    table = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in rows.items()]
    table += [table[5], (None, sentence(rng, 80), "en", "s1", 1), (None, None, None, None, None)]
    spark.createDataFrame(table, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_does_its_work(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.checkpoint(stage(spark, docs, folder))
        kept.append({r.doc_id: r.text for r in docs.collect()})
        assert docs.columns[:len(columns)] == columns, name
    good, lines, single, clean, mixed = kept
    assert not {700, 701, 702, 703} & set(good) and set(range(200)) <= set(good) and None in good
    assert set(lines) == set(good) and sum("made-up publisher" in (t or "") for t in lines.values()) == 1
    assert set(range(200)) <= set(single) and not any(300 <= (i or 0) < 440 for i in single)
    assert set(single) - set(clean) == set(range(500, 510))
    assert set(mixed) < set(clean) and len(mixed) > 50


def test_empty_table(spark, folder, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
