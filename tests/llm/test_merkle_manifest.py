import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ridgeline.llm.merkle_manifest import row_digest, with_proofs
from ridgeline.llm.queries import document_proofs

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    fields = [row[0], row[3], row[2], row[4], text]
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """The root above ``nodes``, and for each of them the digests before and after it, by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for path, i in zip(paths, at):
            run, j = runs[i // 16], i % 16
            path.append(("".join(run[:j]), "".join(run[j + 1:])))
        at = [i // 16 for i in at]
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    order = lambda row: (row[0] is not None, row[0] or 0, leaf_of(row, row[1]))
    trees = [(ordered := sorted(by_source[s], key=order), *climb([leaf_of(r, r[1]) for r in ordered])) for s in sources]
    root, upper = climb([subroot for _, subroot, _ in trees])
    out = []
    for (ordered, subroot, paths), above in zip(trees, upper):
        for row, path in zip(ordered, paths):
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1]) if changed else row[1]
            folded = leaf_of(row, text)
            for before, after in path + above:
                folded = digest(before + folded + after)
            out.append((row[0], leaf_of(row, row[1]), subroot, root, digest("".join(b + a for b, a in path + above)), folded, folded == root))
    return out


CASES = {
    "uneven sources": [(i, f"Text {i} Ärger" if i % 7 else None, None if i % 11 == 0 else "en",
                        ["hot", "hot", f"s{i % 23:02}", None][i % 4], i) for i in range(700)],
    "repeated and missing ids": [(None if i % 5 == 0 else i % 9, "Same" if i % 2 else "", "de", "a" if i % 3 else "\U0001f30d", None) for i in range(60)],
    "one row": [(5, "Only one", "en", "s", 8)],
    "one run": [(i, "x" * i, "en", "s", i) for i in range(16)],
    "one more than a run": [(i, "Y" * i, "en", "s", i) for i in range(17)],
}


@pytest.mark.parametrize("case", CASES)
def test_proofs_equal_a_plain_tree(spark, tmp_dir, case):
    spark.createDataFrame(CASES[case], SCHEMA).repartition(5).write.parquet(f"{tmp_dir}/documents.parquet")
    got = [tuple(r) for r in document_proofs(spark, tmp_dir).collect()]
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(got, key=key) == sorted(expected(CASES[case]), key=key)


def test_empty_table_and_clashing_columns(spark):
    rows = spark.range(40).selectExpr("id as tree", "id % 3 as lo", "'x' as path", "id as digest_of")
    leaves = rows.withColumn("leaf", row_digest("tree", "lo"))
    proofs = with_proofs(leaves, "lo", "tree", "leaf", fanout=4)
    assert proofs.count() == 40 and proofs.select("row.*").columns == leaves.columns
    assert proofs.select("root").distinct().count() == 1 and proofs.agg(F.max(F.size("path"))).first()[0] == 3
    assert with_proofs(leaves.limit(0), "lo", "tree", "leaf").count() == 0
