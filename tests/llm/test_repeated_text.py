import random

import numpy as np
from pyspark.sql import functions as F

from ridgeline.llm import repeated_text
from ridgeline.llm.repeated_text import remove_repeated_text
from ridgeline.llm.suffix_merge import decode, front_code, merge_runs


def brute_force(rows, length=100):
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        runs = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        out.append((doc, len(data), np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs))
    return out


def make(seed, docs=60):
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice(["th", "e ", "on", "ä", " ", "ing", "\n", "x"]) for _ in range(n))
    passages = [prose(n) for n in (40, 60, 62, 90, 200, 700)]
    rows = []
    for i in range(docs):
        rows.append((i * 3, "".join(rng.choice([*passages, prose(rng.randrange(90))]) for _ in range(rng.randrange(7)))))
    rows += [(1000 + i, rows[i][1]) for i in range(10)] + [(2000, None), (2001, ""), (2002, "a" * 99), (2003, "b" * 5000), (2004, "a" * 100),
                                                           (2005, "ab" * 300), (2006, "\0" * 150 + "z"), (2007, "q" + "\0" * 150)]
    rng.shuffle(rows)
    return rows


def run(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as starts", "2 as kept").repartition(5)
    return sorted((r.doc_id, r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_text(df).collect())


def test_equals_brute_force(spark):
    rows = make(1)
    want = brute_force(rows)
    assert sum(w[3] for w in want) > 10_000
    assert run(spark, rows) == want


def test_long_texts_in_parts():
    import pyarrow as pa
    rng = np.random.default_rng(0)
    text = bytes(rng.integers(97, 101, 5000, dtype=np.uint8)).decode()
    whole = [list(zip(*(x.tolist() for x in repeated_text._anchors(b.data, b.offsets)[1:3]))) for b, _ in repeated_text._pieces(pa.array([text]))]
    piece, repeated_text.PIECE = repeated_text.PIECE, 700
    try:
        parts = [(a + at, b + at) for b_, at in repeated_text._pieces(pa.array([text]))
                 for a, b in zip(*(x.tolist() for x in repeated_text._anchors(b_.data, b_.offsets)[1:3]))]
    finally:
        repeated_text.PIECE = piece
    starts = lambda spans: sorted(i for a, b in spans for i in range(a, b + 1))
    assert starts(parts) == starts(whole[0]) == list(range(4901))


def test_odd_ids_and_empty_table(spark):
    text = "a passage that is long enough to be found again when it is repeated in another row of the table, surely"
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text)], "doc_id bigint, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_text(docs).collect()) == [
        ("1", 0), ("1", 0), ("2", len(text)), ("None", 0), ("None", 0)]
    assert remove_repeated_text(docs.where(F.lit(False))).count() == 0


def test_merge_of_front_coded_runs():
    rng = random.Random(3)
    for n_runs in (1, 2, 3, 7, 16):
        runs = []
        for _ in range(n_runs):
            strings = sorted(bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(rng.randrange(40)))
            matrix = np.zeros((len(strings), 9), np.uint8)
            for row, s in zip(matrix, strings):
                row[:len(s)] = list(s)
            shared, more, rest = front_code(matrix, np.array([len(s) for s in strings], np.int64))
            assert decode(shared, more, rest) == strings
            runs.append((strings, shared.tolist()))
        out = [(runs[r][0][i], shared) for r, i, shared in merge_runs(runs)]
        assert [s for s, _ in out] == sorted(s for strings, _ in runs for s in strings)
        for (a, _), (b, shared) in zip(out, out[1:]):
            common = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared == common
