from itertools import permutations

from ridgeline.llm.filter_audit import audit_filters, audit_text_filters

SPACES = " \t\n\x0b\f\r"


def words_of(text):
    for c in SPACES:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def failed(row, rows):
    text = row[1] or ""
    words = words_of(text)
    return {name for name, fault in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": row[0] is not None and any(o[0] is not None and o[0] < row[0] and (o[1] or "") == text for o in rows)}.items() if fault}


def brute_force(rows, labels):
    marks = lambda row, at: any(label[0] == row[0] and label[at] == 1 for label in labels)
    every = [(row[2] or "", failed(row, rows), marks(row, 1), marks(row, 2)) for row in rows]
    out, shares = {}, {}
    for part in {e[0] for e in every}:
        here = [e for e in every if e[0] == part]
        for order in permutations("ABCDE"):
            left = here
            for step, f in enumerate(order, 1):
                gone = [e for e in left if f in e[1]]
                left = [e for e in left if f not in e[1]]
                shares[part, f] = shares.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in e[1] for e in here) - len(gone), sum(e[1] == {f} for e in here),
                    sum(e[2] for e in gone), sum(e[3] for e in gone))
    return {k: v + (shares[k[0], k[1][k[2] - 1]],) for k, v in out.items()}


def test_audit_equals_applying_the_filters(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [long, long + " #", "SHOUT " * 60, "too short", None, "", "a b " * 40, long + "\x0bPlain Text", long.upper(), "100 % \U0001f600"]
    rows = [(None if i == 33 else i // 2 if i > 50 else i, texts[i * i % 10], [None, "", "web", "books"][i % 4]) for i in range(70)]
    labels = [(i, (i % 3 == 0) + 0 if i % 5 else None, i % 2) for i in range(0, 60, 2)] + [(4, 1, 1), (4, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 as faults", "'x' as part", "2 as content")
    got = audit_text_filters(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert len(found) == 3 * 120 * 5
    assert found == brute_force(rows, labels)


def test_other_filters_and_empty_tables(spark):
    sets = spark.createDataFrame([("a", 3, 1), ("a", 1, None), (None, 0, 0)], "part string, failed int, mark int")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(sets, "part", "failed", "XY", {"lost": "mark"}).collect()}
    assert rows["a", "XY", 1] == (0, 2, 0, 1, 1, 3) and rows["a", "YX", 2] == (0, 1, 1, 1, 0, 3)
    assert rows["", "XY", 2] == (1, 0, 0, 0, 0, 0)
    assert audit_filters(sets.limit(0), "part", "failed", "XY", {}).count() == 0
