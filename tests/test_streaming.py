import datetime
import os

from pyspark.sql import functions as F

from ridgeline.operators.metric_log import winning_points
from ridgeline.sources.edges import parse_edge_lines
from ridgeline.streaming import jobs as J

LINES = "line_id BIGINT, source_file STRING, line_no INT, line STRING"


def write_part(spark, folder, name, rows, schema=LINES):
    """Make a file arrive in ``folder``: write it aside, then move it in atomically."""
    staging = os.path.join(os.path.dirname(folder), f"staging-{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    [part] = [f for f in os.listdir(staging) if f.startswith("part-")]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def web_rows(start, n):
    # Made-up edge lines for the test: comments and deliberately malformed lines mixed in.
    rows = []
    for i in range(start, start + n):
        text = "# comment" if i % 11 == 0 else ("bad line" if i % 13 == 0 else f"{i % 7}\t{i % 5}")
        rows.append((i, "g.txt", i, text))
    return rows


def test_edges_exactly_once_across_restarts(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    run = J.StreamRun(checkpoint=os.path.join(tmp_dir, "ck"), sink=os.path.join(tmp_dir, "out"),
                      max_files_per_trigger=1)
    write_part(spark, src, "p0", web_rows(1, 40))
    write_part(spark, src, "p1", web_rows(41, 40))
    J.ingest_web_edges(spark, src, run)
    J.ingest_web_edges(spark, src, run)              # restart with nothing new: no copies
    write_part(spark, src, "p2", web_rows(81, 40))
    J.ingest_web_edges(spark, src, run)
    got = J.read_batches(spark, f"{run.sink}/edges", J.EDGE_SCHEMA)
    allrows = spark.createDataFrame(web_rows(1, 120), LINES)
    want = parse_edge_lines(allrows, "web", on_malformed="drop").edges
    assert got.count() == want.count()
    assert got.groupBy("line_id").count().where("count > 1").count() == 0
    assert got.exceptAll(want).count() == 0
    bad = J.read_batches(spark, f"{run.sink}/quarantine", J.QUARANTINE_SCHEMA)
    assert bad.count() == sum(1 for i in range(1, 121) if i % 11 and i % 13 == 0)


def test_running_in_degree_over_batches(spark, tmp_dir):
    # Made-up lines for the test, some deliberately malformed.
    src = os.path.join(tmp_dir, "in")
    run = J.StreamRun(checkpoint=os.path.join(tmp_dir, "ck"), sink=os.path.join(tmp_dir, "out"),
                      max_files_per_trigger=1)
    texts = ["A\tHub", "B\tHub", "C\thub", "A\tFile:x", "no tab", "B\tCategory:Z", "C\tB"]
    rows = [(i + 1, "l.tsv", i + 1, texts[i % len(texts)]) for i in range(60)]
    write_part(spark, src, "p0", rows[:25])
    J.running_in_degree(spark, src, run)
    first = J.in_degree_table(spark, run.sink)
    write_part(spark, src, "p1", rows[25:])
    J.running_in_degree(spark, src, run)
    got = {r.node: r.in_degree for r in J.in_degree_table(spark, run.sink).collect()}
    want = {}
    for _, _, _, t in rows:
        if "\t" in t:
            dst = t.lower().split("\t")[1]
            if ":" not in dst or dst.startswith("category:"):
                want[dst] = want.get(dst, 0) + 1
    assert got == want
    assert 0 < sum(r.in_degree for r in first.collect()) < sum(want.values())      # a table of its own per batch


def test_dedupe_keeps_first_copy(spark, tmp_dir):
    # Made-up CSV lines for the test, with repeats, blanks and header copies.
    src = os.path.join(tmp_dir, "in")
    run = J.StreamRun(checkpoint=os.path.join(tmp_dir, "ck"), sink=os.path.join(tmp_dir, "out"),
                      max_files_per_trigger=1)
    header = "h1,h2,h3"
    texts = [header, "a,b,c", "", "a,b,c", "x,y,z", header, "a,b,c", "q,r,s"]
    rows = [(i + 1, "r.csv", i + 1, texts[i]) for i in range(len(texts))]
    write_part(spark, src, "p0", rows[:4])
    write_part(spark, src, "p1", rows[4:])
    J.dedupe_lines(spark, src, header, run)
    write_part(spark, src, "p2", [(9, "r.csv", 9, "a,b,c"), (10, "r.csv", 10, "n,e,w"), (11, "r.csv", 11, "n,e,w")])
    J.dedupe_lines(spark, src, header, run)
    got = sorted(tuple(r) for r in J.read_batches(spark, f"{run.sink}/lines", "line_id BIGINT, line STRING").collect())
    assert got == [(2, "a,b,c"), (5, "x,y,z"), (8, "q,r,s"), (10, "n,e,w")]


def test_hours_close_once_and_later_readings_are_corrections(spark, tmp_dir):
    # Made-up readings for the test: ten days, one file a day, and some that arrive very late.
    src = os.path.join(tmp_dir, "in")
    run = J.StreamRun(checkpoint=os.path.join(tmp_dir, "ck"), sink=os.path.join(tmp_dir, "out"),
                      max_files_per_trigger=1)
    header = "station_id,station_name,country,sensor,value,unit,battery_pct,recorded_at"
    base, day = 1772323200000, 86_400_000
    texts = [f"S{i},N,{['de', ' FR', ''][i % 3]},t,1.0,C,5,{base + i * day // 9}" for i in range(90)]
    texts[60] = f"S9,N,DE,t,1.0,C,5,{base}"                   # six days late: its hour has closed
    texts[61] = f"S9,N,SE,t,1.0,C,5,{base + 5 * day}"         # one day late: its hour is open
    rows = [(i + 1, "r.csv", i + 1, t) for i, t in enumerate(texts)]

    def counts(df):
        return {(r.country, r.window_start): r.readings for r in df.collect()}

    for stop in (45, 90):                                     # stop and start again half-way
        for lo in range(stop - 45, stop, 9):
            write_part(spark, src, f"p{lo}", rows[lo:lo + 9])
            if lo % 2 == 0:
                J.hourly_country_counts(spark, src, header, run)
        J.hourly_country_counts(spark, src, header, run)
        want = {}
        for t in texts[:stop]:
            f = t.split(",")
            ts = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=int(f[7]))
            key = (f[2].strip().upper() or None, ts.replace(minute=0, second=0, microsecond=0))
            want[key] = want.get(key, 0) + 1
        assert counts(J.hourly_table(spark, run.sink)) == want
    closed = J.read_batches(spark, f"{run.sink}/closed", J.HOURLY_SCHEMA)
    assert closed.count() == closed.select("country", "window_start").distinct().count() > 0
    start = datetime.datetime(2026, 3, 1)
    assert counts(J.read_batches(spark, f"{run.sink}/corrections", J.HOURLY_SCHEMA)) == {("DE", start): 1}
    opened = J.read_version(spark, run.sink, "open", J.HOURLY_SCHEMA)
    assert opened.count() + closed.count() == len(want)


def test_metrics_stream_equals_merge(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    run = J.StreamRun(checkpoint=os.path.join(tmp_dir, "ck"), sink=os.path.join(tmp_dir, "out"),
                      max_files_per_trigger=1)
    schema = ("run_name STRING, setting_id BIGINT, worker INT, step BIGINT, epoch INT, metric STRING, "
              "value DOUBLE, logged_at TIMESTAMP")
    t0 = datetime.datetime(2026, 3, 1)
    rows = []
    for i in range(60):
        step = i % 20
        rows.append(("r1", 1, 0, step, 0, "loss", float(i), t0 + datetime.timedelta(seconds=i)))
    rows.append(("r1", 1, 0, 3, 0, "loss", float("nan"), t0 + datetime.timedelta(seconds=59)))
    rows.append(rows[5])
    write_part(spark, src, "p0", rows[:30], schema)
    write_part(spark, src, "p1", rows[30:], schema)
    J.ingest_metrics(spark, src, run)
    J.ingest_metrics(spark, src, run)
    got = J.metrics_table(spark, run.sink)
    want = winning_points(spark.createDataFrame(rows, schema))
    assert got.count() == want.count() == 20
    key = ["run_name", "worker", "step", "metric"]
    diff = got.join(want.select(*key, F.col("value").alias("v")), key) \
        .where(~F.col("value").eqNullSafe(F.col("v")))
    assert diff.count() == 0
