import csv
import datetime
import glob
import math
import re

import pytest
from pyspark.sql import functions as F
from ridgeline.sources import sinks
from oracle import duck

EPOCH = datetime.datetime(1970, 1, 1)


def brute_typed(rows):
    """Independent parse with Python's csv module: {line_id: typed tuple}."""
    header = min(rows, key=lambda r: (r[1], r[2]))[3]
    out = {}
    for lid, sf, ln, line in rows:
        if line == header or line == "":
            continue
        f = next(csv.reader([line]))
        if len(f) != 8:
            continue
        try:
            v = float(f[4])
        except ValueError:
            continue
        b = f[6]
        if b == "":
            bat = None
        elif re.fullmatch(r"[+-]?[0-9]+", b):
            bat = int(b)
        else:
            continue
        t = f[7]
        if re.fullmatch(r"[0-9]{13}", t):
            ts = EPOCH + datetime.timedelta(milliseconds=int(t))
        elif re.fullmatch(r"[0-9]{10}", t):
            ts = EPOCH + datetime.timedelta(seconds=int(t))
        else:
            try:
                ts = datetime.datetime.fromisoformat(t.replace("Z", "+00:00"))
            except ValueError:
                continue
            if ts.tzinfo is not None:
                ts = ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        c = f[2].strip().upper() or None
        out[lid] = dict(line_id=lid, source_file=sf, line_no=ln, line=line, station_id=f[0],
                        station_name=f[1], country=c, sensor=f[3], value=v, unit=f[5],
                        battery_pct=bat, recorded_at=ts)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def reading_case(request, data_root, spark):
    d = f"{data_root}/{request.param}"
    rows = [tuple(r) for r in duck(d).execute(
        "SELECT line_id, source_file, line_no, line FROM reading_lines").fetchall()]
    return d, rows, brute_typed(rows)


def test_rows_reach_the_single_writer_compressed_and_in_order(spark):
    rows = (spark.range(1, 25001).withColumn("at", F.timestamp_seconds(F.col("id") * 7))
            .select(F.col("id").alias("pos"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("made-up station,DE,"), F.col("id"))).alias("line"), "at"))
    runs = sinks.packed_runs(rows.orderBy(F.xxhash64("pos"))).agg(F.count("run"), F.sum(F.length("rows"))).first()
    assert runs[0] == 3 and runs[1] < 25000 * 10
    whole = sinks.in_one_partition(rows.orderBy(F.xxhash64("pos")), run_rows=4000)
    assert whole.schema == rows.schema and whole.rdd.getNumPartitions() == 1
    assert whole.collect() == rows.orderBy("pos").collect()


def test_one_text_file_is_written_from_compressed_runs(spark, tmp_dir, monkeypatch):
    packed, pack = [], sinks.packed_runs
    monkeypatch.setattr(sinks, "packed_runs", lambda *args: packed.append(args[1]) or pack(*args))
    lines = spark.range(23000).select(F.col("id").alias("pos"), F.concat(F.lit("é,"), F.col("id") % 7, F.lit("\r")).alias("line"))
    sinks.write_ordered_text(lines.orderBy(F.xxhash64("pos")), f"{tmp_dir}/sorted")
    [path] = glob.glob(f"{tmp_dir}/sorted/part-*")
    with open(path, "rb") as f:
        assert f.read() == "".join(f"é,{i % 7}\r\n" for i in range(23000)).encode()
    assert packed == ["pos"]


def test_the_text_writer_reads_no_line_numbers(spark, tmp_dir, monkeypatch):
    read, unpack = [], sinks.in_one_partition
    monkeypatch.setattr(sinks, "in_one_partition", lambda *args, **kw: read.append(unpack(*args, **kw)) or read[0])
    lines = spark.range(12000).select(F.col("id").alias("pos"), F.concat(F.lit("made-up,"), F.xxhash64("id")).alias("line"))
    sinks.write_ordered_text(lines.orderBy(F.xxhash64("pos")), f"{tmp_dir}/sorted")
    assert read[0].columns == ["line"]
    assert [r.line for r in read[0].collect()] == [r.line for r in lines.orderBy("pos").collect()]
