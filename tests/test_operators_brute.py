"""Operators without SQL formulations, checked against brute-force versions on built rows."""

from __future__ import annotations

import datetime as dt
import gzip
import math
import random

import pytest

from sensorlag.operators import align, stations, upsert
from sensorlag.operators.runs import null_runs
from sensorlag.sources import archives

T0 = dt.datetime(2013, 1, 1)


def test_null_runs_match_brute_force(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for key in ["hot", "a", "b"]:
        n = 300 if key == "hot" else rng.randint(1, 30)
        t = T0
        seq = []
        for i in range(n):
            t += dt.timedelta(minutes=rng.choice([0, 30, 60, 600, 2000]))
            v = None if rng.random() < 0.5 else 1
            seq.append((t, "f", i, v))
            rows.append((key, t, "f", i, v))
        seq.sort()
        run = None
        for t_, f, i, v in seq + [(None, None, None, 1)]:
            if v is None:
                run = run or [key, (t_, f, i), None, 0]
                run[2] = t_
                run[3] += 1
            elif run:
                expected.append((run[0], run[1][2], run[1][0], run[2], run[3]))
                run = None
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, source_file string, line_no bigint, v int")
    for bucket in (1, 24):
        got = null_runs(df.repartition(4), ["key"], ["v"], bucket_hours=bucket).collect()
        got = sorted((r.key, r.start.line_no, r.start.ts, r.end.ts, r.length) for r in got)
        assert got == sorted(expected)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_neighbour_pairs_match_all_pairs(spark):
    rng = random.Random(5)
    pts = [(f"{i:06d}", rng.uniform(20, 50), rng.uniform(100, 130)) for i in range(150)]
    pts += [("900001", 89.95, 10.0), ("900002", 89.95, 170.0), ("900003", -0.01, 179.99), ("900004", 0.01, -179.99)]
    df = spark.createDataFrame(pts, "usaf string, latitude double, longitude double")
    got = {(r.usaf_a, r.usaf_b): r.distance_km for r in stations.pairs_within(df, 100.0).collect()}
    want = {}
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            lo, hi = sorted([a, b])
            d = _haversine(lo[1:], hi[1:])
            if d <= 100.0:
                want[(lo[0], hi[0])] = d
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(9)
    obs, tgt = [], []
    for i in range(400):
        sid = rng.choice(["S1", "S2", "S3"])
        t = T0 + dt.timedelta(minutes=10 * rng.randint(0, 600))
        obs.append((f"o{rng.randint(0, 3)}", i, sid, t, *[rng.randint(0, 9) for _ in range(6)], ""))
    for i in range(60):
        tgt.append(("a", i, rng.choice(["Town", "Other"]), T0 + dt.timedelta(hours=rng.randint(0, 100)), rng.randint(0, 99)))
    links = [("S1", "town"), ("S2", "town"), ("S3", "other")]
    ob = spark.createDataFrame(obs, "source_file string, line_no bigint, stationId string, ts timestamp_ntz, "
                                    "windDir int, windSpd int, cloudHigh int, visby int, temp int, dewpt int, remarks string")
    tg = spark.createDataFrame(tgt, "source_file string, line_no bigint, cityName string, ts timestamp_ntz, aqi int")
    ln = spark.createDataFrame(links, "stationId string, city string")
    got = {(r.aqi_line, r.stationId): (r.obs_ts, r.temp) for r in align.asof_observations(ob, tg, ln, 3).collect()}
    want = {}
    for _, tl, city, tts, _ in tgt:
        for sid, c in links:
            if c != city.lower():
                continue
            cands = [o for o in obs if o[2] == sid and tts - dt.timedelta(hours=3) <= o[3] <= tts]
            if cands:
                best = max(cands, key=lambda o: (o[3], o[0], o[1]))
                want[(tl, sid)] = (best[3], best[8])
    assert got == want


def test_upsert_equals_sequential_application_in_any_batching(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        landed = None if rng.random() < 0.2 else T0 + dt.timedelta(days=rng.randint(0, 5))
        f = f"file{rng.randint(0, 9)}"
        rows.append(("C" + str(rng.randint(0, 2)), T0 + dt.timedelta(hours=rng.randint(0, 20)),
                     None if rng.random() < 0.3 else rng.randint(0, 200), f, i, landed))
    # sequential application: files by landing (unknown first), then name; lines by number
    order = sorted(rows, key=lambda r: (r[5] is not None, r[5] or T0, r[3], r[4]))
    state = {}
    for city, ts, aqi, f, ln, _ in order:
        cur = state.get((city, ts))
        if cur is None or aqi is not None or cur[0] is None:
            state[(city, ts)] = (aqi, f, ln)
    schema = "cityName string, ts timestamp_ntz, aqi int, source_file string, line_no bigint, landed_at timestamp_ntz"
    df = spark.createDataFrame(rows, schema).withColumn(upsert.APPLY_ORDER, upsert.delivery_order())
    halves = df.randomSplit([0.5, 0.5], seed=1)
    merged = upsert.merge_readings(None, halves[1], ["cityName", "ts"], "aqi")
    merged = upsert.merge_readings(merged, halves[0], ["cityName", "ts"], "aqi")
    merged = upsert.merge_readings(merged, halves[1], ["cityName", "ts"], "aqi")  # replayed batch
    got = {(r.cityName, r.ts): (r.aqi, r.source_file, r.line_no) for r in merged.collect()}
    assert got == state


def test_archive_decoding_cases(spark):
    plain = b"a,b\nc,d\n"
    z = bytes.fromhex("1f9d90615888513086051905")
    good_gz = gzip.compress(plain)
    files = [
        ("t/x.csv", plain), ("t/y.csv.gz", good_gz), ("t/z.csv.Z", z),
        ("t/cut.csv.gz", good_gz[:-6]), ("t/bad.csv", b"\xff\xfe broken"), ("t/nonl.csv", b"a\nb"),
        ("t/empty.csv", b""), ("t/junk.csv.Z", b"\x1f\x9d\x90\xff\xff\xff"),
    ]
    df = spark.createDataFrame(files, "path string, content binary")
    decoded = archives.decode_archives(df)
    lines = {(r.path, r.line_no): r.line for r in archives.archive_lines(decoded).collect()}
    assert lines == {
        ("t/x.csv", 1): "a,b", ("t/x.csv", 2): "c,d", ("t/y.csv.gz", 1): "a,b", ("t/y.csv.gz", 2): "c,d",
        ("t/z.csv.Z", 1): "a,b", ("t/z.csv.Z", 2): "c,d", ("t/nonl.csv", 1): "a", ("t/nonl.csv", 2): "b",
    }
    failures = {(r.path, r.kind) for r in archives.archive_failures(decoded).collect()}
    assert failures == {("t/cut.csv.gz", "gz"), ("t/bad.csv", "plain"), ("t/junk.csv.Z", "Z")}


def test_delivered_lines_from_a_file_tree(spark, tmp_path):
    nested = tmp_path / "isd" / "2013"
    nested.mkdir(parents=True)
    (nested / "a.csv").write_bytes(b"x,1\ny,2\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"z,3\n"))
    (tmp_path / "c.csv.Z").write_bytes(bytes.fromhex("1f9d90615888513086051905"))
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"w,4\n")[:-5])
    before = {p.name: p.read_bytes() for p in tmp_path.rglob("*") if p.is_file()}
    got = {(r.source_file.rsplit("/", 1)[-1], r.line_no): r.line
           for r in archives.delivered_lines(spark, str(tmp_path)).collect()}
    assert got == {("a.csv", 1): "x,1", ("a.csv", 2): "y,2", ("b.csv.gz", 1): "z,3",
                   ("c.csv.Z", 1): "a,b", ("c.csv.Z", 2): "c,d"}
    after = {p.name: p.read_bytes() for p in tmp_path.rglob("*") if p.is_file()}
    assert before == after


def test_shortened_compress_streams_are_noticed():
    whole = bytes.fromhex("1f9d90615888513086051905")
    assert archives.unix_uncompress(whole) == b"a,b\nc,d\n"
    for size in (0, 2, 4, 7, 9):  # some lengths cannot be told from a complete, shorter stream
        with pytest.raises(ValueError):
            archives.unix_uncompress(whole[:size])


def test_archive_job_lists_what_it_cannot_read(spark, tmp_path):
    """Made-up archives: two whole ones, one cut short, one that is no archive at all."""
    import gzip

    from sensorlag.plans import archive_jobs

    whole = gzip.compress(b"a,b\nc,d\n" * 50)
    files = [("x/1.csv.gz", None, whole), ("x/2.csv", None, b"e\nf"), ("x/3.csv.gz", None, whole[:-12]), ("x/4.csv.Z", None, b"no archive")]
    spark.createDataFrame(files, "path string, modified_at timestamp, content binary").write.parquet(f"{tmp_path}/obs_archives.parquet")
    lines = archive_jobs.ingest_archives(spark, str(tmp_path), f"{tmp_path}/failures").collect()
    assert {(r.path, r.line_no): r.line for r in lines} == {
        **{("x/1.csv.gz", n): ("c,d", "a,b")[n % 2] for n in range(1, 101)}, ("x/2.csv", 1): "e", ("x/2.csv", 2): "f"}
    failed = {r.path for r in spark.read.parquet(f"{tmp_path}/failures").collect()}
    assert failed == {"x/3.csv.gz", "x/4.csv.Z"} == {r.path for r in archive_jobs.archive_read_failures(spark, str(tmp_path)).collect()}
