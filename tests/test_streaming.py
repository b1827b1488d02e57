"""Streaming jobs: several micro-batches and a restart give the batch answer."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from gearbox.operators.clean import latest_per_key
from gearbox.sources.tables import SCHEMAS
from gearbox.streaming import jobs


def _claim(sk, ver, day, amt):
    ts = dt.datetime(2017, 1, 1) + dt.timedelta(days=day)
    return (sk, ver, ts, "W1", 7, dt.date(2016, 12, 1), 100, "10001", "P-1", 0, None, None,
            Decimal(amt), 1.0, "text", None)


def _write_parts(spark, folder, parts, schema):
    """Each part lands as one new file in the same folder, as an arriving extract would."""
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_claims_upsert_survives_restart_and_late_revisions(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src, log, ckpt = (os.path.join(root, x) for x in ("src", "log", "ckpt"))
    parts = [
        [_claim(1, 1, 0, "10.00"), _claim(2, 1, 0, "20.00"), _claim(2, 1, 0, "20.00")],
        [_claim(1, 3, 5, "13.00"), _claim(3, 1, 5, "30.00")],
        # a late revision 2 of claim 1 arrives after revision 3
        [_claim(1, 2, 9, "12.00"), _claim(3, 2, 9, "31.00")],
    ]
    _write_parts(spark, src, parts[:2], SCHEMAS["claims"])
    jobs.run_claims_upsert(spark, src, log, ckpt, files_per_trigger=1)
    first = {r.clm_sk: r.clm_version for r in jobs.current_table(spark, log).collect()}
    assert first == {1: 3, 2: 1, 3: 1}
    # restart with the same checkpoint after more files arrive
    _write_parts(spark, src, parts[2:], SCHEMAS["claims"])
    jobs.run_claims_upsert(spark, src, log, ckpt, files_per_trigger=1)
    got = {r.clm_sk: (r.clm_version, r.claim_amt) for r in jobs.current_table(spark, log).collect()}
    all_rows = spark.createDataFrame([r for p in parts for r in p], SCHEMAS["claims"])
    want = {r.clm_sk: (r.clm_version, r.claim_amt) for r in latest_per_key(all_rows, "clm_sk", "clm_version").collect()}
    assert got == want == {1: (3, Decimal("13.00")), 2: (1, Decimal("20.00")), 3: (2, Decimal("31.00"))}


def test_keyword_capture_restart_no_loss_no_repeat(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = (os.path.join(root, x) for x in ("src", "out", "ckpt"))
    t0 = dt.datetime(2017, 1, 1)
    # made-up feed messages for the test, one cut off mid-payload
    msgs = [
        (1, t0, '{"created_at": "2017-01-01T00:00:00Z", "text": "Airbag light and RECALL notice", "lang": "en", "repost": false, "make": "ORVANT"}'),
        (2, t0, '{"created_at": "2017-01-01T01:00:00Z", "text": "brake noise only", "lang": "en", "repost": false, "make": "ORVANT"}'),
        (3, t0, '{"created_at": "2017-01-01T02:00:00Z", "text": "fir'),
        (4, t0, '{"created_at": "2017-01-02T02:00:00Z", "text": "engine stall, then fire!", "lang": "en", "repost": true, "make": "MIREXA"}'),
        (5, t0, '{"created_at": "2017-01-02T03:00:00Z", "text": "firewall stalled brakes", "lang": "es", "repost": false, "make": "MIREXA"}'),
    ]
    schema = SCHEMAS["complaint_feed"]
    _write_parts(spark, src, [msgs[:2], msgs[2:3]], schema)
    jobs.run_keyword_capture(spark, src, out, ckpt, files_per_trigger=1)
    _write_parts(spark, src, [msgs[3:]], schema)
    jobs.run_keyword_capture(spark, src, out, ckpt, files_per_trigger=1)
    kept, skipped = jobs.captured(spark, out)
    got = {r.msg_id: r.matched for r in kept.collect()}
    assert got == {1: ["airbag", "recall"], 4: ["fire", "stall"], 5: ["brakes"]}
    assert skipped == 1


def test_stream_metrics_count_resent_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = (os.path.join(root, x) for x in ("src", "out", "ckpt"))
    t = dt.datetime(2017, 1, 1, 8)
    rows = [
        (1, "P", "L1", "temp_c", t, 20.0, t),
        (2, "P", "L1", "temp_c", t + dt.timedelta(minutes=1), 25.0, t),
        (3, "P", "L1", "temp_c", t, 20.0, t + dt.timedelta(hours=5)),  # re-sent copy
        (4, "P", "L1", "temp_c", t + dt.timedelta(minutes=1), 24.0, t + dt.timedelta(hours=6)),
        (5, "P", "L1", "temp_c", t + dt.timedelta(minutes=2), None, t + dt.timedelta(hours=6)),
    ]
    _write_parts(spark, src, [rows[:2], rows[2:]], SCHEMAS["plant_readings"])
    jobs.run_stream_metrics(spark, src, out, ckpt, files_per_trigger=1)
    r = jobs.latest_update(spark, out, jobs.PLANT_SERIES).collect()[0]
    assert (r.n, r.min_value, r.max_value, r.latest_value) == (3, 20.0, 25.0, 25.0)
