"""The audit jobs against their SQL, on ordinary and on odd tables, and on a small log of known faults."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from tallyflow.operators import audits as A
from tallyflow.plans import audits
from tallyflow.schemas import EVENTS
from tests.conftest import data_root
from tests.oracle import assert_same, duck

JOBS = [
    (audits.line_stoppages_job, audits.LINE_STOPPAGES_SQL),
    (audits.qty_quarantine_job, audits.QTY_QUARANTINE_SQL),
    (audits.id_spellings_job, audits.ID_SPELLINGS_SQL),
    (audits.watermark_delay_job, audits.WATERMARK_DELAY_SQL),
]
START = datetime(2026, 2, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert_same(job(spark, path), duck(path), sql)


def _log(spark, rows):
    """Events at whole minutes: (minute, line, product, qty)."""
    at = [START + timedelta(minutes=m) for m, *_ in rows]
    return spark.createDataFrame([(i, t, t, product, line, qty) for i, (t, (_, line, product, qty)) in enumerate(zip(at, rows))],
                                 EVENTS)


def test_stoppages(spark):
    log = _log(spark, [(0, "L1", "P", 1), (5, "L1", "P", 0), (11, "L1", "P", 2), (21, "L1", "P", 1), (30, "L2", "P", 1),
                       (31, "L1", "P", 1), (40, None, "P", 1)])
    got = {(r.line_id, r.stopped_at.minute, r.resumed_at and r.resumed_at.minute) for r in A.line_stoppages(log).collect()}
    assert got == {("L1", 0, 11)}       # ten minutes exactly, as from 11 to 21 and from 30 to 40, aren't too long


def test_every_event_is_clean_or_quarantined(spark, scratch):
    log = _log(spark, [(i, "L1", "P", q) for i, q in enumerate([10, 11, 12, 13, 14, None, 900, -500])])
    clean, odd = A.quarantine_quantities(log.unionByName(log), os.path.join(scratch, "split"))
    assert sorted(r.qty for r in odd.collect()) == [-500, 900]
    assert sorted(r.seq for r in clean.collect()) == [0, 1, 2, 3, 4, 5]


def test_empty_log(spark, scratch):
    log = spark.createDataFrame([], EVENTS)
    assert A.line_stoppages(log).collect() == [] == A.id_spellings(log).collect()
    assert [(r.delay_ms, r.late_rows, r.late_qty) for r in A.watermark_delays(log, 5_000).collect()] == [(0, 0, None)] * 4


def test_one_products_events_are_judged_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(A, "EVENTS_PER_TASK", 100, raising=False)
    log = spark.range(1000).selectExpr("id AS seq", "timestamp_seconds(id) AS ts", "timestamp_seconds(id) AS arrival_ts",
                                       "CAST(NULL AS STRING) AS product_id", "'L' AS line_id",
                                       "CAST(if(id = 7, 900, id % 5) AS INT) AS qty")
    clean, odd = A.quarantine_quantities(log, f"{scratch}/quantities")
    assert [r.seq for r in odd.collect()] == [7] and clean.count() == 999
    files = clean.groupBy("_metadata.file_path").count().collect()
    assert max(r["count"] for r in files) <= 500
