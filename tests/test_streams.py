"""Stream jobs equal their batch results, over several batches and across restarts."""

import os
from datetime import datetime, timezone

import pytest
from tallyflow.plans import events as E
from tallyflow.plans import messages as M
from tallyflow.plans import store as ST
from tallyflow.plans import streams as S
from tallyflow.session import fresh_path, path_exists, work_scope
from tests.oracle import assert_same, canonical, duck
from tests.streams_input import arrival_files

GLOBAL_SQL = "SELECT line_id, CAST(sum(qty) AS BIGINT) AS total FROM production_events GROUP BY line_id"

CASES = [
    ("totals_cube_stream", E.TOTALS_CUBE_SQL),
    ("window_global", GLOBAL_SQL),
    ("event_time_window_job", E.WINDOW_EVENT_TIME_SQL),
    ("window_drain", E.WINDOW_EVENT_TIME_SQL),
    ("processing_time_window_job", E.WINDOW_PROCESSING_TIME_SQL),
    ("topic_ingest_job", M.TOPIC_INGEST_SQL),
]

STORE_CASES = [
    ("line_totals_stream", ST.SINK_LINE_TOTALS_SQL),
    ("product_totals_stream", ST.SINK_PRODUCT_TOTALS_SQL),
    ("keyed_upsert_stream", ST.KEYED_UPSERT_SQL),
]


def _without_new_ids(rows, max_doc):
    """Store rows with the ids of added records blanked: any new id will do."""
    return canonical([(r[0] if r[0] <= max_doc else None, *r[1:]) for r in rows])


@pytest.fixture(scope="module")
def arriving(small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("arriving"))
    arrival_files(small_dir, folder, pieces=5)
    return folder


@pytest.mark.parametrize("name,sql", CASES)
def test_stream_equals_batch(spark, small_dir, arriving, name, sql):
    assert_same(getattr(S, name)(spark, arriving), duck(small_dir), sql)


@pytest.mark.parametrize("name,sql", STORE_CASES)
def test_store_stream_equals_batch(spark, small_dir, arriving, name, sql):
    max_doc = duck(small_dir).execute("SELECT max(doc_id) FROM statistic_data").fetchone()[0]
    got = getattr(S, name)(spark, arriving).collect()
    want = duck(small_dir).execute(sql).fetchall()
    assert _without_new_ids(got, max_doc) == _without_new_ids(want, max_doc)


def test_running_totals_job_store(spark, small_dir, arriving):
    rows = S.running_totals_job(spark, arriving).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.line_id, r.product_id), []).append(r.total)
    con = duck(small_dir)
    lines = con.execute("SELECT line_id, CAST(sum(qty) AS BIGINT) FROM production_events "
                        "WHERE line_id IS NOT NULL GROUP BY 1").fetchall()
    products = con.execute("SELECT product_id, CAST(sum(qty) AS BIGINT) FROM production_events "
                           "WHERE product_id IS NOT NULL GROUP BY 1").fetchall()
    for line, total in lines:
        assert total in by_key[(line, None)]
    for product, total in products:
        assert total in by_key[(None, product)]


def test_stream_reads_tables_stored_as_folders(spark, small_dir, tmp_path):
    folder = str(tmp_path / "parts")
    spark.read.parquet(f"{small_dir}/production_events.parquet").repartition(3).write.parquet(
        f"{folder}/production_events.parquet")
    want = canonical(S.event_time_window_job(spark, small_dir).collect())
    assert want and canonical(S.event_time_window_job(spark, folder).collect()) == want


def test_missing_stream_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        S.event_stream(spark, str(tmp_path))


def test_scope_removes_only_its_own_folders(spark):
    outside = fresh_path(spark, "outside")
    spark.range(3).write.parquet(outside)
    with work_scope(spark):
        inside = fresh_path(spark, "inside")
        spark.range(3).write.parquet(inside)
    assert path_exists(spark, outside) and not path_exists(spark, inside)
