"""Keyed-store jobs: SQL statements, a sequential replay, and hand-made cases."""

import os
import random

import pytest

from tallyflow.operators import documents
from tallyflow.plans import store as S
from tallyflow.schemas import STORE
from tests.brute import replay
from tests.conftest import data_root
from tests.oracle import assert_same, canonical, duck

SQL_CASES = [
    ("keyed_upsert", "KEYED_UPSERT_SQL"),
    ("keyed_replace", "KEYED_REPLACE_SQL"),
    ("keyed_insert", "KEYED_INSERT_SQL"),
    ("keyed_lookup", "KEYED_LOOKUP_SQL"),
    ("rows_to_documents", "ROWS_TO_DOCUMENTS_SQL"),
    ("documents_to_rows", "DOCUMENTS_TO_ROWS_SQL"),
    ("line_totals_to_store", "SINK_LINE_TOTALS_SQL"),
    ("product_totals_to_store", "SINK_PRODUCT_TOTALS_SQL"),
    ("keyed_delete", "KEYED_DELETE_SQL"),
    ("serve_store_requests", "SERVE_STORE_REQUESTS_SQL"),
    ("store_history", "STORE_HISTORY_SQL"),
    ("store_reconcile_job", "STORE_RECONCILE_SQL"),
]


@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_matches_sql(spark, mid_dir, name, sql):
    assert_same(getattr(S, name)(spark, mid_dir), duck(mid_dir), getattr(S, sql))


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_requests_match_replay(spark, request, folder):
    path = request.getfixturevalue(folder)
    st, rq = S.store(spark, path), S.requests(spark, path)
    remaining, answers = replay(st.collect(), rq.collect())
    assert canonical(S.keyed_delete(spark, path).collect()) == canonical(remaining)
    assert canonical(S.serve_store_requests(spark, path).collect()) == canonical(answers)


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_documents_round_trip_odd_values(spark):
    st = _df(spark, [(1, " L 1 ", None, 9223372036854775807), (2, None, "产品\"1", None),
                     (3, "", "", -1)], STORE)
    back = documents.from_documents(documents.to_documents(st, extra={"x": 1}))
    assert canonical(back.collect()) == canonical(st.collect())
