"""Event jobs against their SQL statements, on the 0.01 scale tables."""

import pytest

from tallyflow.plans import events as E
from tests.oracle import assert_same, duck

CASES = [
    ("totals_cube", None),
    ("totals_carry_first", None),
    ("running_by_line", "seq"),
    ("running_by_product", "seq"),
    ("running_by_pair", "seq"),
    ("running_overall", "seq"),
    ("running_totals_all", "seq"),
    ("late_events", "seq"),
    ("late_rows_by_line", None),
    ("window_event_time", None),
    ("product_windows", None),
    ("pair_windows", None),
    ("line_windows_hourly", None),
    ("window_from_source_start", None),
    ("window_report_lines", None),
    ("window_carry_first", None),
    ("window_keep_last", None),
    ("assign_event_time", "seq"),
    ("window_processing_time", None),
    ("window_session", None),
    ("report_lines", "seq"),
    ("window_report", None),
    ("sink_report", "seq"),
]

SQL_NAMES = {}


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


@pytest.mark.parametrize("name,copy_key", CASES)
def test_matches_sql(spark, mid_dir, con, name, copy_key):
    sql = getattr(E, SQL_NAMES.get(name, name.upper() + "_SQL"))
    assert_same(getattr(E, name)(spark, mid_dir), con, sql, copy_key)
