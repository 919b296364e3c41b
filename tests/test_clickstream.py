"""Batch clickstream jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from shoplake.plans import clickstream as cs
from tests.compare import assert_same, duck_rows, spark_rows

CASES = [
    (cs.decode_click_events, cs.DECODED_CLICK_EVENTS_SQL),
    (cs.click_rejects, cs.CLICK_REJECTS_SQL),
    (cs.session_summary, cs.SESSION_SUMMARY_SQL),
    (cs.session_summary_arrival_order, cs.SESSION_SUMMARY_ARRIVAL_ORDER_SQL),
    (cs.session_counts, cs.SESSION_COUNTS_SQL),
    (cs.bot_sessions, cs.BOT_SESSIONS_SQL),
    (cs.distinct_click_events, cs.DISTINCT_CLICK_EVENTS_SQL),
    (cs.session_gap_sessions, cs.SESSION_GAP_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert assert_same(job(spark, sf_dir), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_active_sessions_within_error_bound(spark, sf_dir, duck):
    _, est = spark_rows(cs.active_sessions_approx(spark, sf_dir))
    _, exact = duck_rows(duck, cs.ACTIVE_SESSIONS_EXACT_SQL)
    assert [r[0] for r in est] == [r[0] for r in exact]
    errors = [abs(a[1] - b[1]) / b[1] for a, b in zip(est, exact)]
    assert max(errors) <= 0.15
    assert sorted(errors)[int(0.95 * (len(errors) - 1))] <= 0.05
