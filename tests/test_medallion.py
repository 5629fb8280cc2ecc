"""Tests for the medallion pipeline: layers, reruns, failures and replays. The malformed payload is synthetic."""

from datetime import timedelta

import pytest
from skyledger.operators.cleaning import DEFAULT_RULES, CleaningRules
from skyledger.plans import layers
from skyledger.plans.runs import RetryPolicy, RunLog
from tests.builders import payload, report, snapshots, values

RESPONSE_BODIES = [
    payload(report("a"), report("b"), report("c", origin_country="Ébor")),
    "<html>503</html>",
    payload(report("a"), report("b", velocity=-1.0, baro_altitude=16_000.0)),
    payload(report("straggler", baro_altitude=None)),
    payload(report(velocity=999.0)),
]

EXPECTED_LOAD_AUDIT = [
    (1, "loaded", 3, 2, 1, 1),
    (2, "rejected", 0, 0, 0, 0),
    (3, "held", 2, 0, 0, 0),
    (4, "loaded", 1, 1, 1, 1),
    (5, "held", 0, 0, 0, 0),
]

NO_DELAY_RETRY_POLICY = RetryPolicy(first_pause=timedelta(0))


def test_stage_is_marked_done_after_successful_retry(spark, tmp_path):
    divisors = iter([0, 0, 4])
    run_log = RunLog(spark, str(tmp_path), NO_DELAY_RETRY_POLICY)
    run_log.run("stage", lambda: {"share": 1 / next(divisors)})
    assert run_log.is_done("stage")
    assert (run_log.entry("stage")["attempt"], run_log.entry("stage")["result"]) == (
        3,
        {"share": 0.25},
    )


def test_stage_with_truncated_log_entry_is_not_done(spark, tmp_path):
    (tmp_path / "stage.json").write_text('{"status": "done"')
    assert not RunLog(spark, str(tmp_path), NO_DELAY_RETRY_POLICY).is_done("stage")


def test_retry_policy_uses_capped_exponential_backoff():
    policy = RetryPolicy(first_pause=timedelta(minutes=5))
    assert [policy.pause_after(attempt).seconds // 60 for attempt in (1, 2, 3, 4)] == [
        5,
        10,
        20,
        30,
    ]
