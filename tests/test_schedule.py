"""Tests that scheduled poll failures are reported individually. All payloads are synthetic."""

import pytest
from skyledger.plans.runs import PollsFailedError, report_failure
from tests.builders import payload, report, snapshots, values


def test_failure_without_handler_logs_warning(caplog):
    report_failure(PollsFailedError("gate", "null_key", 1, 7), None)
    [record] = caplog.records
    assert (
        record.levelname == "WARNING"
        and "poll 7 failed at gate: null_key" in record.getMessage()
    )
