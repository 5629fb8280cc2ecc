"""Stage status tracking and retries, used to resume interrupted runs."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from skyledger.functions.times import utc_now
from skyledger.sources import files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for failed stages, with capped exponential backoff."""

    retries: int = 3
    first_pause: timedelta = timedelta(seconds=5)
    longest_pause: timedelta = timedelta(minutes=30)

    def pause_after(self, attempt: int) -> timedelta:
        """Return the backoff delay after the given failed ``attempt`` (1-based)."""
        return min(self.first_pause * 2 ** (attempt - 1), self.longest_pause)


class InvalidInputError(ValueError):
    """Raised when a stage rejects its input. Not retried, since the result would be the same."""


class RunFailedError(RuntimeError):
    """Base error for a run in which some or all input failed at ``stage``."""

    def __init__(self, stage: str, message: str):
        super().__init__(message)
        self.stage = stage


class StageFailedError(RunFailedError):
    """Raised when a stage fails its final attempt. The original error is chained as ``__cause__``."""

    def __init__(self, stage: str, attempts: int, error: Exception):
        super().__init__(stage, f"stage {stage} failed {attempts} times: {error}")


class PollsFailedError(RunFailedError):
    """A stage rejected ``count`` polls for the same ``reason``. ``layers.get_rejected_snapshots`` lists them all."""

    def __init__(self, stage: str, reason: str, count: int, first_id: int):
        suffix = f" and {count - 1} more" if count > 1 else ""
        super().__init__(stage, f"poll {first_id}{suffix} failed at {stage}: {reason}")
        self.reason = reason
        self.count = count
        self.first_id = first_id


FailureHandler = Callable[[RunFailedError], None]


def report_failure(failure: RunFailedError, handler: FailureHandler | None) -> None:
    """Pass ``failure`` to ``handler``, or log it if none is set. Handler errors are logged so they cannot mask it."""
    if handler is None:
        logger.warning("%s, and no failure callback is set", failure)
        return
    try:
        handler(failure)
    except Exception:
        logger.exception("%s, and the failure callback itself failed", failure)


class RunLog:
    """Tracks each stage's ``status`` (``running``, ``failed`` or ``done``) in its own JSON file.

    A stage is marked done only after all its output is written. Until then, any output in the layer
    is treated as a partial write and is overwritten on the next attempt.
    """

    def __init__(self, spark: SparkSession, folder: str, retry_policy: RetryPolicy):
        self._spark = spark
        self._folder = folder
        self._retry = retry_policy

    def entry(self, stage: str) -> dict:
        """Return the stage's log entry, or an empty dict if it never started."""
        return files.read_json(self._spark, f"{self._folder}/{stage}.json") or {}

    def is_done(self, stage: str) -> bool:
        """Return whether the stage completed successfully."""
        return self.entry(stage).get("status") == "done"

    def run(self, stage: str, stage_fn: Callable[[], dict | None]) -> None:
        """Call ``stage_fn`` with retries and record the stage's status and result."""
        for attempt in range(1, self._retry.retries + 2):
            self._record(stage, "running", attempt)
            try:
                result = stage_fn()
            except Exception as error:
                self._record(
                    stage, "failed", attempt, error=f"{type(error).__name__}: {error}"
                )
                if attempt > self._retry.retries or isinstance(
                    error, InvalidInputError
                ):
                    raise StageFailedError(stage, attempt, error) from error
                logger.warning(
                    "stage %s failed on attempt %d and will be retried: %s",
                    stage,
                    attempt,
                    error,
                )
                time.sleep(self._retry.pause_after(attempt).total_seconds())
            else:
                self._record(stage, "done", attempt, result=result)
                return

    def _record(self, stage: str, status: str, attempt: int, **details: object) -> None:
        entry = {
            "stage": stage,
            "status": status,
            "attempt": attempt,
            "at": utc_now().isoformat(),
            **details,
        }
        files.write_text(self._spark, f"{self._folder}/{stage}.json", json.dumps(entry))
