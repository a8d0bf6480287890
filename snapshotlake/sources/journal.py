"""Checkpoint the completed steps of a run so that a restart can skip them."""

import json
import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from snapshotlake.sources.storage import Storage

log = logging.getLogger(__name__)


class StepJournal:
    """Tracks completed steps with marker files. Reuse the directory to resume a run.

    Use a new directory to rerun all steps.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark)
        self._folder = folder

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Run a step and return its result, or return the saved result if it already completed.

        The result must be JSON-serializable. Interrupted steps rerun, so they must be idempotent.
        """
        if self.has(step):
            log.info("step %s is already done", step)
            return json.loads(self._storage.read_marker(self._marker(step)))
        result = action()
        self._storage.write_marker(self._marker(step), json.dumps(result))
        return result

    def has(self, step: str) -> bool:
        """Return whether a step has completed."""
        return self._storage.exists(self._marker(step))

    def resumes(self, step: str) -> bool:
        """Mark a step as started and return whether it had already been started."""
        already_started = self.has(f"{step}-begun")
        if not already_started:
            self._storage.write_marker(self._marker(f"{step}-begun"))
        return already_started

    def _marker(self, step: str) -> str:
        return f"{self._folder}/_{step}.done"
