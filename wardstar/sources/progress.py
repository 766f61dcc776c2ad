"""Durable progress tracking for long-running jobs, so that a restart can skip completed steps."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

from wardstar.sources import filesystem

_STARTED = "started"
_FINISHED = "finished"


def compute_fingerprint(inputs: Iterable[object]) -> str:
    """Return a short hash of `inputs` that is safe to use in a file name."""
    return hashlib.sha256(repr(list(inputs)).encode()).hexdigest()[:16]


class JobProgress:
    """Tracks a job's latest attempt using empty marker files in its output directory.

    An attempt spans all runs on the same input until one of them finishes. Markers are named
    `attempt-NUMBER-INPUT/run-NUMBER.STEP` and are created only after the step's output is written.
    Partial output from an interrupted run therefore has no marker and is rewritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str, job: str):
        self._spark = spark
        self._folder = f"{output_dir}/_progress/{job}"
        self._attempt = max(
            filesystem.glob(spark, f"{self._folder}/attempt-*"), default=None
        )
        self._run = 0

    def begin(self, inputs: Iterable[object] = ()) -> None:
        """Start a run, resuming an unfinished attempt only if `inputs` are unchanged."""
        fingerprint = compute_fingerprint(inputs)
        if (
            not self._attempt
            or not self._attempt.endswith(fingerprint)
            or self.is_finished()
        ):
            attempt_number = (
                int(self._attempt.split("-")[-2]) + 1 if self._attempt else 1
            )
            self._attempt = f"{self._folder}/attempt-{attempt_number:09d}-{fingerprint}"
        self._run = self._markers().get(_STARTED, 0) + 1
        self.record(_STARTED)

    def record(self, step: str) -> None:
        """Mark `step` as completed by the current run."""
        filesystem.touch(self._spark, f"{self._attempt}/run-{self._run:06d}.{step}")

    def finish(self) -> None:
        """Mark the attempt as finished, so that the next run starts from the beginning."""
        self.record(_FINISHED)

    def is_finished(self) -> bool:
        """Return whether the latest attempt finished."""
        return _FINISHED in self._markers()

    def finished_on(self, inputs: Iterable[object]) -> bool:
        """Return whether the latest attempt finished and was started with the same `inputs`."""
        return self.is_finished() and self._attempt.endswith(
            compute_fingerprint(inputs)
        )

    def completed(self) -> dict[str, int]:
        """Map each completed step of the latest attempt to the number of the run that completed it."""
        markers = self._markers()
        return {
            step: run
            for step, run in markers.items()
            if step not in (_STARTED, _FINISHED)
        }

    def _markers(self) -> dict[str, int]:
        paths = (
            filesystem.glob(self._spark, f"{self._attempt}/run-*")
            if self._attempt
            else []
        )
        matches = (re.search(r"run-(\d+)\.(\w+)$", path) for path in paths)
        return {match[2]: int(match[1]) for match in matches}
