"""A commit log that tracks committed files, so interrupted jobs never expose partial writes."""

import json
import logging
from bisect import bisect_left

from pyspark.sql import SparkSession

from indexframe.storage import SharedPath

logger = logging.getLogger(__name__)


class CommitLog:
    """A folder of versioned JSON files, the latest of which holds the current state.

    A job writes its data to new folders first and then commits a state that references them.
    Assumes a single writer; committing on top of a stale version raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its state, or ``(0, {})`` if there are no commits.

        Versions are contiguous, so an exponential search finds the latest in O(log n) file checks.
        """

        def is_missing(version: int) -> bool:
            return not self._file(version).is_file()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return version, json.loads(self._file(version).read_text()) if version else {}

    def commit(self, version: int, state: dict) -> None:
        """Commit ``state`` as ``version``, making it the current state."""
        self._file(version).create_text(json.dumps(state, indent=1))
        logger.info("Made commit %d in %s", version, self._folder)

    def _file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{version:010d}.json")
