"""Retention cleanup for the superseded output of a long-running job.

Only folders written by the current process are deleted. Output from earlier runs or other writers
is never touched; it is listed for the platform's own retention process instead.
"""

import threading
import time
from collections import deque

from pyspark.sql import SparkSession

from countywise.storage.files import Location

RETENTION_SETTING = "spark.countywise.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 6 * 3600

_lock = threading.Lock()
_written: set[str] = set()
_replaced: deque[tuple[float, str]] = deque()


def mark_written(name: str) -> None:
    """Register a folder created by this process under its unique name."""
    _written.add(name)


def mark_replaced(parent: Location, name: str) -> None:
    """Start a folder's retention period if this process created it."""
    with _lock:
        if name in _written:
            _written.remove(name)
            _replaced.append((time.monotonic(), f"{parent.uri}/{name}"))


def remove_expired(spark: SparkSession) -> None:
    """Delete replaced folders past the retention period, when no reader should still scan them."""
    if not _replaced:
        return
    retention_seconds = float(
        spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
    )
    with _lock:
        while _replaced and time.monotonic() - _replaced[0][0] >= retention_seconds:
            Location(spark, _replaced.popleft()[1]).remove()
