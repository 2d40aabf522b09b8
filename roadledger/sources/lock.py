"""A lease-based file lock that allows one writer per folder."""

import json
import logging
import os
import platform
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JError

from roadledger.sources.folder import Folder, format_numbered_name

_log = logging.getLogger(__name__)

# An active run renews its lock several times per lease, so only the lock of a killed run expires.
DEFAULT_LEASE = timedelta(minutes=5)
RENEWAL_INTERVAL = timedelta(seconds=30)

# URI schemes of object stores, which lack settable modification times or a rename that fails if its target exists.
OBJECT_STORES = (
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "abfs",
    "abfss",
    "oss",
    "cos",
    "swift",
)

_LOCKS = "_locks"


class StoreBusyError(RuntimeError):
    """Another run is writing to the store."""


class Lock:
    """A lock file held by the current run."""

    def __init__(self, folder: Folder, name: str):
        self._folder, self._name = folder, name
        self._renewed = time.monotonic()

    @property
    def has_lapsed(self) -> bool:
        """Whether the lease has expired, allowing another run to acquire the lock."""
        return time.monotonic() - self._renewed > DEFAULT_LEASE.total_seconds()

    def renew_until(self, stop_event: threading.Event) -> None:
        """Renew the lease until ``stop_event`` is set. Failed renewals are retried until the lease expires."""
        while (
            not stop_event.wait(RENEWAL_INTERVAL.total_seconds())
            and not self.has_lapsed
        ):
            try:
                self._folder.touch(self._name)
                self._renewed = time.monotonic()
            except Py4JError as error:
                _log.warning(
                    "Could not renew the lock on %s: %s", self._folder.uri, error
                )


@contextmanager
def exclusive(folder: Folder, lease: timedelta, wait: timedelta) -> Iterator[Lock]:
    """Hold the folder's lock for the duration of the block, waiting at most ``wait`` to acquire it."""
    if folder.uri.partition(":")[0] in OBJECT_STORES:
        _log.warning(
            "A lock cannot be relied on at %s. Let the scheduler keep runs from overlapping.",
            folder.uri,
        )
    deadline = time.monotonic() + wait.total_seconds()
    while not (name := _try_acquire(folder, lease)):
        if time.monotonic() >= deadline:
            raise StoreBusyError(
                f"Another run is writing to {folder.uri}. If it was killed, its lock lasts {lease}."
            )
        time.sleep(1)
    lock = Lock(folder, name)
    stop_event = threading.Event()
    renewal_thread = threading.Thread(
        target=lock.renew_until, args=[stop_event], daemon=True
    )
    renewal_thread.start()
    try:
        yield lock
    finally:
        stop_event.set()
        renewal_thread.join()
        folder.remove(name)


def _try_acquire(folder: Folder, lease: timedelta) -> str | None:
    """Create the next lock file and return its name, or None if another run holds the lock.

    A stale lock file belongs to another run, so it is superseded by an empty file rather than deleted.
    """
    latest = folder.newest(_LOCKS)
    sequence = latest.number + 1 if latest else 1
    if latest and latest.size:
        if datetime.now(UTC) - latest.modified < lease:
            return None
        folder.create(format_numbered_name(_LOCKS, sequence), "")
        sequence += 1
    lock_name = format_numbered_name(_LOCKS, sequence)
    owner = {"host": platform.node(), "process": os.getpid()}
    return lock_name if folder.create(lock_name, json.dumps(owner)) else None
