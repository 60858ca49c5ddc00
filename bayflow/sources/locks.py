"""Lease-based locking for single-writer directories."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from bayflow.sources.files import HadoopFileSystem

LEASE_SECONDS = 60

_held_locks: ContextVar[frozenset[str]] = ContextVar(
    "held_folders", default=frozenset()
)


class FolderLockedError(RuntimeError):
    """Raised when another job holds the directory's write lock."""


@contextmanager
def sole_writer(spark: SparkSession, folder: str) -> Iterator[None]:
    """Hold the write lock on ``folder`` for the duration of the block, or raise ``FolderLockedError``.

    The lock is reentrant within a thread. The holder renews its lease periodically, so a killed job's lock expires
    after ``LEASE_SECONDS``.
    """
    if folder in _held_locks.get():
        yield
        return
    fs = HadoopFileSystem(spark)
    lock_path = f"{folder}/_writer"
    stop_event = threading.Event()
    if not fs.create_new(lock_path) and fs.age_seconds(lock_path) < LEASE_SECONDS:
        raise FolderLockedError(
            f"Another job is writing to {folder}, or was killed less than {LEASE_SECONDS} seconds ago"
        )
    fs.write_text(lock_path, "")

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 4):
            fs.write_text(lock_path, "")

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    token = _held_locks.set(_held_locks.get() | {folder})
    heartbeat.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        _held_locks.reset(token)
        fs.remove_file(lock_path)
