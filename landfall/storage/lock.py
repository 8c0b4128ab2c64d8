"""A lease-based distributed lock that requires only a shared folder.

An application writes a claim file and then lists the folder. If it finds no other unexpired claim, it
holds the lock; otherwise it deletes its claim and retries. When two applications race, at least one sees
the other's claim, so this needs no atomic create or rename and also works on object stores. The holder
renews its lease periodically; a crashed application's claim is ignored once its lease expires.
"""

import logging
import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from landfall.storage.filesystem import FileSystem

LEASE_SECONDS = 120.0
ACQUIRE_TIMEOUT_SECONDS = 6 * 3600.0
RENEWALS_PER_LEASE = 6
MAX_BACKOFF_SECONDS = 10.0

_log = logging.getLogger(__name__)

# Keyed by folder: the locks this application holds, and the in-process locks that serialize its threads.
_held_locks: dict[str, "FolderLock"] = {}
_thread_locks: dict[str, threading.RLock] = {}


class LockError(RuntimeError):
    """Raised when lock acquisition times out or a lease expires."""


class FolderLock:
    """A context manager that blocks until it acquires the lock in ``folder`` and releases it on exit."""

    def __init__(
        self,
        files: FileSystem,
        folder: str,
        lease: float = LEASE_SECONDS,
        patience: float = ACQUIRE_TIMEOUT_SECONDS,
    ):
        self._files = files
        self._folder = folder
        self._lease = lease
        self._patience = patience
        self._name = uuid.uuid4().hex
        self._valid_until = 0.0
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> "FolderLock":
        start_time = time.monotonic()
        while not self._try_claim():
            elapsed = time.monotonic() - start_time
            if elapsed > self._patience:
                raise LockError(f"{self._folder} is held by another run")
            time.sleep(
                random.uniform(0.5, 1.0) * min(0.2 + elapsed / 10, MAX_BACKOFF_SECONDS)
            )
        self._renewer.start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._released.set()
        self._renewer.join()
        self._files.remove_own(self._claim)

    def confirm(self) -> None:
        """Raise if the lease has expired, in which case another run may have acquired the lock."""
        if time.time() > self._valid_until:
            raise LockError(f"the lease on {self._folder} ran out")

    @property
    def _claim(self) -> str:
        return f"{self._folder}/{self._name}"

    def _try_claim(self) -> bool:
        self._valid_until = time.time() + self._lease
        self._files.write_text(self._claim, "")
        claim_mtimes = self._files.modification_times(self._folder)
        now = claim_mtimes.pop(self._name)
        if all(now - mtime > self._lease for mtime in claim_mtimes.values()):
            return True
        self._files.remove_own(self._claim)
        return False

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._lease / RENEWALS_PER_LEASE):
            start_time = time.time()
            try:
                self._files.write_text(self._claim, "")
            except Exception:
                _log.warning("could not renew the claim %s", self._claim, exc_info=True)
                continue
            if time.time() > self._valid_until:
                return
            self._valid_until = start_time + self._lease


@contextmanager
def holding(files: FileSystem, folder: str) -> Iterator[bool]:
    """Hold the lock in ``folder``. Reentrant: yields True if newly acquired and False if already held."""
    with _thread_locks.setdefault(folder, threading.RLock()):
        if folder in _held_locks:
            yield False
            return
        with FolderLock(files, folder) as lock:
            _held_locks[folder] = lock
            try:
                yield True
            finally:
                del _held_locks[folder]


def check_lock_leases() -> None:
    """Raise if this application stalled long enough for one of its leases to expire."""
    for lock in list(_held_locks.values()):
        lock.confirm()
