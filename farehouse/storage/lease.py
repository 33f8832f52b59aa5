"""A lease-based writer lock that expires if its holder is killed."""

from __future__ import annotations

import random
import threading
import time
import uuid

from farehouse.storage.location import Location

LEASE_SECONDS = 120.0


class WriterConflict(RuntimeError):
    """Raised when another run is, or may be, writing to the same table."""


class Lease:
    """An exclusive write lease, held for the duration of a ``with`` block.

    Each run writes its own claim file to ``folder`` and renews it with a heartbeat. It acquires
    the lease if it then finds no other active claim. A claim expires after ``seconds`` without
    renewal, which also bounds the wait to acquire: by then a dead holder's claim has expired and
    a live holder's has been renewed.
    """

    def __init__(self, folder: Location, seconds: float = LEASE_SECONDS):
        self._folder = folder
        self._seconds = seconds
        self._claim = folder / uuid.uuid4().hex
        self._renewed_at = 0.0
        self._released = threading.Event()
        self._heartbeat = threading.Thread(target=self._keep_fresh, daemon=True)

    def __enter__(self) -> Lease:
        deadline = time.monotonic() + self._seconds
        while True:
            is_last_attempt = time.monotonic() > deadline
            if self._try_to_claim():
                self._heartbeat.start()
                return self
            if is_last_attempt:
                raise WriterConflict(f"another run holds the lease in {self._folder}")
            # Runs that claim simultaneously both back off; jitter keeps their retries apart.
            time.sleep(random.uniform(0, self._seconds / 10))

    def __exit__(self, *exc_info) -> None:
        self._released.set()
        self._heartbeat.join()
        self._claim.remove_file()

    def confirm(self) -> None:
        """Raise if the lease has expired, e.g. after a long process pause."""
        if self._lapsed():
            raise WriterConflict(f"the lease in {self._folder} has lapsed")

    def _try_to_claim(self) -> bool:
        self._renew()
        claim_mtimes = self._folder.modification_times()
        now = claim_mtimes.pop(self._claim.name)
        if all(
            now - renewed_at > self._seconds for renewed_at in claim_mtimes.values()
        ):
            return True
        self._claim.remove_file()
        return False

    def _keep_fresh(self) -> None:
        while not self._released.wait(self._seconds / 4) and not self._lapsed():
            self._renew()

    def _renew(self) -> None:
        started_at = time.monotonic()
        self._claim.write_text(self._folder.spark.sparkContext.applicationId)
        self._renewed_at = started_at

    def _lapsed(self) -> bool:
        return time.monotonic() - self._renewed_at > self._seconds
