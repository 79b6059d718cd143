"""Fault injection helpers that crash a job between any two table writes."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException

from gapwright.sources.table import Table


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


class CrashInjector:
    """Inject crashes, counting writes per warehouse so that several jobs can run concurrently."""

    def __init__(self, monkeypatch):
        self._writes_left = {}
        original_write = Table._write

        def write_and_maybe_crash(table, *args):
            result = original_write(table, *args)
            for folder in list(self._writes_left):
                if table.path.startswith(f"{folder}/"):
                    self._writes_left[folder] -= 1
                    if self._writes_left[folder] == 0:
                        raise SimulatedCrash
            return result

        monkeypatch.setattr(Table, "_write", write_and_maybe_crash)

    def stops(self, job: Callable[[], object], warehouse, after_writes: int) -> bool:
        """Run ``job`` and crash it after ``after_writes`` writes. Return False if it finishes first."""
        self._writes_left[warehouse.folder] = after_writes
        try:
            job()
        except (SimulatedCrash, StreamingQueryException):
            if self._writes_left[warehouse.folder] != 0:
                raise
            return True
        self._writes_left[warehouse.folder] = 0
        return False
