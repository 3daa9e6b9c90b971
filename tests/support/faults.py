"""Fault injection helpers that simulate a node failure during a job."""

from itertools import count
from unittest import mock

from matchledger.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    pass


def crash_at_commit(commit_number: int, just_after: bool = False):
    """Return a context manager that crashes a job just before or after the given commit (1-based)."""
    original_commit = Warehouse.commit
    call_counter = count(1)

    def commit_with_fault(warehouse: Warehouse) -> None:
        should_crash = next(call_counter) == commit_number
        if just_after or not should_crash:
            original_commit(warehouse)
        if should_crash:
            raise SimulatedCrash

    return mock.patch.object(Warehouse, "commit", commit_with_fault)
