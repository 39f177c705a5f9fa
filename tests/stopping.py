"""Fault injection for simulating a job crash at a specific point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from gridclim.schema import Table
from gridclim.sources.store import Transaction


class SimulatedCrashError(RuntimeError):
    pass


@contextmanager
def stopped_after_writing(table: Table) -> Iterator[None]:
    """Inject a crash after the table's files are written and assert that the ``with`` block raises it."""
    original_write = Transaction._write

    def write_then_crash(transaction, target_table, *args):
        result = original_write(transaction, target_table, *args)
        if target_table is table:
            raise SimulatedCrashError(table.name)
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrashError):
        patch.setattr(Transaction, "_write", write_then_crash)
        yield
