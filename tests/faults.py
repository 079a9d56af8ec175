"""Fault injection helpers that fail a job immediately before or after a table commit."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from farehouse.sources.warehouse import Table, TableSpec


@contextmanager
def stopped_at(spec: TableSpec, after_writes: int = 0) -> Iterator[None]:
    """Allow `after_writes` writes to the table, fail later ones before they commit, and assert that the job raises."""
    original_commit = Table.commit
    write_counter = itertools.count()

    def failing_commit(table, schema, added, dropped, notes):
        if table.spec == spec and added and next(write_counter) >= after_writes:
            raise RuntimeError("stopped on purpose")
        original_commit(table, schema, added, dropped, notes)

    with patch.object(Table, "commit", failing_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def stopped_after(spec: TableSpec) -> Iterator[None]:
    """Commit a write to the table, fail before the commit is acknowledged, and assert that the job raises."""
    original_commit = Table.commit

    def unacknowledged_commit(table, schema, added, dropped, notes):
        original_commit(table, schema, added, dropped, notes)
        if table.spec == spec and added:
            raise RuntimeError("stopped on purpose")

    with patch.object(Table, "commit", unacknowledged_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
