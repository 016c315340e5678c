"""Fault injection helpers that fail a job before or during a commit."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from hearthstat import StoredTable
from hearthstat.sources.filesystem import Folder


@contextmanager
def stopping_before_commit(table_name: str):
    """Inject a failure between writing and committing a table's files, and assert that the job raises it."""
    original_commit = StoredTable._commit

    def commit_or_fail(table, *args):
        if table.path.endswith(table_name):
            raise RuntimeError("stopped by the test")
        return original_commit(table, *args)

    with patch.object(StoredTable, "_commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def stopping_after_moves(moves: int):
    """Inject a failure after ``moves`` renames of a recorded commit, and assert that the job raises it."""
    original_move, call_counter = Folder.move, count()

    def move_or_fail(*args):
        if next(call_counter) == moves:
            raise RuntimeError("stopped by the test")
        original_move(*args)

    with patch.object(Folder, "move", move_or_fail), pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        yield
