"""Fault injection helpers that fail a job immediately before or after it commits a batch."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from ledgersift.sources import store


@contextmanager
def stop_before_commit() -> Iterator[None]:
    """Inject a failure just before a batch is committed and assert that the block raises."""
    with mock.patch.object(
        store, "create_marker", side_effect=OSError("stopped on purpose")
    ):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def stop_after_commit() -> Iterator[None]:
    """Inject a failure after a batch commit, before a stream can checkpoint it, and assert that the block raises."""
    create_marker = store.create_marker

    def commit_then_fail(*args) -> None:
        create_marker(*args)
        raise OSError("stopped on purpose")

    with mock.patch.object(store, "create_marker", commit_then_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
