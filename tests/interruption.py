"""Fault injection that fails a job immediately before or after it commits a load."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tablewright.sources.folders import HadoopFolder


@contextmanager
def interrupted_at(table: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure on commit to the table directory ``table`` and expect the block to raise."""
    original_touch = HadoopFolder.touch

    def touch_with_failure(folder: HadoopFolder, name: str) -> None:
        should_fail = folder.path.endswith(f"/{table}")
        if after_commit or not should_fail:
            original_touch(folder, name)
        if should_fail:
            raise OSError("interrupted for the test")

    with (
        patch.object(HadoopFolder, "touch", touch_with_failure),
        pytest.raises(Exception, match="interrupted for the test"),
    ):
        yield
