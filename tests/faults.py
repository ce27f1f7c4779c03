"""Helpers for injecting failures into a job and tracking which files it wrote."""

from contextlib import contextmanager
from pathlib import Path

import pytest


@contextmanager
def stopped_at(owner, name: str, call: int = 1, after: bool = False):
    """Inject a failure before or after the nth call to `owner.name`; expect the block to raise."""
    original, call_count = getattr(owner, name), 0

    def failing_wrapper(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield


def files_by_partition(table_path: Path) -> dict[str, set[str]]:
    """Return each partition's data file names. Spark generates new names on every write."""
    return {
        partition_dir.name.partition("=")[2]: {
            file.name for file in partition_dir.glob("*.parquet")
        }
        for partition_dir in table_path.glob("*=*")
    }


def find_rewritten_partitions(
    table_path: Path, files_before: dict[str, set[str]]
) -> set[str]:
    """Return the partitions whose files differ from the `files_before` snapshot."""
    files_after = files_by_partition(table_path)
    return {
        name
        for name in files_before | files_after
        if files_before.get(name) != files_after.get(name)
    }
