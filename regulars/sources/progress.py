"""Job state persisted between runs: pinned table settings and step checkpoints."""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

from regulars.sources import files

log = logging.getLogger(__name__)


def pin_settings(spark: SparkSession, directory: str, *settings: object) -> None:
    """Record the settings a directory's data depends on. Raises ValueError if they later differ."""
    path = f"{directory}/_settings"
    requested_settings = ", ".join(map(repr, settings))
    metadata = files.read_metadata(spark, path)
    if metadata is None:
        files.write_metadata(spark, path, {"settings": requested_settings})
    elif metadata["settings"] != requested_settings:
        raise ValueError(
            f"{directory} holds results for {metadata['settings']}, not for {requested_settings}"
        )


def iter_pending_steps(
    spark: SparkSession, directory: str, steps: Sequence[str], settings: str
) -> Iterator[str]:
    """Yield the run's pending steps, checkpointing each in `directory` once the caller finishes it.

    Resumes the last run if it is incomplete and used the same `settings`, or else starts a new one.
    """
    run_metadata = {"settings": settings}
    run_id = len(files.list_directory(spark, directory))
    completed_steps = files.list_directory(spark, f"{directory}/{run_id}")
    if (
        set(completed_steps) == set(steps)
        or files.read_metadata(spark, f"{directory}/{run_id}/_started") != run_metadata
    ):
        run_id, completed_steps = run_id + 1, []
        files.write_metadata(spark, f"{directory}/{run_id}/_started", run_metadata)
    elif completed_steps:
        log.info("%s: going on after %s", directory, ", ".join(completed_steps))
    for step in steps:
        if step not in completed_steps:
            yield step
            files.write_metadata(spark, f"{directory}/{run_id}/{step}", {})
