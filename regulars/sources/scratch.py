"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Nothing else in the package deletes, and this module deletes only folders that it named itself.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from regulars.sources import files


class ScratchDirectory:
    """A new directory under `parent_dir` whose unique name makes it safe to delete."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._spark = spark
        self._path = f"{parent_dir}/regulars-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


_scoped_dirs: ContextVar[list[ScratchDirectory] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="regulars-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a new scratch directory path, deleted when the enclosing `scope` (if any) exits."""
    scratch_dir = ScratchDirectory(spark, get_checkpoint_root(spark))
    if (created_dirs := _scoped_dirs.get()) is not None:
        created_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    Lazy DataFrames that read from them must be evaluated before the block ends.
    """
    created_dirs: list[ScratchDirectory] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read it back, so it is computed once and survives executor loss.

    Downstream steps benefit from column pruning and accurate size statistics for join planning.
    They run in the `spark` session, which defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    path = create_scratch_dir(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
