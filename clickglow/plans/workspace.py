"""The cluster's shared directory, used for checkpoints and as the default for job files."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickglow.session import conf_defaults, conf_overrides
from clickglow.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a DataFrame is materialized, its upstream shuffle files are no longer needed. Without this
# setting, Spark keeps them until garbage collection happens to trigger their cleanup.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a temporary folder, which goes with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="clickglow-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        shared_dir = Path(temp_dir).as_uri()
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_partitioned(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint ``rows`` so that later joins on ``keys`` do not shuffle or sort it again."""
    # A checkpoint preserves output partitioning only when AQE is disabled.
    with conf_overrides(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint_rows(rows.repartition(*keys).sortWithinPartitions(*keys))


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage via a Parquet table in the shared directory, deleted on application exit.

    Compact columnar storage suits results as large as the click data. It also gives Spark accurate
    size statistics. A checkpoint keeps the size estimate, which in iterative self-joins grows
    until query planning stalls.
    """
    folder = ManagedFolder(
        rows.sparkSession, shared_folder(rows.sparkSession), "lineage"
    )
    folder.discard_on_exit()
    return _write_and_reload(folder, rows)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_as_parquet``, but delete the table when the ``with`` block exits."""
    folder = ManagedFolder(
        rows.sparkSession, shared_folder(rows.sparkSession), "scratch"
    )
    try:
        yield _write_and_reload(folder, rows)
    finally:
        folder.discard()


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``scratch_table`` factory whose tables are all deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(scratch_table(rows))


def _write_and_reload(folder: ManagedFolder, rows: DataFrame) -> DataFrame:
    with conf_defaults(rows.sparkSession, _RELEASE_SHUFFLES):
        rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
