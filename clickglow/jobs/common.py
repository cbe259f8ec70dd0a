"""Input and output helpers shared across jobs."""

from __future__ import annotations

import logging
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from clickglow.operators import saved_state
from clickglow.operators.scoring import live_scores
from clickglow.operators.store import Store
from clickglow.plans.groups import time_span
from clickglow.plans.workspace import new_folder
from clickglow.settings import Scoring
from clickglow.sinks.tables import VersionedTable
from clickglow.sources.files import Folder
from clickglow.sources.tables import read_table
from clickglow.streaming.runner import Runner

log = logging.getLogger(__name__)


class Output:
    """Output directory for a job's tables and checkpoints."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None) -> None:
        self._spark = spark
        self._folder = output_dir or new_folder(spark, job)
        log.info("%s writes to %s", job, self._folder)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self._spark, self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored data."""
        return self.table(name).replace(df)

    def report_quality(self, metrics: DataFrame) -> None:
        """Write a single row of model metrics to the ``quality`` table and log it."""
        log.info("quality: %s", self.save("quality", metrics).first().asDict())

    def save_model(self, model: PipelineModel) -> str:
        """Save a model to ``models/<time>`` and return its path. Earlier versions are retained."""
        path = self.path(f"models/{time.time_ns()}")
        model.save(path)
        return path

    def save_store(self, store: Store) -> None:
        """Overwrite the ``serving_ranks`` and ``serving_meta`` tables."""
        self.save("serving_ranks", store.ranks)
        self.save("serving_meta", store.meta)


class StreamOutput(Output):
    """Output directory for a streaming job, with a ``runner`` that checkpoints into it.

    Rerunning the job with the same directory resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None) -> None:
        super().__init__(spark, job, output_dir)
        self.runner = Runner(job, self.path("checkpoint"))


class PlaybackOutput(StreamOutput):
    """Output directory for a job that replays a table from the beginning.

    Raises ``FileExistsError`` if a checkpoint exists, since reusing it would double-count rows.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None) -> None:
        super().__init__(spark, job, output_dir)
        if output_dir and Folder(spark, output_dir).find("checkpoint"):
            raise FileExistsError(
                f"{output_dir} already holds a run of a streaming job"
            )
        self.runner = Runner(
            job, self.path("checkpoint"), trigger_interval="50 milliseconds"
        )


def read_store(spark: SparkSession, data_dir: str) -> Store:
    """Read the serving store's rank and metadata tables."""
    return Store(
        *(read_table(spark, data_dir, f"serving_{field}") for field in Store._fields)
    )


def read_clicks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return the clicks and their latest timestamp, which batch jobs use as the current time."""
    events = read_table(spark, data_dir, "shop_events")
    return events, time_span(events).last_ms


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def read_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a previous scorer's state snapshot and decode its payloads."""
    return saved_state.decode(read_table(spark, data_dir, "affinity_state"))


def current_scores(spark: SparkSession, data_dir: str, scoring: Scoring) -> DataFrame:
    """Compute each user's live scores as of the latest click in the dataset."""
    return live_scores(*read_clicks(spark, data_dir), scoring)
