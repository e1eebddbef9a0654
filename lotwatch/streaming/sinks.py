"""Streaming sinks that write to tables with exactly-once semantics."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lotwatch.cluster import default_setting, new_work_dir
from lotwatch.operators.frames import create_small_df
from lotwatch.sources.filesystem import Location
from lotwatch.sources.store import Store

PROGRESS = "_progress"


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available data in one micro-batch and stops.

    ``files_per_batch`` limits the batch size. With an ``interval`` such as ``"1 minute"``, the stream polls
    for new files at that interval and runs until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


class Sink:
    """The output directory that a stream writes to and resumes from; defaults to a new work directory.

    The checkpoint is stored alongside the tables, since neither is usable without the other.
    ``settings`` is any configuration that affects the stored rows, and must be the same in every run.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None, pace: Pace, settings: object
    ) -> None:
        self.folder = out_dir or new_work_dir(spark, "stream")
        self._spark = spark
        self._pace = pace
        self._store = Store(spark, self.folder)
        self._store.require_settings(settings)

    def append(self, stream_df: DataFrame, table: str) -> DataFrame:
        """Append the stream to the Parquet table ``<folder>/<table>`` and return that table.

        Spark's file sink logs the files of each committed micro-batch, and Spark reads only those files.
        """
        path = f"{self.folder}/{table}"
        resumed = Location(self._spark, path).exists()
        if not resumed:
            self._store.commit()
        self._run(stream_df.writeStream.format("parquet").option("path", path), resumed)
        return self._spark.read.schema(stream_df.schema).parquet(path)

    def update(
        self,
        stream_df: DataFrame,
        apply_batch: Callable[[Store, DataFrame], None],
        partitions: int | None = None,
    ) -> Store:
        """Call ``apply_batch(store, batch_df)`` and commit for each micro-batch, then return the store.

        Each commit records its batch ID, so a committed batch that is replayed after a crash is skipped.
        ``partitions`` sets the number of shuffle partitions, unless the caller has already configured it.
        """
        store = self._store

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > store.last_batch:
                apply_batch(store, batch_df)
                store.commit(batch_id)
            else:
                # A stateful query saves its state only when the batch is consumed, so run a no-op write.
                batch_df.write.format("noop").mode("append").save()

        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        self._run(writer, resumed=store.last_batch >= 0, partitions=partitions)
        if not store.tables:
            # No files have arrived yet, so create empty tables for downstream readers.
            apply_batch(
                store, create_small_df(self._spark, [], stream_df.schema.toDDL())
            )
            store.commit()
        return store

    def _run(
        self, writer: DataStreamWriter, resumed: bool, partitions: int | None = None
    ) -> None:
        spark = self._spark
        checkpoint = f"{self.folder}/{PROGRESS}"
        if resumed and not Location(spark, checkpoint).exists():
            raise FileNotFoundError(
                f"{checkpoint} is gone, so the stream cannot tell which files are new."
            )
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )

        # By default Spark schedules a task for every 32 files. For small files the task overhead exceeds
        # the read time, and the output is fragmented into many files.
        defaults = {"spark.sql.files.openCostInBytes": "512k"}
        if partitions:
            defaults["spark.sql.shuffle.partitions"] = partitions
        # The query copies the session config when it starts, so the caller's config can be restored right away.
        with ExitStack() as stack:
            for key, value in defaults.items():
                stack.enter_context(default_setting(spark, key, value))
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
