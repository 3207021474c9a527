"""Configuration and checkpointing shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeflow import storage
from changeflow.session import cached
from changeflow.sinks.tables import BatchTable

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Job:
    """A restartable streaming job.

    Attributes:
        spark: The Spark session to run in.
        state_dir: A directory on shared storage, used only by this job. Restarting with the same
            directory resumes the job, regardless of how it stopped.
        interval: The trigger interval, such as ``"30 seconds"``. If omitted, the job processes
            all available input and then stops.
    """

    spark: SparkSession
    state_dir: str
    interval: str | None = None

    @property
    def quarantine(self) -> BatchTable:
        """Records quarantined by :meth:`for_each_batch`, with columns ``reason`` and ``record``."""
        return BatchTable(self.spark, f"{self.state_dir}/quarantine")

    def remember(self, name: str, compute: Callable[[], Any]) -> Any:
        """Compute and persist a small JSON value on the first run, and reuse it on later runs."""
        path = f"{self.state_dir}/{name}.json"
        if not storage.exists(self.spark, path):
            storage.publish_json(self.spark, path, compute())
        return storage.read_json(self.spark, path)

    def start(
        self, writer: DataStreamWriter, commit_logs: Sequence[str] = ()
    ) -> StreamingQuery:
        """Start or resume ``writer``. ``commit_logs`` are the commit log paths of its outputs."""
        self._claim(commit_logs)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.state_dir}/checkpoint")
        return writer.trigger(**trigger).start()

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        outputs: Sequence[BatchTable],
        load_snapshot: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``handler``, which writes it to ``outputs``.

        If given, ``load_snapshot`` first writes a snapshot as batch 0, and streaming batch IDs
        start at 1. If the stream has a ``rejected`` column, rows where it is non-null go to the
        quarantine instead of the handler. The batch is cached so multiple writes decode it once.
        """

        def process_batch(batch: DataFrame, stream_batch_id: int) -> None:
            batch_id = stream_batch_id + 1 if load_snapshot else stream_batch_id
            with cached(batch) as accepted:
                if "rejected" in batch.columns:
                    rejects = batch.where(col("rejected").isNotNull()).select(
                        "rejected.*"
                    )
                    self.quarantine.append(rejects.hint("rebalance"), batch_id)
                    accepted = batch.where(col("rejected").isNull()).drop("rejected")
                handler(accepted, batch_id)

        self._claim([output.commit_log for output in outputs])
        if load_snapshot and any(output.last_batch() is None for output in outputs):
            load_snapshot()
        return self.start(stream.writeStream.foreachBatch(process_batch))

    def _claim(self, commit_logs: Sequence[str]) -> None:
        """Register the outputs on the first run and verify that this job owns them.

        Batches are identified by ID. An output written by another job would skip this job's
        batches, and an output added to a resumed job would be missing the earlier ones.
        """

        def raise_if_unowned(unowned_logs: list[str]) -> None:
            if unowned_logs:
                raise ValueError(
                    f"{unowned_logs[0]} was not written by the job in {self.state_dir}"
                )

        def validate_initial_outputs() -> Sequence[str]:
            raise_if_unowned(
                [log for log in commit_logs if storage.list_names(self.spark, log)]
            )
            return commit_logs

        owned_logs = self.remember("outputs", validate_initial_outputs)
        raise_if_unowned([log for log in commit_logs if log not in owned_logs])
