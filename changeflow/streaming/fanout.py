"""Single-pass fan-out of an Oracle feed to multiple sinks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.rejects import EMPTY_PAYLOAD_REASONS, is_valid, drop_rejects
from changeflow.operators.routing import is_new_row, table_topic
from changeflow.operators.selection import OracleTableFilter
from changeflow.sinks.tables import BatchTable
from changeflow.sources.messages import OracleMessageSource
from changeflow.streaming.job import Job


class Fanout:
    """Writes all changes to an archive, new rows to topics and invalid records to a quarantine.

    Each sink has its own path and commits independently. If the job fails between two commits, the
    batch is replayed on restart, and sinks that already committed it skip it.
    """

    def __init__(self, spark: SparkSession, archive: str, topics: str, quarantine: str):
        paths = {"archive": archive, "topics": topics, "quarantine": quarantine}
        self.sinks = {
            name: BatchTable(spark, path, ["destination"])
            for name, path in paths.items()
        }

    def start(
        self,
        job: Job,
        source: OracleMessageSource,
        routed_tables: OracleTableFilter,
        topic_prefix: str,
    ) -> StreamingQuery:
        """Start writing to the sinks. Only ``routed_tables`` are routed to topics."""
        should_route = is_valid() & routed_tables.contains_change() & is_new_row()
        messages = drop_rejects(
            source.stream(job.spark), *EMPTY_PAYLOAD_REASONS
        ).select(
            "msg_id",
            "payload",
            when(is_valid(), col("full_name")).alias("archive"),
            when(should_route, table_topic(topic_prefix)).alias("topics"),
            when(~is_valid(), "rejects").alias("quarantine"),
        )
        return job.for_each_batch(messages, self._deliver, list(self.sinks.values()))

    def totals(self) -> DataFrame:
        """Return message statistics per sink and destination, computed from the stored files."""
        sink_dfs = (
            sink.stored().withColumn("sink", lit(name))
            for name, sink in self.sinks.items()
        )
        return (
            reduce(DataFrame.unionByName, sink_dfs)
            .groupBy("sink", "destination")
            .agg(
                count("*").alias("messages"),
                F.sum(octet_length("payload")).alias("payload_bytes"),
                F.min("msg_id").alias("first_msg_id"),
                F.max("msg_id").alias("last_msg_id"),
            )
        )

    def _deliver(self, messages: DataFrame, batch_id: int) -> None:
        for name, sink in self.sinks.items():
            sink_messages = messages.select(
                "msg_id", "payload", col(name).alias("destination")
            )
            sink.append(sink_messages.where(col("destination").isNotNull()), batch_id)
