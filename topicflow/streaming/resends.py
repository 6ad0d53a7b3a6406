"""Deduplicate messages resent by a producer within a ten-minute window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from topicflow.functions.epochs import MINUTE_MS, slot
from topicflow.operators.ordered import CHUNK, in_fixed_chunks
from topicflow.session import cached, run_concurrently
from topicflow.sinks.batch_table import BatchTable
from topicflow.sinks.versioned_table import VersionedTable
from topicflow.sources.records import OFFSETS_PER_CHUNK, RecordSource
from topicflow.sources.tables import TABLE_SCHEMAS
from topicflow.streaming.job import StreamJob

RESEND_WINDOW_US = 10 * MINUTE_MS * 1000

_RECORD_KEY = ["topic", "partition_no", "msg_offset"]
_DEDUP_KEY = ["topic", "partition_no", "digest"]
_DEDUP_BUCKET_KEY = [*_DEDUP_KEY, "slot", CHUNK]
_DIGEST_STATE_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, digest binary, logged_us bigint"
)


def find_resends(sightings: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return the record keys of ``sightings`` that duplicate a lower-offset record logged within ten minutes.

    Within a ten-minute slot, only the first occurrence can be an original. Each record is therefore compared
    with at most three others: the first occurrences in its own and the adjacent slots. The join key includes
    the slot and offset chunk, so a heavily duplicated payload cannot overload a single task.
    """
    occurrences = (
        sightings.selectExpr("*", "true AS is_new")
        .unionByName(earlier.selectExpr("*", "false AS is_new"))
        .withColumn("slot", F.expr(slot("logged_us", RESEND_WINDOW_US)))
        .transform(in_fixed_chunks, "msg_offset", OFFSETS_PER_CHUNK)
    )

    def build_slot_window(start: int, end: int) -> WindowSpec:
        return Window.partitionBy(*_DEDUP_KEY).orderBy("slot").rangeBetween(start, end)

    new_offset_expr = "IF(is_new, msg_offset, NULL)"
    first_occurrence = F.expr(
        "IF(first_offset IS NULL, NULL, struct(first_offset, first_us, slot AS first_slot))"
    )
    buckets = (
        occurrences.groupBy(*_DEDUP_BUCKET_KEY)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"min({new_offset_expr}) AS first_offset"),
            F.expr(f"min_by(logged_us, {new_offset_expr}) AS first_us"),
        )
        .withColumn("n_nearby", F.sum("n").over(build_slot_window(-1, 1)))
        .filter("n_nearby > 1")
        .select(
            *_DEDUP_BUCKET_KEY,
            F.array(
                *(
                    F.min(first_occurrence).over(build_slot_window(step, step))
                    for step in (-1, 0, 1)
                )
            ).alias("firsts"),
        )
    )
    resend_offset_expr = (
        "CASE WHEN is_new AND slot = first_slot AND msg_offset > first_offset THEN msg_offset"
        f" WHEN msg_offset < first_offset AND abs(logged_us - first_us) <= {RESEND_WINDOW_US} THEN first_offset END"
    )
    return (
        occurrences.join(buckets, _DEDUP_BUCKET_KEY)
        .selectExpr("*", "inline(firsts)")
        .selectExpr("topic", "partition_no", f"{resend_offset_expr} AS msg_offset")
        .dropna()
        .distinct()
    )


class ResendFilter(StreamJob):
    """Writes all records with a non-empty payload, dropping resends. Each partition must arrive in offset order.

    The state holds each payload's SHA-256 digest and log time, in time partitions of ``period_ms``. Each batch
    reads only its own and the adjacent state partitions, filtered to the digests present in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        folder: str,
        period_ms: int = 10 * MINUTE_MS,
    ) -> None:
        super().__init__(spark, source, folder)
        if period_ms * 1000 < RESEND_WINDOW_US:
            raise ValueError(
                "a period must be at least as long as the time within which a copy is a resend"
            )
        self.kept = BatchTable(f"{self.folder}/kept", TABLE_SCHEMAS["topic_records"])
        partition_expr = slot("logged_us", period_ms * 1000)
        self._sightings = VersionedTable(
            spark,
            f"{self.folder}/state/sightings",
            _DIGEST_STATE_SCHEMA,
            partition_expr,
        )

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark).filter("payload != ''")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        digest_expr = "unhex(sha2(payload, 256)) AS digest"
        log_time_expr = "unix_micros(logged_at) AS logged_us"
        with cached(
            batch.selectExpr(*_RECORD_KEY, digest_expr, log_time_expr)
        ) as digests:
            partitions = self._sightings.partitions_of(digests)
            if not partitions:
                return
            partitions_to_read = {
                partition + step for partition in partitions for step in (-1, 0, 1)
            }
            previous_digests = self._sightings.read(
                batch.sparkSession, partitions_to_read, batch_id
            ).join(digests, _DEDUP_KEY, "semi")
            run_concurrently(
                batch.sparkSession,
                [
                    partial(
                        self._pass_on,
                        batch,
                        find_resends(digests, previous_digests),
                        batch_id,
                    ),
                    partial(self._sightings.append, digests, batch_id),
                ],
            )

    def _pass_on(self, batch: DataFrame, resends: DataFrame, batch_id: int) -> None:
        # Cache eagerly so Spark sees that this side is small and broadcasts it instead of shuffling the payloads.
        with cached(resends, eager=True):
            self.kept.write(batch.join(resends, _RECORD_KEY, "anti"), batch_id)
