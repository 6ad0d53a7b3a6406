"""Batch jobs over the stored log: backfills, quarantine and replay, and profile history."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from topicflow.functions.epochs import (
    DAY_MS,
    LOG_DAY,
    LOGGED_MS,
    ms_to_epoch_day,
    day_start_ms,
)
from topicflow.operators.any_topic import validate_records
from topicflow.operators.decode import (
    BAD_FIELD,
    IS_MALFORMED,
    IS_VALID,
    decode,
    drop_valid_payloads,
)
from topicflow.operators.profiles import extract_profile_states, build_version_history
from topicflow.plans.known_topics import PROFILES, REQUESTS, SCHEMAS, TRACKING
from topicflow.plans.schema import TopicSchema
from topicflow.session import cached, run_concurrently, new_scratch_path, stored
from topicflow.sinks.daily_table import DailyTable
from topicflow.sinks.quarantine import QUARANTINE_SCHEMA
from topicflow.sinks.versioned_table import VersionedTable
from topicflow.sources.portions import rebalance_by_size, use_small_splits
from topicflow.sources.records import POSITION, read_records
from topicflow.sources.tables import read_table


@contextmanager
def _decoded(records: DataFrame, schema: TopicSchema) -> Iterator[DataFrame]:
    """Decode records in size-bounded partitions and cache the result until the context exits."""
    with use_small_splits(records.sparkSession):
        with cached(
            drop_valid_payloads(
                decode(rebalance_by_size(records, schema.least_bytes), schema)
            ),
            eager=True,
        ) as decoded_df:
            yield decoded_df


class DailyBackfill:
    """Decodes one topic into ``<folder>/records`` and ``<folder>/quarantine``, both partitioned by log day."""

    def __init__(self, spark: SparkSession, folder: str, schema: TopicSchema) -> None:
        self._spark = spark
        self._schema = schema
        records_ddl = f"partition_no int, msg_offset bigint, log_day date, {schema.ddl}"
        self._records = DailyTable(f"{folder}/records", records_ddl)
        self._quarantine = DailyTable(
            f"{folder}/quarantine", f"{QUARANTINE_SCHEMA}, log_day date"
        )

    def run(
        self, records: DataFrame, first_day: date = date.min, last_day: date = date.max
    ) -> None:
        """Overwrite the partitions in the inclusive date range, leaving all others unchanged."""
        in_range = (
            f"logged_at >= timestamp_millis({day_start_ms(first_day)})"
            f" AND logged_at < timestamp_millis({day_start_ms(last_day) + DAY_MS})"
        )
        with _decoded(
            records.filter(in_range).selectExpr("*", f"{LOG_DAY} AS log_day"),
            self._schema,
        ) as decoded_df:
            valid_df = decoded_df.filter(IS_VALID).select(
                *POSITION, "log_day", "record.*"
            )
            run_concurrently(
                self._spark,
                [
                    partial(self._records.replace_days, valid_df, first_day, last_day),
                    partial(
                        self._quarantine.replace_days,
                        decoded_df.filter(IS_MALFORMED),
                        first_day,
                        last_day,
                    ),
                ],
            )

    def records(self) -> DataFrame:
        return self._records.read(self._spark)

    def quarantine(self) -> DataFrame:
        return self._quarantine.read(self._spark)


class RecoverableTable:
    """Decodes one topic into ``output`` and ``quarantine``, and can replay quarantined records into the output."""

    def __init__(self, spark: SparkSession, folder: str, schema: TopicSchema) -> None:
        self._spark = spark
        self._schema = schema
        log_day = ms_to_epoch_day(LOGGED_MS)
        output_ddl = f"partition_no int, msg_offset bigint, logged_at timestamp, {schema.ddl}, recovered boolean"
        self.output = VersionedTable(spark, f"{folder}/output", output_ddl, log_day)
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, log_day
        )

    @staticmethod
    def _add_new(table: VersionedTable, df: DataFrame) -> None:
        """Insert rows whose partition and offset are not already in the table."""

        def insert_missing(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.unionByName(
                new_df.join(existing_df, list(POSITION), "anti").select(
                    *existing_df.columns
                )
            )

        table.merge(df, table.next_version(), insert_missing)

    @staticmethod
    def _flat(decoded_df: DataFrame, recovered: bool) -> DataFrame:
        return decoded_df.selectExpr(
            *POSITION, "logged_at", "record.*", f"{recovered} AS recovered"
        )

    def load(self, records: DataFrame) -> None:
        """Decode records with strict validation. Reloading the same records does not duplicate output rows."""
        with _decoded(records, self._schema) as decoded_df:
            run_concurrently(
                self._spark,
                [
                    partial(
                        self._add_new,
                        self.output,
                        self._flat(decoded_df.filter(IS_VALID), recovered=False),
                    ),
                    partial(
                        self._add_new, self.quarantine, decoded_df.filter(IS_MALFORMED)
                    ),
                ],
            )

    def replay(self) -> None:
        """Recover records quarantined for invalid fields, setting those fields to null. Others stay quarantined.

        The output is merged first, so a failure between the two merges causes no data loss or duplicates.
        """
        quarantined_df = self.quarantine.read(self._spark)
        recoverable_df = quarantined_df.filter(f"reason = '{BAD_FIELD}'").drop(
            "reason", "bad_fields"
        )
        with cached(
            self._flat(decode(recoverable_df, self._schema), recovered=True)
        ) as recovered_df:
            self._add_new(self.output, recovered_df)
            self.quarantine.merge(
                recovered_df,
                self.quarantine.next_version(),
                lambda target, source: target.join(source, list(POSITION), "anti"),
            )


def backfill_tracking(
    spark: SparkSession, data_dir: str, reprocess_day: date = date(2024, 12, 31)
) -> DataFrame:
    """Backfill the full tracking history into a table partitioned by log day, then reprocess a single day."""
    backfill = DailyBackfill(
        spark, new_scratch_path(spark, "backfill"), SCHEMAS[TRACKING]
    )
    records = read_records(spark, data_dir, TRACKING)
    backfill.run(records)
    backfill.run(records, reprocess_day, reprocess_day)
    return backfill.records()


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail to decode with their topic's configured schema, recording the failure reason."""
    validated_df = validate_records(
        read_records(spark, data_dir), read_table(spark, data_dir, "topic_configs")
    )
    quarantined_df = stored(
        validated_df.filter(IS_MALFORMED).hint("rebalance"),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantined_df.select("topic", *POSITION, "reason", "bad_fields", "payload")


def recover_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the access topic, then replay its quarantine permissively and merge the recovered records."""
    table = RecoverableTable(
        spark, new_scratch_path(spark, "recovery"), SCHEMAS[REQUESTS]
    )
    table.load(read_records(spark, data_dir, REQUESTS))
    table.replay()
    return table.output.read(spark).drop("logged_at")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each account's gender label, level and paid status."""
    history_df = build_version_history(
        extract_profile_states(read_records(spark, data_dir, PROFILES))
    )
    return stored(history_df, new_scratch_path(spark, "profile-history"))
