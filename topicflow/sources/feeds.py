"""Input topics and column mappings for stateful jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.epochs import time_ms
from topicflow.functions.text import quote_identifier
from topicflow.operators.decode import IS_VALID, decode
from topicflow.plans.known_topics import RECEIPTS, SCHEMAS, TRACKING
from topicflow.plans.schema import TopicSchema


@dataclass(frozen=True)
class Feed:
    """A topic and its declared schema.

    Jobs use the canonical column names ``clt`` (device), ``server_time`` (epoch timestamp), ``act`` (action)
    and ``ip`` (address); receipts also have ``push_id``, ``campaign`` and ``delivered``. ``columns`` maps
    canonical names to the topic's declared columns where they differ.
    """

    topic: str
    schema: TopicSchema
    columns: Mapping[str, str] = field(default_factory=dict)

    def decoded(self, name: str) -> str:
        """Return the SQL path of a canonical column within a decoded record."""
        return f"record.{quote_identifier(self.columns.get(name, name))}"

    def judge(self, records: DataFrame, column_names: Sequence[str]) -> DataFrame:
        """Decode the topic's records, adding the given columns and ``time_ms`` (null if invalid or not timestamped)."""
        required_columns = [
            self.columns.get(name, name) for name in [*column_names, "server_time"]
        ]
        decoded_df = decode(
            records.filter(F.col("topic") == self.topic),
            self.schema.narrowed(required_columns),
        )
        return decoded_df.selectExpr(
            *records.columns,
            *(f"{self.decoded(name)} AS {name}" for name in column_names),
            f"IF({IS_VALID}, {time_ms(self.decoded('server_time'))}, NULL) AS time_ms",
        )

    def timed(self, records: DataFrame, column_names: Sequence[str]) -> DataFrame:
        """Decode the topic's records, keeping only valid records that have a timestamp."""
        return self.judge(records, column_names).filter("time_ms IS NOT NULL")


TRACKING_FEED = Feed(TRACKING, SCHEMAS[TRACKING])
RECEIPT_FEED = Feed(RECEIPTS, SCHEMAS[RECEIPTS])


def decode_timestamped_records(
    records: DataFrame, topic: str, columns: Sequence[str]
) -> DataFrame:
    """Return the valid, timestamped records of a topic in ``SCHEMAS``, with ``time_ms`` and the given columns."""
    return Feed(topic, SCHEMAS[topic]).timed(records, columns)
