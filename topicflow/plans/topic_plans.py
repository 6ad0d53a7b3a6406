"""Plans that transform a topic's records into output messages."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from topicflow.functions.json_text import encode_record
from topicflow.functions.named import get_required_conf
from topicflow.functions.text import quote_identifier, literal
from topicflow.operators.decode import decode
from topicflow.operators.regions import RegionIndex
from topicflow.operators.schemaless import ADDED_BYTES, clean_schemaless
from topicflow.plans.schema import TopicSchema
from topicflow.plans.user_sql import as_view, parenthesize, bind_records_view
from topicflow.session import union_all

_SOURCE_COLUMNS = ("topic", "log_day", "partition_no", "msg_offset")
_NULL_POSITION = "CAST(NULL AS INT) AS partition_no, CAST(NULL AS BIGINT) AS msg_offset"
_PAYLOAD = f"{encode_record('struct(result.*)')} AS payload"

# Identifies the records of one topic and log day within a batch.
TopicDay = tuple[str, date]


@dataclass(frozen=True)
class TopicPlan(ABC):
    topic: str
    output_topic: str

    @property
    def shape(self) -> TopicPlan:
        """This plan with its topic names cleared. Topics with the same shape are decoded and cleaned together."""
        return replace(self, topic="", output_topic="")

    @property
    def settings(self) -> dict[str, str]:
        """Spark SQL settings required while computing the messages."""
        return {}

    @property
    def least_bytes(self) -> int:
        """Minimum bytes to budget for each ``record`` produced by ``judge``, regardless of payload size."""
        return 0

    @abstractmethod
    def judge(self, records: DataFrame) -> DataFrame:
        """Decode and validate records, adding ``record``, ``bad_fields`` and ``reason`` (null if valid)."""

    @abstractmethod
    def messages(
        self, valid_records: DataFrame, topic_days: Collection[TopicDay]
    ) -> DataFrame:
        """Build the messages for ``topic_days``, with ``topic``, ``log_day``, partition, offset and JSON ``payload``."""


@dataclass(frozen=True)
class SchemalessPlan(TopicPlan):
    """Preserves all JSON keys while promoting fields and enriching and flattening the record."""

    regions: RegionIndex

    @property
    def least_bytes(self) -> int:
        return ADDED_BYTES

    def judge(self, records: DataFrame) -> DataFrame:
        return clean_schemaless(records, self.regions)

    def messages(
        self, valid_records: DataFrame, topic_days: Collection[TopicDay]
    ) -> DataFrame:
        return valid_records.selectExpr(*_SOURCE_COLUMNS, "record AS payload")


@dataclass(frozen=True)
class DeclaredPlan(TopicPlan):
    """Publishes the decoded columns unchanged."""

    schema: TopicSchema

    @property
    def output_types(self) -> dict[str, str]:
        """Mapping of output field names to SQL types."""
        return {field.column: field.sql_type for field in self.schema.fields}

    @property
    def least_bytes(self) -> int:
        return self.schema.least_bytes

    def judge(self, records: DataFrame) -> DataFrame:
        return decode(records, self.schema)

    def messages(
        self, valid_records: DataFrame, topic_days: Collection[TopicDay]
    ) -> DataFrame:
        return valid_records.selectExpr(
            *_SOURCE_COLUMNS, f"{encode_record('record')} AS payload"
        )


@dataclass(frozen=True)
class SqlPlan(DeclaredPlan):
    """Publishes the result of a user query over the decoded records.

    Unless ``per_record`` is set, the query runs over all of its topic's records in a batch, split only by
    log day so that each message can be attributed to a day. For per-record queries, ``keeps_position``
    preserves each message's source partition and offset, at the cost of a join.
    """

    sql_text: str
    result: StructType
    per_record: bool
    keeps_position: bool = False

    @property
    def settings(self) -> dict[str, str]:
        return get_required_conf(self.sql_text)

    @property
    def output_types(self) -> dict[str, str]:
        return {column.name: column.dataType.simpleString() for column in self.result}

    def messages(
        self, valid_records: DataFrame, topic_days: Collection[TopicDay]
    ) -> DataFrame:
        spark = valid_records.sparkSession
        with as_view(valid_records.select(*_SOURCE_COLUMNS, "record")) as view:
            if self.per_record and (len(topic_days) > 1 or self.keeps_position):
                with suppress(AnalysisException):
                    return spark.sql(self._for_all_parts(view, topic_days))
            return union_all(
                spark.sql(self._for_part(view, *topic_day))
                for topic_day in sorted(topic_days)
            )

    def _for_part(self, view: str, topic: str, day: date) -> str:
        records_sql = f"SELECT record.* FROM {view} WHERE topic = {literal(topic)} AND log_day = DATE'{day}'"
        source_columns = (
            f"{literal(topic)} AS topic, DATE'{day}' AS log_day, {_NULL_POSITION}"
        )
        return f"SELECT {source_columns}, {_PAYLOAD} FROM ({bind_records_view(records_sql, self.sql_text)}) result"

    def _for_all_parts(self, view: str, topic_days: Collection[TopicDay]) -> str:
        """Wrap the query in a lateral join so that Spark processes all ``topic_days`` in one pass.

        Each message inherits its source record's topic and log day, even though the user query does not select them.
        """
        values_sql = ", ".join(
            f"({literal(topic)}, DATE'{day}')" for topic, day in sorted(topic_days)
        )
        join_keys, outer_sql = (
            _SOURCE_COLUMNS[:2],
            f"SELECT /*+ BROADCAST(parts) */ *, {_NULL_POSITION} FROM VALUES {values_sql} parts",
        )
        if self.keeps_position:
            join_keys, outer_sql = (
                _SOURCE_COLUMNS,
                f"SELECT DISTINCT {', '.join(_SOURCE_COLUMNS)} FROM {view}",
            )
        join_condition = " AND ".join(f"{key} = origins._{key}" for key in join_keys)
        query = bind_records_view(
            f"SELECT record.* FROM {view} WHERE {join_condition}", self.sql_text
        )
        aliases = ", ".join(f"_{name}" for name in _SOURCE_COLUMNS)
        source_columns = ", ".join(
            f"origins._{name} AS {name}" for name in _SOURCE_COLUMNS
        )
        return f"SELECT {source_columns}, {_PAYLOAD} FROM ({outer_sql}) origins({aliases}), LATERAL ({query}) result"


@dataclass(frozen=True)
class OutputField:
    """An output field of a rule plan: a decoded column, a function result, or one entry of that result."""

    name: str
    sql_type: str
    column: str
    function: str | None = None
    is_entry: bool = False


@dataclass(frozen=True)
class RulePlan(DeclaredPlan):
    """Filters and projects the decoded records, calling each function once per input column."""

    condition: str | None
    outputs: tuple[OutputField, ...]

    @property
    def output_types(self) -> dict[str, str]:
        return {output.name: output.sql_type for output in self.outputs}

    def messages(
        self, valid_records: DataFrame, topic_days: Collection[TopicDay]
    ) -> DataFrame:
        rows = valid_records.selectExpr(
            "record.*", f"struct({', '.join(_SOURCE_COLUMNS)}) AS _origin"
        )
        if self.condition is not None:
            rows = rows.filter(parenthesize(self.condition))

        call_exprs, output_exprs = self.projection("_")
        struct_args = ", ".join(
            f"{literal(name)}, {expr}" for name, expr in output_exprs.items()
        )
        payload_expr = encode_record(f"named_struct({struct_args})")
        return rows.selectExpr("_origin", *call_exprs).selectExpr(
            "_origin.*", f"{payload_expr} AS payload"
        )

    def projection(self, prefix: str) -> tuple[list[str], dict[str, str]]:
        """Return the deduplicated calls, aliased as ``prefix`` plus an index, and the output expressions that use them."""
        distinct_calls = dict.fromkeys(
            (output.function, output.column) for output in self.outputs
        )
        aliases = {
            call: f"{prefix}{index}" for index, call in enumerate(distinct_calls)
        }
        call_exprs = [
            f"{function or ''}({quote_identifier(column)}) AS {alias}"
            for (function, column), alias in aliases.items()
        ]
        output_exprs = {}
        for output in self.outputs:
            alias = aliases[output.function, output.column]
            output_exprs[output.name] = (
                f"{alias}[{literal(output.name)}]" if output.is_entry else alias
            )
        return call_exprs, output_exprs
