"""Validate and run user-supplied SQL against the view of decoded records."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicflow.functions.epochs import ZONE
from topicflow.functions.named import get_required_conf, inline_function_calls
from topicflow.functions.text import quote_identifier
from topicflow.plans.schema import TopicSchema
from topicflow.session import configured, reliable_checkpoint

RECORDS_VIEW = "tbl_filtered_data"

# Logical plan operators whose output for one record does not depend on other records.
_PER_RECORD_OPERATORS = frozenset(
    "WithCTE CTERelationDef SubqueryAlias View Project Filter Generate Unpivot LateralJoin Union "
    "Sort ResolvedHint Repartition RepartitionByExpression RebalancePartitions".split()
)
_COMBINES_RECORDS = (
    "the SQL combines several records, so its result would depend on batch boundaries"
)
# Lookup join types that process each record independently, indexed by the records' side (0 = left, 1 = right).
_JOIN_TYPES_BY_DRIVING_SIDE = (
    {"Inner", "Cross", "LeftOuter", "LeftSemi", "LeftAnti"},
    {"Inner", "Cross", "RightOuter"},
)
_MISPLACED_FUNCTION_ERRORS = (
    "UNSUPPORTED_SQL_UDF_USAGE",
    "MISSING_ATTRIBUTES",
    "UNSUPPORTED_SUBQUERY_EXPRESSION_CATEGORY",
)
_TRAILING_SEMICOLON = re.compile(r""";(?:[\s;]|--[^\n'"`]*+)*+\Z""")
# SQLSTATE classes for data-dependent failures: cardinality, data, constraint and user-raised errors.
_DATA_ERROR = re.compile(r"SQLSTATE: (21|22|23|P0)")


class Refusal(ValueError):
    """Raised when a topic's configuration is invalid; the message gives the reason."""


class DataError(RuntimeError):
    """A non-retryable query failure caused by the data rather than the infrastructure."""


def user_sql_settings(strict: bool) -> dict[str, str]:
    """Return the settings for user SQL, which runs in UTC+8. Unless ``strict``, invalid casts and division by zero yield null."""
    return {
        "spark.sql.session.timeZone": ZONE,
        "spark.sql.ansi.enabled": str(strict).lower(),
    }


@contextmanager
def data_errors() -> Iterator[None]:
    """Re-raise data-dependent failures as ``DataError``; let other exceptions propagate unchanged."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if _DATA_ERROR.search(str(error)):
            raise DataError(_first_line(error)) from error
        raise


def _first_line(error: BaseException) -> str:
    return str(error).strip().partition("\n")[0]


def bind_records_view(records_sql: str, sql_text: str) -> str:
    """Bind the records view to ``records_sql`` with a CTE. The user SQL becomes a subquery, so it cannot run commands."""
    body = _TRAILING_SEMICOLON.sub("", sql_text)
    return f"WITH {RECORDS_VIEW} AS ({records_sql}) SELECT * FROM (\n{body}\n)"


def parenthesize(condition: str) -> str:
    """Wrap a user condition in parentheses, adding newlines to guard against a trailing line comment."""
    return f"(\n{condition}\n)"


@contextmanager
def as_view(rows: DataFrame) -> Iterator[str]:
    """Register a DataFrame as a uniquely named temp view, yield the name, and drop the view on exit."""
    view_name = f"topicflow_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


def _analyse(
    spark: SparkSession, records_sql: str, sql_text: str
) -> tuple[str, DataFrame]:
    """Return a user query's SQL and DataFrame, inlining SQL UDFs if Spark does not support them where they are called."""
    try:
        return sql_text, spark.sql(bind_records_view(records_sql, sql_text))
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith(_MISPLACED_FUNCTION_ERRORS):
            raise
    sql_text = inline_function_calls(sql_text)
    return sql_text, spark.sql(bind_records_view(records_sql, sql_text))


def run_sql(records: DataFrame, sql_text: str, strict: bool = False) -> DataFrame:
    """Run a user query on ``records`` with ``user_sql_settings`` applied."""
    spark = records.sparkSession
    with configured(spark, user_sql_settings(strict)), as_view(
        records.alias("records")
    ) as view:
        sql_text, result = _analyse(spark, f"SELECT * FROM {view}", sql_text)
        if (required_conf := get_required_conf(sql_text)) and _has_join(
            result._jdf.queryExecution().analyzed()
        ):
            with configured(spark, required_conf):
                return reliable_checkpoint(result, eager=True)
        return result


class SqlChecker:
    """Validates user SQL against a schema using Spark's analyzer, without reading any data.

    A stream that is never started acts as a placeholder for the records. Spark marks every plan node derived
    from it as streaming, which distinguishes the records from lookup tables such as the IP ranges.
    """

    _STAND_IN = "topicflow_no_records"

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        spark.readStream.format("rate").load().createOrReplaceTempView(self._STAND_IN)

    @staticmethod
    def _typed_nulls(schema: TopicSchema) -> str:
        columns = (
            f"CAST(NULL AS {field.sql_type}) AS {quote_identifier(field.column)}"
            for field in schema.fields
        )
        return f"SELECT {', '.join(columns)}"

    def check_query(
        self, schema: TopicSchema, sql_text: str, per_record: bool
    ) -> tuple[str, StructType]:
        """Return the SQL to run and its output schema. Reject invalid SQL and, if ``per_record``, SQL that combines records."""
        records_sql = (
            f"{self._typed_nulls(schema)} FROM {self._STAND_IN}"
            if per_record
            else self._typed_nulls(schema)
        )
        try:
            sql_text, result = _analyse(self._spark, records_sql, sql_text)
        except PySparkException as error:
            is_streaming_subquery = (
                error.getCondition() == "INVALID_SUBQUERY_EXPRESSION.STREAMING_QUERY"
            )
            raise Refusal(
                _COMBINES_RECORDS
                if is_streaming_subquery
                else f"invalid SQL: {_first_line(error)}"
            ) from error
        if per_record and _combines_records(result._jdf.queryExecution().analyzed()):
            raise Refusal(_COMBINES_RECORDS)
        return sql_text, result.schema

    def check_condition(self, schema: TopicSchema, condition: str) -> None:
        """Raise ``Refusal`` unless ``condition`` is a single valid predicate on the declared columns."""
        try:
            self._spark.sql(self._typed_nulls(schema)).filter(condition).filter(
                parenthesize(condition)
            )
        except PySparkException as error:
            raise Refusal(f"invalid filter: {_first_line(error)}") from error


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _has_join(operator) -> bool:
    return operator.nodeName() == "Join" or any(
        map(_has_join, _seq_to_list(operator.children()))
    )


def _combines_records(operator) -> bool:
    """Return whether an analyzed plan combines multiple records. Spark exposes plan nodes only through the JVM."""
    streaming_children = [
        (side, child)
        for side, child in enumerate(_seq_to_list(operator.children()))
        if child.isStreaming()
    ]
    if not streaming_children:
        return False
    node_name = operator.nodeName()
    if node_name == "Join":
        is_per_record = (
            len(streaming_children) == 1
            and operator.joinType().toString()
            in _JOIN_TYPES_BY_DRIVING_SIDE[streaming_children[0][0]]
        )
    else:
        is_per_record = node_name in _PER_RECORD_OPERATORS
    return not is_per_record or any(
        _combines_records(child) for _, child in streaming_children
    )
