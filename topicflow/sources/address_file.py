"""A release of the address file: lines of ``lo,hi,country,province,city``, without quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.addresses import MAX_IPV4_ADDRESS
from topicflow.functions.text import parse_integer
from topicflow.operators.intervals import find_overlaps_with_earlier
from topicflow.operators.lookups import skew_safe_join
from topicflow.operators.regions import REGION_FIELDS
from topicflow.session import reliable_checkpoint

RANGE_COLUMNS = ("lo", "hi", *REGION_FIELDS)


def read_address_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, directory or glob, adding ``file_name``, ``line_in_file`` and a release-wide ``line_no``.

    Both line numbers are 1-based, and files are ordered by name. Blocks are read in parallel; only their
    line counts are shuffled to a single partition.
    """
    block_keys = ["file_name", "file_path", "file_block_start"]
    lines_with_id = spark.read.text(path).selectExpr(
        *(f"_metadata.{name}" for name in block_keys),
        "monotonically_increasing_id() AS id",
        "value AS line",
    )
    lines = reliable_checkpoint(lines_with_id, eager=True)
    order_by = f"ORDER BY {', '.join(block_keys)}"
    block_offsets = (
        lines.groupBy(block_keys)
        .agg(F.expr("max(id) AS last_id"), F.expr("count(*) AS n_lines"))
        .selectExpr(
            *block_keys,
            f"sum(n_lines) OVER ({order_by}) - last_id AS to_release",
            f"sum(n_lines) OVER (PARTITION BY file_path {order_by}) - last_id AS to_file",
        )
    )
    return skew_safe_join(lines, block_offsets, block_keys).selectExpr(
        "url_decode(replace(file_name, '+', '%2B')) AS file_name",
        "id + to_file AS line_in_file",
        "id + to_release AS line_no",
        "line",
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into five fields and a ``status``: ok, too_few_fields, bad_number, reversed or overlap.

    If two otherwise valid ranges overlap, the later line is flagged, so the ok ranges are disjoint.
    The parsed fields are null when the status is too_few_fields or bad_number.
    """
    in_ipv4_range = " AND ".join(
        f"{bound} BETWEEN 0 AND {MAX_IPV4_ADDRESS}" for bound in ("lo", "hi")
    )
    parsed_lines = reliable_checkpoint(
        lines.selectExpr("*", "split(line, ',') AS fields")
        .selectExpr(
            "*",
            f"{parse_integer('get(fields, 0)')} AS lo",
            f"{parse_integer('get(fields, 1)')} AS hi",
            *(
                f"get(fields, {index}) AS {name}"
                for index, name in enumerate(REGION_FIELDS, start=2)
            ),
        )
        .selectExpr(
            "* EXCEPT (fields)",
            "CASE WHEN size(fields) < 5 THEN 'too_few_fields'"
            f" WHEN NOT coalesce({in_ipv4_range}, false) THEN 'bad_number' WHEN lo > hi THEN 'reversed' END AS fault",
        ),
        eager=True,
    )
    valid_ranges = parsed_lines.filter("fault IS NULL").select("line_no", "lo", "hi")
    overlaps = find_overlaps_with_earlier(valid_ranges, "line_no").selectExpr(
        "*", "'overlap' AS clash"
    )
    return parsed_lines.join(overlaps, "line_no", "left").selectExpr(
        *lines.drop("line").columns,
        "coalesce(fault, clash, 'ok') AS status",
        *(
            f"IF(fault IN ('too_few_fields', 'bad_number'), NULL, {name}) AS {name}"
            for name in RANGE_COLUMNS
        ),
        "line",
    )


def accepted_ranges(lines: DataFrame) -> DataFrame:
    """Return a release's valid, non-overlapping ranges, which are safe for lookups."""
    return validate_lines(lines).filter("status = 'ok'").select(*RANGE_COLUMNS)
