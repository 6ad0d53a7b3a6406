"""IP-to-region range lookups using a hash join instead of a nested loop join."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.addresses import address_number
from topicflow.functions.text import bind, bind_all
from topicflow.operators.lookups import BROADCAST_BYTES
from topicflow.session import small_frame

REGION_FIELDS = ("country", "province", "city")
UNKNOWN = "unknown"

_ROW_BYTES = 80
_MAX_BLOCK_BITS = 16


@dataclass(frozen=True)
class RegionIndex:
    """Non-overlapping IP ranges, each indexed by every address block it intersects.

    A lookup joins on the block and checks the bounds of that block's few ranges, so it never drops
    or duplicates a row. The index is broadcast only if its measured size allows. Otherwise it uses a
    shuffle join, and adaptive query execution splits blocks skewed by a hot IP address.
    """

    ranges: DataFrame
    block_bits: int
    fits_broadcast: bool
    id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def build(
        cls, ranges: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> RegionIndex:
        """Build an index from range statistics, with blocks a few times as wide as the average range."""
        ranges = ranges.select("lo", "hi", *REGION_FIELDS)
        row_bytes = f"{_ROW_BYTES} + octet_length(concat({', '.join(REGION_FIELDS)}))"
        mean_width, num_addresses, num_ranges, max_row_bytes = ranges.selectExpr(
            "coalesce(avg(hi - lo + 1), 1)",
            "coalesce(sum(hi - lo + 1), 0)",
            "count(*)",
            f"coalesce(max({row_bytes}), 0)",
        ).first()
        block_bits = min(_MAX_BLOCK_BITS, int(mean_width).bit_length() + 1)
        max_rows = num_ranges + min(
            num_ranges + (num_addresses >> block_bits), 2 ** (32 - block_bits)
        )
        return cls(ranges, block_bits, max_rows * max_row_bytes <= broadcast_bytes)

    @classmethod
    def empty(cls, spark: SparkSession) -> RegionIndex:
        """Return an empty index, which resolves every IP address to an unknown region."""
        schema = ", ".join(
            ["lo bigint, hi bigint", *(f"{name} string" for name in REGION_FIELDS)]
        )
        return cls(small_frame(spark, [], schema), block_bits=0, fits_broadcast=True)

    def _block_of(self, ip_number: str) -> str:
        return f"shiftright({ip_number}, {self.block_bits})"

    def listed(self) -> DataFrame:
        """Return the lookup table: ``_block``, ``_lo``, ``_hi`` and the region struct ``_place``."""
        lookup_df = self.ranges.selectExpr(
            f"explode(sequence({self._block_of('lo')}, {self._block_of('hi')})) AS _block",
            "lo AS _lo",
            "hi AS _hi",
            f"struct({', '.join(REGION_FIELDS)}) AS _place",
        )
        return (
            F.broadcast(lookup_df)
            if self.fits_broadcast
            else lookup_df.hint("shuffle_hash")
        )

    def holds(self, ip_number: str) -> str:
        """Return the join condition that matches a numeric IP address to its range in the lookup table."""
        return f"_block = {self._block_of(ip_number)} AND _lo <= {ip_number} AND {ip_number} <= _hi"

    def as_one_row(self) -> DataFrame:
        """Aggregate all ranges into one sorted array for ``region_search_sql``. Use only if ``fits_broadcast``."""
        return self.ranges.selectExpr(
            f"sort_array(collect_list(struct(lo, hi, struct({', '.join(REGION_FIELDS)}) AS place)))"
        )

    def locate(self, df: DataFrame, ip_col: str = "ip") -> DataFrame:
        """Add ``ip_number`` and the region struct ``place`` (null if unmatched) for an IP address string."""
        return (
            df.selectExpr("*", f"{address_number(ip_col)} AS ip_number")
            .join(self.listed(), F.expr(self.holds("ip_number")), "left")
            .drop("_block", "_lo", "_hi")
            .withColumnRenamed("_place", "place")
        )

    def with_region(self, df: DataFrame, ip_col: str = "ip") -> DataFrame:
        """Add country, province and city for an IP address string, or "unknown" if no range matches."""
        return (
            self.locate(df, ip_col)
            .selectExpr("*", *region_columns())
            .drop("ip_number", "place")
        )


def region_search_sql(ranges: str, ip_number: str) -> str:
    """Build SQL to binary search sorted ranges for an IP's region (null if unmatched), where a join cannot be used."""
    search_step = (
        "(low, bit) -> IF(get(ranges, low + bit).lo <= number, low + bit, low)"
    )
    match_expr = bind(
        "get(ranges, low)",
        "span",
        "IF(span.lo <= number AND number <= span.hi, span.place, NULL)",
    )
    step_sizes = ", ".join(
        str(2**bit)
        for bit in reversed(range((BROADCAST_BYTES // _ROW_BYTES).bit_length()))
    )
    return bind_all(
        {"number": ip_number, "ranges": ranges},
        f"aggregate(array({step_sizes}), 0, {search_step}, low -> {match_expr})",
    )


def region_columns(region_col: str = "place", prefix: str = "") -> list[str]:
    """Return ``selectExpr`` expressions for the fields of a region struct, defaulting to "unknown"."""
    return [
        f"coalesce({region_col}.{name}, '{UNKNOWN}') AS {prefix}{name}"
        for name in REGION_FIELDS
    ]
