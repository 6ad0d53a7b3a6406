"""SQL expression builders for converting IPv4 addresses to integers and CIDR blocks."""

from __future__ import annotations

from topicflow.functions.text import matches

MAX_IPV4_ADDRESS = 2**32 - 1


def address_number(ip: str) -> str:
    """Convert a dotted IP address to a bigint by accumulating n * 256 + octet, ignoring trailing dots.

    Octet count and range are not validated, so "1.2" is 258. The result is null for a non-integer
    octet or 64-bit overflow, and therefore for IPv6 addresses, addresses with ports and address lists.
    """
    is_dotted_decimal = matches(ip, r"[+-]?[0-9]++(?:\.[+-]?[0-9]++)*+\.*+")
    octets = f"split(trim(TRAILING '.' FROM {ip}), '\\\\.')"
    merge_expr = "try_add(try_multiply(folded, 256L), try_cast(piece AS BIGINT))"
    return f"CASE WHEN {is_dotted_decimal} THEN aggregate({octets}, 0L, (folded, piece) -> {merge_expr}) END"


def cidr_block(ip_number: str) -> str:
    """Return the /24 CIDR block of a numeric IP address, such as 192.168.1.0/24."""
    octets = ", ".join(
        f"CAST(shiftright({ip_number}, {bits}) & 255 AS STRING)" for bits in (24, 16, 8)
    )
    return f"concat_ws('.', {octets}, '0/24')"
