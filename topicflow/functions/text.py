"""SQL expression builders for quoting and for strict parsing of numbers and booleans."""

from __future__ import annotations

from collections.abc import Mapping


def quote_identifier(name: str) -> str:
    """Quote a column or field name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Build a SQL string literal. Dollar signs are escaped to prevent Spark's variable substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def bind(expr: str, name: str, body: str) -> str:
    """Bind an expensive expression to ``name`` so it is evaluated once, however often ``body`` references it.

    SQL has no local variables, but ``aggregate`` over an empty array passes its initial value to the
    finish lambda without copying it.
    """
    return f"aggregate(array(), {expr}, (start, no_item) -> start, {name} -> {body})"


def bind_all(bindings: Mapping[str, str], body: str) -> str:
    """Apply ``bind`` to several expressions, each of which may reference earlier bindings."""
    for name, expr in reversed(bindings.items()):
        body = bind(expr, name, body)
    return body


def once(expr: str, alias: str) -> str:
    """Build a ``selectExpr`` projection that evaluates an expensive expression once per row.

    Catalyst inlines a plain alias into every filter that references it, but does not push those
    filters below a generator.
    """
    return f"explode(array({expr})) AS {alias}"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regex."""
    return f"({text} RLIKE " + literal(rf"\A(?:{pattern})\z") + ")"


def null_if_empty(text: str) -> str:
    """Convert an empty string to null."""
    return f"IF({text} = '', NULL, {text})"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse ASCII digits with an optional sign; null if malformed or out of range for ``sql_type``."""
    return f"CASE WHEN {matches(text, '[+-]?[0-9]+')} THEN try_cast({text} AS {sql_type}) END"


def parse_decimal(text: str) -> str:
    """Parse a decimal number with an optional exponent as a double; null for anything else, such as NaN or 1f."""
    pattern = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    return f"CASE WHEN {matches(text, pattern)} THEN try_cast({text} AS DOUBLE) END"


def boolean(text: str) -> str:
    """Parse common boolean strings case-insensitively; null for anything else."""
    return (
        f"CASE WHEN {matches(text, '(?i)true|t|yes|y|1')} THEN true"
        f" WHEN {matches(text, '(?i)false|f|no|n|0')} THEN false END"
    )


def group_concat(text: str, order_by: str | None = None) -> str:
    """Aggregate a group's non-null strings into a comma-separated string, or "" if there are none.

    Values are sorted by ``order_by`` (one or more expressions), or by code point if it is omitted.
    """
    if order_by is None:
        return f"concat_ws(',', sort_array(collect_list({text})))"
    return f"concat_ws(',', sort_array(collect_list(struct({order_by}, {text} AS item))).item)"
