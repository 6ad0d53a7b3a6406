"""Bounded-size sketches that can be persisted and merged."""

from __future__ import annotations

# 2^14 registers give a standard error of 0.8%, in 8 KiB.
_REGISTER_BITS = 14


def hll_sketch(text: str) -> str:
    """Aggregate non-null strings into a HyperLogLog sketch, hashing them first so that "" is not skipped."""
    return f"hll_sketch_agg(xxhash64({text}), {_REGISTER_BITS})"
