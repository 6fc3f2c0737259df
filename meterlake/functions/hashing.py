"""Deterministic keys and hashes derived only from row values, so reruns and task retries give the same result."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "<null>"


def surrogate_key(columns: Mapping[str, str]) -> Column:
    """Return the lowercase MD5 hex of the values joined by ``-``. ``columns`` maps each name to its SQL type."""
    # Adding zero normalizes -0.0 to 0.0: grouping treats them as equal, so they must cast to the same string.
    values = (
        f"{name} + 0D" if sql_type == "double" else name
        for name, sql_type in columns.items()
    )
    string_exprs = ", ".join(
        f"coalesce(CAST({value} AS string), '{NULL_PLACEHOLDER}')" for value in values
    )
    return F.expr(f"md5(concat_ws('-', {string_exprs}))")


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the values. Unlike plain ``xxhash64``, it distinguishes (null, 1) from (1, null)."""
    values = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(f"xxhash64({seed}L, {values})")


def deterministic_uniform(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(fingerprint(columns, seed), 11) / float(2**53)


def bloom_filter_position(hash_column: str, num_words: int) -> tuple[Column, Column]:
    """Return a fingerprint's word index and bitmask (up to four bits set) in a Bloom filter of 64-bit words."""
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_column}, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    return F.shiftrightunsigned(hash_column, 24) % num_words, F.expr(bitmask)
