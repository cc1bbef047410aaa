"""SQL expression helpers for quoting and hashing key columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql.types import AtomicType, DataType, StringType


def quoted(column: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Quote and escape a string for use as a SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def listed(columns: Iterable[str]) -> str:
    """Return quoted, comma-separated column names for clauses such as ``PARTITION BY``."""
    return ", ".join(map(quoted, columns))


def blank_as_null(column: str) -> str:
    """Return SQL that converts empty strings to null, preserving the column name."""
    return f"nullif({quoted(column)}, '') AS {quoted(column)}"


def surrogate_key(columns: Iterable[str]) -> str:
    """Return SQL for a deterministic surrogate key that hashes the columns in order.

    Each value is length-prefixed, so separators, nulls and empty strings cannot make two
    different keys serialize to the same string.
    """
    string_exprs = (f"string({quoted(column)})" for column in columns)
    parts = (
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return f"md5(concat({', '.join(parts)}))"


def value_hash(expressions: Iterable[str], seed: int | str = 0) -> str:
    """Return SQL for a 64-bit hash that, unlike plain ``xxhash64``, encodes null positions."""
    hash_inputs = (
        f"({expression}) IS NULL, {expression}" for expression in expressions
    )
    return f"xxhash64({', '.join([repr(seed), *hash_inputs])})"


def is_hash_safe_type(dtype: DataType) -> bool:
    """Return whether hash equality matches value equality for a type, barring random collisions.

    Hashing skips nulls inside nested values and may ignore string collation.
    """
    return (
        dtype == StringType()
        if isinstance(dtype, StringType)
        else isinstance(dtype, AtomicType)
    )


def multiset_fingerprint(columns: Sequence[str]) -> str:
    """Return a SQL aggregate for an order-independent fingerprint of a group's rows.

    Sums two 64-bit hashes of each row. Sums are partially aggregated before the shuffle, so groups
    of any size can be compared without collecting their rows.
    """
    hashes = (value_hash(map(quoted, columns), seed) for seed in (1, 2))
    sums = (f"sum(CAST({row_hash} AS decimal(28,0)))" for row_hash in hashes)
    return f"concat_ws(':', {', '.join(sums)})"
