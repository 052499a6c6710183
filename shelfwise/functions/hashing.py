"""A portable, seedable hash for reproducible samples and splits.

``h(a, b, ...)`` is the number written by the first 8 hex digits of the MD5 of
the arguments rendered as text and joined by ``':'``; for example
``h('split', 42, 7) == 1658439540``.  Any SQL engine with ``md5`` can compute it,
so a split or sample drawn by Spark can be re-derived elsewhere, and it depends
only on the values -- never on partitioning, row order or task retries.  The
first argument names the use, so different draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    if isinstance(part, str):
        return F.lit(part)
    return F.lit(str(part))


def portable_hash(*parts) -> Column:
    """Unsigned 32-bit hash (as bigint) of the parts; columns and Python literals mix freely."""
    digest = F.md5(F.concat_ws(":", *[_as_text(p) for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(modulus: int, *parts) -> Column:
    """``portable_hash(*parts) % modulus``."""
    return portable_hash(*parts) % F.lit(modulus)


def portable_hash_sql(*parts: str) -> str:
    """The same hash as a DuckDB SQL expression over SQL fragments (used by SQL checks)."""
    joined = ", ".join(parts)
    return f"CAST(concat('0x', substr(md5(concat_ws(':', {joined})), 1, 8)) AS BIGINT)"
