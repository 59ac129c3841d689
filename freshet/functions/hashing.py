"""Row fingerprints and null-safe row comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_hash(cols: Sequence[str], sep: str = "||") -> Column:
    """Lower-case hex MD5 of the values joined by ``sep``, NULLs left out.

    NULLs and their separators are skipped, so ('X', NULL) and (NULL, 'X')
    hash alike; change detection therefore uses :func:`rows_differ`.
    """
    return F.md5(F.concat_ws(sep, *[F.col(c) for c in cols]))


def rows_differ(left: str, right: str, cols: Sequence[str]) -> Column:
    """True when any of ``cols`` differs between two aliased sides, NULL equal to NULL."""
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out
