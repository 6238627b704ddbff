"""Text comparison under the service's collation.

Names, emails, tax ids, states and enumerated values compare ignoring case,
accents and trailing blanks.  Spark's ``UNICODE_CI_AI_RTRIM`` collation gives
exactly that, and grouping, equality and joins honour it natively.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CI_AI_RTRIM = "UNICODE_CI_AI_RTRIM"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collated(c) -> Column:
    """The value under the case-, accent- and trailing-blank-blind collation."""
    return F.collate(_col(c), CI_AI_RTRIM)


def plain(c) -> Column:
    """Back to an ordinary binary-collated string (for output columns)."""
    return F.collate(_col(c), "UTF8_BINARY")


def canonical_enum(c, values: Iterable[str]) -> Column:
    """The declared enum value that ``c`` matches under the collation, else NULL."""
    key = collated(c)
    return F.coalesce(*[F.when(key == F.lit(v), F.lit(v)) for v in values])


def char_length(c) -> Column:
    """Length in characters (not bytes), as stored."""
    return F.char_length(_col(c))
