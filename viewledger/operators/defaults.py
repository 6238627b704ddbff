"""Column defaults for inserts that omit columns.

An omitted column takes its declared default (a constant, or the insert
time); a column given as NULL stays NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.schema import DEFAULTS, TABLE_SCHEMAS


def apply_defaults(rows: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """``rows`` completed to every column of ``table`` in declared order."""
    schema = TABLE_SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType))
            continue
        value = defaults.get(field.name)
        if value == "now":
            value = now
        cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    return rows.select(*cols)
