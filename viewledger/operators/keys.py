"""Key handling: copies, first-wins uniqueness, references, dense numbering.

All helpers are joins and aggregates, so Spark combines map-side before the
shuffle and adaptive execution splits a skewed key across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have (by a proven upper bound, such as
# the row count of the raw table it is filtered from) to be broadcast.
BROADCAST_MAX_ROWS = 2_000_000

# Ids in a range of a ledger, which is written, and compared, as a whole.
RANGE_IDS = 1 << 22


def bounded_broadcast(df: DataFrame, upper_bound_rows: int | None,
                      limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is known to be at most ``limit``.

    Beyond the bound the join is left to the planner (sort-merge, or a
    runtime broadcast by adaptive execution from measured sizes).
    """
    if upper_bound_rows is not None and upper_bound_rows <= limit:
        return F.broadcast(df)
    return df


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per delivery key; copies of a key are identical rows.

    ``dropDuplicates`` is an aggregate, so copies collapse map-side before
    the shuffle even when one key is delivered very many times.
    """
    return df.dropDuplicates([key])


def first_wins(df: DataFrame, id_col: str, key_exprs: dict[str, Column],
               eligible: Column, out: str) -> DataFrame:
    """Adds ``out``: the lowest ``id_col`` among eligible rows sharing the key.

    ``key_exprs`` maps helper column names to key expressions (for example a
    collated email).  Rows whose key holds a NULL never clash.
    """
    keyed = df.withColumns(key_exprs)
    names = list(key_exprs)
    not_null = F.lit(True)
    for n in names:
        not_null = not_null & F.col(n).isNotNull()
    firsts = (keyed.where(eligible & not_null).groupBy(*names)
              .agg(F.min(id_col).alias(out)))
    return keyed.join(firsts, names, "left").drop(*names)


def mark_known(df: DataFrame, fk: str, parents: DataFrame, parent_key: str,
               flag: str) -> DataFrame:
    """Adds boolean ``flag``: whether non-null ``df[fk]`` matches a parent key.

    ``parents`` must hold each key once (accepted rows of a keyed table).
    NULL when ``fk`` is NULL.
    """
    alias = f"_{flag}_key"
    right = parents.select(F.col(parent_key).alias(alias), F.lit(True).alias(f"_{flag}_hit"))
    joined = df.join(right, df[fk] == right[alias], "left")
    return (joined.withColumn(flag, F.when(F.col(fk).isNull(), F.lit(None).cast("boolean"))
                              .otherwise(F.coalesce(F.col(f"_{flag}_hit"), F.lit(False))))
            .drop(alias, f"_{flag}_hit"))


def bucket_of(c: str, width: int) -> Column:
    """``floor(c / width)`` for longs, exact for any sign."""
    x = F.col(c)
    return ((x - F.pmod(x, F.lit(width))) / F.lit(width)).cast("long")


def number_rows(df: DataFrame, order_col: str, out: str, start: int = 1,
                bucket_width: int = 1 << 20, ties: Sequence[str] = ()) -> DataFrame:
    """Dense ids ``start, start+1, ...`` in ``(order_col, *ties)`` order.

    The leading order key (a long) is cut into ranges of ``bucket_width``
    values; when it is unique a range holds at most that many rows.  Rows
    are numbered inside their range and shifted by the count of all earlier
    ranges (one row per range).
    """
    b = "_num_bucket"
    keyed = df.withColumn(b, bucket_of(order_col, bucket_width))
    counts = keyed.groupBy(b).agg(F.count(F.lit(1)).alias("_num_n"))
    offsets = counts.select(
        b, F.coalesce(F.sum("_num_n").over(
            Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_num_offset"))
    ranked = keyed.withColumn("_num_rn", F.row_number().over(
        Window.partitionBy(b).orderBy(order_col, *ties)))
    return (ranked.join(offsets, b, "left")
            .withColumn(out, (F.lit(start - 1) + F.col("_num_offset") + F.col("_num_rn")).cast("long"))
            .drop(b, "_num_offset", "_num_rn"))


def number_within(df: DataFrame, key: str, span: Column, order: Sequence[str], out: str) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order``.

    ``span`` rises with the first column of ``order``.  Rows are numbered within a key's
    span and moved on by the counts of its earlier spans, so a key with very many rows
    is dealt to many tasks.
    """
    spanned = df.withColumn("_span", span)
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = spanned.groupBy(key, "_span").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(key, "_span").orderBy(*order))
    return (spanned.withColumn("_place", place).join(before, [key, "_span"])
            .withColumn(out, F.col("_place") + F.col("_before")).drop("_span", "_place", "_before"))


def with_seed(df: DataFrame, keys: Sequence[str], cols: Sequence[str], seed: DataFrame) -> DataFrame:
    """``df`` with the ``cols`` of its key's row in ``seed``, as ``_seed_`` and their names."""
    return df.join(seed.select(*keys, *[F.col(c).alias(f"_seed_{c}") for c in cols]), list(keys), "left")


def previous_in_order(df: DataFrame, keys: Sequence[str], order_col: str,
                      cols: Sequence[str], prefix: str = "prev_",
                      chunk_rows: int | None = None, seed: DataFrame | None = None,
                      apart: Sequence[str] = ()) -> DataFrame:
    """For each row, the values of ``cols`` on the row before it in its key.

    This is ``lag`` over ``partitionBy(keys).orderBy(order_col)``: the rows are
    shuffled once, and a key with very many rows is sorted and read on disk.

    ``chunk_rows`` deals such keys to many tasks: the window then runs per (key,
    range of ``chunk_rows`` order values), and the first row of a range takes the
    last row of the key's previous non-empty range.  That costs a row per (key,
    range), so it only pays if the rows of most keys are close together.

    ``seed`` (optional, one row per key with ``keys`` and ``cols``, among them
    ``order_col``) stands for the row before the key's first row, as a stored
    snapshot does for a new batch.  Rows that differ in the columns ``apart`` do not
    follow each other.  Adds ``prefix + c`` for each column, NULL where nothing precedes.
    Without ``chunk_rows``, ``df`` may have its seed from ``with_seed`` already.
    """
    keys, within = list(keys), [*keys, *apart]
    if chunk_rows is None:
        w = Window.partitionBy(*within).orderBy(order_col)
        if seed is not None:
            df = with_seed(df, keys, cols, seed)
        if f"_seed_{order_col}" not in df.columns:
            return df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in cols])
        follows = F.col(order_col) > F.col(f"_seed_{order_col}")
        return df.select("*", *[
            F.coalesce(F.lag(c).over(w), F.when(follows, F.col(f"_seed_{c}"))).alias(prefix + c) for c in cols
        ]).drop(*[f"_seed_{c}" for c in cols])
    chunk = "_chunk"
    d = df.withColumn(chunk, bucket_of(order_col, chunk_rows))
    w = Window.partitionBy(*within, chunk).orderBy(order_col)
    lagged = d.select(
        "*",
        F.lag(order_col).over(w).isNull().alias("_first_in_chunk"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols],
    )
    # One max_by per column (fixed-width buffers) keeps these hash aggregates.
    tails = lagged.groupBy(*within, chunk).agg(
        *[F.max_by(c, F.col(order_col)).alias(f"_tail_{c}") for c in cols])
    by_chunk = Window.partitionBy(*within).orderBy(chunk)
    carry = tails.select(*within, chunk, *[F.lag(f"_tail_{c}").over(by_chunk)
                                        .alias(f"_carry_{c}") for c in cols])
    if seed is not None:
        carry = (with_seed(carry, keys, cols, seed)
                 .withColumns({f"_carry_{c}": F.coalesce(f"_carry_{c}", f"_seed_{c}")
                               for c in cols})
                 .drop(*[f"_seed_{c}" for c in cols]))
    out = lagged.join(carry, [*within, chunk], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_first_in_chunk"), F.col(f"_carry_{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    return out.drop(chunk, "_first_in_chunk", *[f"_carry_{c}" for c in cols],
                    *[f"_lag_{c}" for c in cols])
