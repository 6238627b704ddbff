"""Mix sources to target weights by systematic sampling.

Within a source, every document has the same expected number of copies: the
source's target over its size.  Walking through the source by document size and
adding up expected copies from one random offset, a document is emitted once
for each whole number that the sum passes.  As neighbours have similar sizes,
the words taken come close to the target.

The walk runs in parallel: documents are laid out in ranges of (source, size),
ranges are counted, and a document's place is its place in its range plus the
counts of the source's earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.llm.inputs import read_table
from viewledger.sources.staging import staged

#: Relative weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)

#: A document is taken at most so many times.
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")),
                      F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, from one row (``source``, ``source_size``) each.

    The sum of all sizes is shared out by weight.  A source gets at most
    ``MOST_COPIES`` times its size; the excess goes to the others by weight.
    In order of that limit per weight, the first sources are those that reach it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]),
                          ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    limit = MOST_COPIES * F.col("source_size").cast("double")
    order = (F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    # The first source that stays below its limit sets the level for all after it;
    # worked out from a later one, the level would be lower.
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                              F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit"))
                    .alias("target")))


def sampled_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to each row.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; the result has the first
    two and nothing else of it.  Rows without a source are a source of their own,
    empty texts have size 0, and repeated rows are sampled one by one.  The same
    input and seed give the same copies, however the rows are spread.
    """
    spark = docs.sparkSession
    sized = staged(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                      F.xxhash64("doc_id", "text").alias("tie")), "sizes")
    # Ranges split a source, and a size within it, however many rows share them.
    order = ("source", "size", "tie", "doc_id")
    laid = staged(spark, sized.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *order, F.rand(seed))
        .withColumn("range", F.spark_partition_id()), "size-ranges")
    ranges = laid.groupBy("source", "range").agg(F.count("*").alias("rows"),
                                                 F.sum("size").alias("words"))
    earlier = (Window.partitionBy("source").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select(F.col("source").alias("in_source"), F.col("range").alias("in_range"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")))
    plan = staged(spark, starts.join(targets, F.col("in_source").eqNullSafe(F.col("source")))
                  .drop("source"), "mixing-plan")

    place = F.col("start") + F.row_number().over(
        Window.partitionBy("range", "source").orderBy("size", "tie", "doc_id"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    passed = F.floor(F.col("place") * expected + offset) - F.floor(
        (F.col("place") - 1) * expected + offset)
    return (laid.join(plan, (F.col("range") == F.col("in_range"))
                      & F.col("source").eqNullSafe(F.col("in_source")))
            .withColumn("place", place)
            .select("doc_id", "source", "tie", "size", "source_size", "target",
                    F.least(passed, F.lit(MOST_COPIES)).cast("long").alias("copies")))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return sampled_copies(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document's row, with its own columns, once per copy.

    Rows that agree in id, source and text cannot be told apart; their copies
    are added up and dealt out among them, the remainder to one of them.
    """
    copies = staged(docs.sparkSession, sampled_copies(docs).groupBy(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("tie").alias("__tie"))
        .agg(F.sum("copies").alias("__all"), F.count("*").alias("__rows"))
        .where("__all > 0"), "copies")
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    same = (keyed["__key"] == F.col("__tie")) & keyed.doc_id.eqNullSafe(
        F.col("__id")) & keyed.source.eqNullSafe(F.col("__source"))

    def repeated(rows: DataFrame, times: Column) -> DataFrame:
        return rows.where(times > 0).withColumn(
            "__copy", F.explode(F.sequence(F.lit(1).cast("long"), times))).select(*docs.columns)

    each = repeated(keyed.join(copies, same), F.floor(F.col("__all") / F.col("__rows")))
    rest = copies.where("__rows > 1 and __all % __rows > 0")
    one = (keyed.join(rest, same).groupBy("__id", "__source", "__tie")
           .agg(*[F.first(keyed[c]).alias(c) for c in docs.columns],
                F.first(F.col("__all") % F.col("__rows")).alias("__left")))
    return each.unionByName(repeated(one, F.col("__left")))
