"""Mixing sources to target weights.

Every source gets a share of the mix by weight.  Its documents are put in a
random order by a hash of their id, the order is cut into ranges, and running
sums of the sizes (within each range, plus the sums of the ranges before) show
where the source's budget ends.  A budget above the source's size repeats
whole epochs and cuts the last one.

Ranges are equal parts of the hash space and are sized by the source's number
of documents, so a source that holds a third of the corpus is spread over many
tasks, and the cut does not depend on how Spark split the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_RANGE = 10_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, max_epochs: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Targets of ``(source, source_size, n_docs)`` rows, which hold one row per source.

    Sources in code point order, null last, take the ``weights`` in turn.  The
    targets add up to the size of all sources.  None exceeds ``max_epochs``
    times its source's size; what that cuts off goes to the others by weight.

    With ``cap = max_epochs * size``, the capped sources are those with the
    smallest ``cap / weight``.  In that order, source ``i`` is capped exactly
    if ``cap_i / weight_i`` is at most the rest of the total per remaining
    weight, so one pass of running sums settles all of them.  The only data
    here is one small row per source.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    choices = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("weight", F.element_at(
                  choices, ((F.row_number().over(listed) - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))))
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    capped = F.col("cap") <= F.col("level") * F.col("weight")
    # Levels fall after the first source that is not capped; its level holds for all of them.
    rest = F.max(F.when(~F.col("capped"), F.col("level"))).over(every)
    return (ranked.withColumn("level", level).withColumn("capped", capped)
            .withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(rest * F.col("weight")))
            .select("source", "source_size", "n_docs", "target"))


def mix_sources(docs: DataFrame, size: Column, *, id_col: str = "doc_id", source_col: str = "source",
                max_epochs: int = 3, weights: tuple[int, ...] = (1, 2, 3), seed: int = 42,
                docs_per_range: int = DOCS_PER_RANGE) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, one row per row of ``docs``.

    ``taken`` is how much of the document the mix takes, repeats counted: the
    source's whole epochs plus its part of the cut one.  The taken sizes of a
    source add up to its target, rounded down.  A document at the cut is taken
    in part.  A null or negative size counts as 0 and takes nothing.  Null is
    a source of its own.  Rows equal in all columns may trade places at the
    cut, which changes no total.  Columns of ``docs`` named like the new ones
    are replaced.
    """
    docs = docs.withColumn("size", F.greatest(F.coalesce(size.cast("bigint"), F.lit(0)), F.lit(0)).cast("bigint"))
    docs = docs.drop("source_size", "target", "taken")
    source = F.col(source_col).alias("source")
    per_source = docs.select(source, "size").groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(per_source, max_epochs, weights).select(
        F.col("source").alias("__source"), "source_size", "target",
        F.ceil(F.col("n_docs") / docs_per_range).cast("bigint").alias("__ranges"))

    # Draws are uniform in [0, 2^31); a range is an equal part of them.
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 33)
    drawn = (docs.join(targets, F.col(source_col).eqNullSafe(F.col("__source")))
             .withColumn("__draw", draw)
             .withColumn("__range", F.shiftright(F.col("__draw") * F.col("__ranges"), 31)))
    in_order = Window.partitionBy("__source", "__range").orderBy("__draw", id_col, "size")
    ranges = drawn.groupBy("__source", "__range").agg(F.sum("size").alias("__sum"))
    earlier = Window.partitionBy("__source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("__source").alias("__s"), F.col("__range").alias("__r"),
                           F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    placed = (drawn.withColumn("__end", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .join(ranges, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__range") == F.col("__r"))))
    start = F.col("__before") + F.col("__end") - F.col("size")
    budget = F.floor(F.col("target")).cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    cut = budget - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), cut - start))
    taken = (epochs * F.col("size") + part).cast("bigint").alias("taken")
    return placed.select(*[c for c in docs.columns if c != "size"], "size", "source_size", "target", taken)


def mixed_rows(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of the mix itself: each document as often as it is taken.

    Takes the result of :func:`mix_sources` with sizes in words.  A document
    that the cut takes in part comes once more with its first words only.
    Documents of which nothing is taken, and those without words, are left out.
    """
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    rest = F.col("taken") - whole * F.col("size")
    copies = whole + F.when(rest > 0, 1).otherwise(0)
    rows = (mixed.where("size > 0 and taken > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), copies)))
            .withColumn("__rest", F.when(F.col("__copy") > whole, rest)))
    words = F.slice(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0)), 1, F.col("__rest").cast("int"))
    return (rows.withColumn(text_col, F.when(F.col("__rest").isNull(), F.col(text_col))
                            .otherwise(F.array_join(words, " ")))
            .select(*[c for c in mixed.columns if c not in ("size", "source_size", "target", "taken")]))
