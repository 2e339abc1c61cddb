"""Sparse matrix operators on coordinate tables ``(i BIGINT, j BIGINT, v DOUBLE)``.

A matrix is a bag of stored entries: no shape, no order, repeated
coordinates add up, negative indices are ordinary and a cell exists only
where something was stored.  Every operator here is a declarative plan --
joins on the shared index, aggregations with map-side partial sums -- so a
product never materialises its partial products between the join and the
sum, and a hot shared index is salted rather than funnelled into one task.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import PAIRS_PER_SALT, broadcast_threshold, fits_broadcast, skew_safe_join
from tessera.session import RoundKeeper, cut_lineage

#: Products that one task sums up.
PAIRS_PER_TASK = 1_000_000
#: Entries of one row that travel as one list.
ENTRIES_PER_PACK = 1_000
#: Entries that one task groups by cell.
ENTRIES_PER_TASK = 500_000
#: Length up to which a vector with a number per column is sent to every executor.
COLUMNS_TO_BROADCAST = 8_000_000
#: Entries of one row that a single task may take.
ENTRIES_PER_ROW_TASK = 2_000_000

# -- sums ---------------------------------------------------------------------


def _is_negative_zero(v: Column) -> Column:
    return (v == 0) & v.cast("string").startswith("-")


def signed_sum(v: Column) -> Column:
    """``sum(v)`` that keeps ``-0.0`` when every non-null term is ``-0.0``.

    Spark's ``sum`` starts from ``0.0`` and so turns a lone ``-0.0`` into
    ``0.0``; plain IEEE addition of ``-0.0`` terms keeps the sign.
    """
    all_neg_zero = F.bool_and(v.isNull() | _is_negative_zero(v)) & (F.count(v) > 0)
    return F.when(all_neg_zero, F.lit(-0.0)).otherwise(F.sum(v))


def sum_cells(entries: DataFrame, *, keep_negative_zero: bool = False) -> DataFrame:
    """One row per stored coordinate ``(i, j)``; ``v`` sums its non-null values.

    NaN and infinities propagate; ``v`` is null only when every value of the
    cell is null; cells that sum to zero are kept.
    """
    total = signed_sum(F.col("v")) if keep_negative_zero else F.sum("v")
    return entries.groupBy("i", "j").agg(total.alias("v"))


# -- products -----------------------------------------------------------------


def partial_products(m: DataFrame, n: DataFrame, *, pairs_per_salt: int = PAIRS_PER_SALT) -> DataFrame:
    """One row per pair of an M entry ``(i, k)`` and an N entry ``(k, j)``: ``v = M.v * N.v``.

    Repeated entries pair separately.  The join key is M's column, which can
    be very hot (one column referenced by a large share of rows); it is
    salted by :func:`~tessera.operators.joins.skew_safe_join` unless N is
    small enough to broadcast.
    """
    left = m.select(F.col("i").alias("__i"), F.col("j").alias("__k"), F.col("v").alias("__a"))
    right = n.select(F.col("i").alias("__k2"), F.col("j").alias("__j"), F.col("v").alias("__b"))
    pairs = skew_safe_join(left, right, ["__k"], ["__k2"], pairs_per_salt=pairs_per_salt)
    return pairs.select(F.col("__i").alias("i"), F.col("__j").alias("j"),
                        (F.col("__a") * F.col("__b")).alias("v"))


def _count_pairs(m: DataFrame, n: DataFrame) -> tuple[int, int]:
    """Entries of M, and pairs that they form with N's entries, from counts per shared index."""
    left = m.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("l"))
    right = n.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("r"))
    entries, pairs = left.join(right, "k", "left").agg(
        F.sum("l"), F.sum(F.col("l").cast("double") * F.coalesce("r", F.lit(0)))).first()
    return int(entries or 0), int(pairs or 0)


def _tasks_for(df: DataFrame, pairs: int) -> int:
    """Tasks among which to divide ``pairs`` products, so that each can sum up its own in memory."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / PAIRS_PER_TASK))


def _packed(entries: DataFrame, key: str, *values: str) -> DataFrame:
    """``(key, pack)``: the entries of each key as lists of about ``ENTRIES_PER_PACK`` at most."""
    packs = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(key)) / F.lit(ENTRIES_PER_PACK))
    return (entries.withColumn("__n", packs).groupBy(key, F.pmod(F.xxhash64(*values), F.col("__n")).alias("__pack"))
            .agg(F.collect_list(F.struct(*values)).alias("pack")).drop("__pack"))


def _crowded_rows(m: DataFrame) -> DataFrame | None:
    """``(i)``: rows with more entries than one task should take; None if there are none.

    Entries are counted for groups of rows first, so that usually no single row is counted.
    """
    group = F.pmod(F.xxhash64("i"), F.lit(4096))
    full = [r[0] for r in m.groupBy(group.alias("g")).count().where(F.col("count") > ENTRIES_PER_ROW_TASK).collect()]
    if not full:
        return None
    crowded = cut_lineage(m.where(group.isin(full)).groupBy("i").count().where(F.col("count") > ENTRIES_PER_ROW_TASK).select("i"))
    return None if crowded.isEmpty() else crowded


def matmul(m: DataFrame, n: DataFrame, *, keep_negative_zero: bool = False,
           pairs_per_salt: int = PAIRS_PER_SALT) -> DataFrame:
    """Sparse product ``C = M x N``: ``C[i, j] = sum_k M[i, k] * N[k, j]``.

    A cell exists exactly when some ``k`` is stored on both sides; null
    products are skipped, zero sums kept, NaN and infinities propagate.

    An entry of M travels to the task of its row ``i`` together with the row of N
    that it meets, as one list.  The products are formed and summed up there, so
    neither they nor partial sums are shuffled.  Where N's rows are short, or
    a row of M has too many entries for one task, partial sums per cell are
    shuffled instead.
    """
    m, n = m.select("i", "j", "v"), n.select("i", "j", "v")
    entries, pairs = _count_pairs(m, n)
    if pairs < 3 * entries:
        return sum_cells(partial_products(m, n, pairs_per_salt=pairs_per_salt), keep_negative_zero=keep_negative_zero)
    crowded = _crowded_rows(m)
    if crowded is not None:
        apart = sum_cells(partial_products(m.join(crowded, "i", "left_semi"), n, pairs_per_salt=pairs_per_salt),
                          keep_negative_zero=keep_negative_zero)
        m = m.join(crowded, "i", "left_anti")
    left = m.select("i", F.col("j").alias("__k"), F.col("v").alias("__a"))
    right = _packed(n.select(F.col("i").alias("__k2"), "j", F.col("v").alias("b")), "__k2", "j", "b")
    if fits_broadcast(n):  # judged by entries, since lists differ in length
        joined = left.join(F.broadcast(right), F.col("__k") == F.col("__k2"))
    else:
        joined = skew_safe_join(left, right, ["__k"], ["__k2"], allow_broadcast=False,
                                pairs_per_salt=max(1, pairs_per_salt // ENTRIES_PER_PACK))
    met = (joined.select("i", "__a", F.col("pack.j").alias("j"), F.col("pack.b").alias("b"))
           .repartition(_tasks_for(m, pairs), "i"))
    products = (met.select("i", "__a", F.explode(F.arrays_zip("j", "b")).alias("c"))
                .select("i", F.col("c.j").alias("j"), (F.col("__a") * F.col("c.b")).alias("v")))
    cells = sum_cells(products, keep_negative_zero=keep_negative_zero)
    return cells if crowded is None else cells.unionByName(apart)


def matmul_vector(m: DataFrame, x: DataFrame) -> DataFrame:
    """``M x x`` for a column vector stored as a one-column matrix ``(i, 0, v)``."""
    return matmul(m, x)


def gram_matrix(m: DataFrame, *, pairs_per_salt: int = PAIRS_PER_SALT) -> DataFrame:
    """``M^T M``: ``G[a, b] = sum_i M[i, a] * M[i, b]``, columns ``(a, b, v)``.

    Every ordered pair of stored rows sharing ``i`` contributes its product
    (repeated rows pair separately; summing repeats first would turn
    ``-inf + inf`` pairs into a signed infinity).  Only pairs with
    ``a <= b`` are formed and the upper triangle is mirrored, which halves
    the rows that reach the final aggregation.
    """
    rows = m.select("i", "j", "v")
    left = rows.select(F.col("i").alias("__i"), F.col("j").alias("a"), F.col("v").alias("__va"))
    right = rows.select(F.col("i").alias("__i2"), F.col("j").alias("b"), F.col("v").alias("__vb"))
    pairs = (skew_safe_join(left, right, ["__i"], ["__i2"], pairs_per_salt=pairs_per_salt)
             .where(F.col("a") <= F.col("b"))
             .select("a", "b", (F.col("__va") * F.col("__vb")).alias("v")))
    upper = pairs.groupBy("a", "b").agg(F.sum("v").alias("v"))
    cell, mirrored = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = F.when(F.col("a") < F.col("b"), F.array(cell, mirrored)).otherwise(F.array(cell))
    return upper.select(F.explode(both).alias("c"), "v").select("c.a", "c.b", "v")


def merge_products(stored: DataFrame, m: DataFrame, n: DataFrame, more_m: DataFrame, more_n: DataFrame, *,
                   pairs_per_salt: int = PAIRS_PER_SALT) -> DataFrame:
    """Bring a stored product ``M x N`` up to date with entries added to M or N.

    ``stored`` is the product of ``m`` and ``n``, ``more_m`` and ``more_n`` are the
    added entries.  Only pairs that hold an added entry are formed.  Returns every
    cell of the updated product as ``(i, j, old_v, new_v, touched)``: ``old_v`` is
    null where nothing was stored, and ``touched`` marks the cells that an added
    entry takes part in, also if their value stays the same.

    All cells of a row are summed up in one task, divided as by :func:`matmul`, so
    a product that comes straight from there is not shuffled again.
    """
    tasks = _tasks_for(m, _count_pairs(m, n)[1])
    both = m.select("i", "j", "v").unionByName(more_m.select("i", "j", "v"))
    added = (partial_products(more_m, n, pairs_per_salt=pairs_per_salt)
             .unionByName(partial_products(both, more_n, pairs_per_salt=pairs_per_salt)))
    cells = (stored.select("i", "j", "v").repartition(tasks, "i").withColumn("added", F.lit(False))
             .unionByName(added.repartition(tasks, "i").withColumn("added", F.lit(True))))
    return cells.groupBy("i", "j").agg(
        F.sum(F.when(~F.col("added"), F.col("v"))).alias("old_v"),
        F.sum("v").alias("new_v"),
        F.bool_or("added").alias("touched"))


# -- summaries ----------------------------------------------------------------


def row_sums(m: DataFrame) -> DataFrame:
    """Per row ``i``: stored entries (nulls included) and the sum of non-null values."""
    return m.groupBy("i").agg(F.count(F.lit(1)).alias("entries"), F.sum("v").alias("total"))


def column_sums(m: DataFrame) -> DataFrame:
    """Per column ``j``: stored entries (nulls included) and the sum of non-null values."""
    return m.groupBy("j").agg(F.count(F.lit(1)).alias("entries"), F.sum("v").alias("total"))


def _nonfinite(v: Column) -> Column:
    return F.isnan(v) | (F.abs(v) == F.lit(float("inf")))


def matrix_profile(m: DataFrame, name: str) -> DataFrame:
    """One data-quality row for a stored matrix.

    entries, distinct cells, distinct row and column indices, cells stored on
    several rows, null values, NaN or infinite values, zeros, and rows with a
    negative index.  Two aggregations: per cell, then one global row over the
    cells.  Few entries share a cell, so they are divided by cell before they are
    grouped; a task then holds a bounded number, whatever the size of the files.
    """
    v = F.col("v")
    tasks = math.ceil(m.count() / ENTRIES_PER_TASK)
    if tasks > 1:
        m = m.repartition(tasks, "i", "j")
    per_cell = m.groupBy("i", "j").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(_nonfinite(v)).alias("nonfinite"),
        F.count_if(v == 0).alias("zeros"))
    neg = (F.col("i") < 0) | (F.col("j") < 0)
    return per_cell.agg(
        F.lit(name).alias("matrix"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("entries"),
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("i").alias("row_indices"),
        F.count_distinct("j").alias("col_indices"),
        F.count_if(F.col("n") > 1).alias("repeated_cells"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce(F.sum("nonfinite"), F.lit(0)).cast("bigint").alias("nonfinite_values"),
        F.coalesce(F.sum("zeros"), F.lit(0)).cast("bigint").alias("zero_values"),
        F.coalesce(F.sum(F.when(neg, F.col("n"))), F.lit(0)).cast("bigint").alias("negative_indices"))


def frobenius_norm(m: DataFrame) -> DataFrame:
    """``sqrt(sum of squared cell values)`` over the non-null summed cells; one row."""
    cells = sum_cells(m)
    return cells.agg(F.sqrt(F.coalesce(F.sum(F.col("v") * F.col("v")), F.lit(0.0))).alias("norm"))


def top_cells_per_row(cells: DataFrame, k: int = 3, decimals: int | None = None) -> DataFrame:
    """The ``k`` largest cells of each row ``i``: ``(i, place, j, v)``.

    Null and NaN cells are left out; ties go to the smaller ``j``.  The
    ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so each task ships at most ``k`` rows per ``i``.
    With ``decimals``, cells are compared rounded, so that sums that differ
    only by the order of their terms tie.
    """
    size = F.col("v") if decimals is None else F.round("v", decimals)
    ranked = cells.where(F.col("v").isNotNull() & ~F.isnan("v")).withColumn(
        "place", F.row_number().over(Window.partitionBy("i").orderBy(size.desc(), F.col("j"))))
    return ranked.where(F.col("place") <= k).select("i", F.col("place").cast("int"), "j", "v")


def matmul_row_top_cells(m: DataFrame, n: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` strongest cells of every row of ``M x N``."""
    return top_cells_per_row(matmul(m, n), k)


# -- validation ---------------------------------------------------------------


def _with_partner_flag(m: DataFrame, n: DataFrame) -> DataFrame:
    keys = n.select(F.col("i").alias("__k")).distinct().withColumn("__partner", F.lit(True))
    if fits_broadcast(keys):
        keys = F.broadcast(keys)
    return m.join(keys, m["j"] == keys["__k"], "left").drop("__k")


def invalid_matrix_entries(m: DataFrame, n: DataFrame) -> DataFrame:
    """Entries of M that would make ``M x N`` surprising, each with its first reason.

    Reasons in order: ``null_value``, ``not_finite``, ``negative_index``,
    ``no_partner`` (no N row has ``i`` equal to this ``j``).  Repeated rows
    are reported repeatedly; clean rows give nothing.
    """
    v = F.col("v")
    flagged = _with_partner_flag(m.select("i", "j", "v"), n)
    reason = (F.when(v.isNull(), F.lit("null_value"))
              .when(_nonfinite(v), F.lit("not_finite"))
              .when((F.col("i") < 0) | (F.col("j") < 0), F.lit("negative_index"))
              .when(F.col("__partner").isNull(), F.lit("no_partner")))
    return flagged.select("i", "j", "v", reason.alias("reason")).where(F.col("reason").isNotNull())


# -- iterative and approximate --------------------------------------------------


def _finite_cells(m: DataFrame) -> DataFrame:
    cells = sum_cells(m)
    return cells.where(F.col("v").isNotNull() & ~_nonfinite(F.col("v")))


def dominant_singular_value(m: DataFrame, *, tolerance: float = 1e-12,
                            max_iterations: int = 500, steps_per_checkpoint: int = 4) -> DataFrame:
    """Largest singular value of M by power iteration on ``M^T M``; one row ``sigma``.

    Each step is two distributed sparse matrix-vector products
    (``u = M x``, ``y = M^T u``).  M is first divided by its Frobenius norm,
    which bounds every singular value by one, so ``steps_per_checkpoint``
    steps run as one plan without overflow and without a scalar from the
    driver; the vector is then checkpointed, renormalised, and its growth over
    these steps gives the estimate.  Its changes shrink by a steady factor, so
    iteration stops once the sum of all changes to come is below ``tolerance``
    times the estimate.  Absent cells are zero; cells that are null or not
    finite are left out.

    The cells stay on the executors, divided by row, and every executor gets the
    vector ``x`` with one number per column.  ``u`` then arises where its rows
    are used, and a step shuffles only sums per column.  With more than
    ``COLUMNS_TO_BROADCAST`` columns, or a row too large for one task, the cells are
    shuffled instead.
    """
    spark = m.sparkSession
    stored = cut_lineage(_finite_cells(m))
    # The vectors hold one row per distinct column (x) or row (u) of M, so
    # their size is known before the loop.
    dims = stored.agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("fro"),
                      F.count_distinct("i").alias("rows"), F.count_distinct("j").alias("cols")).collect()[0]
    fro = dims["fro"]
    if not fro or not math.isfinite(fro):
        return spark.createDataFrame([(0.0 if not fro else float(fro),)], "sigma double")
    cells = stored.select("i", "j", (F.col("v") / F.lit(fro)).alias("v"))
    x = cut_lineage(
        cells.select("j").distinct()
        .select(F.col("j"), (F.lit(1.0) + (F.pmod(F.xxhash64("j"), F.lit(997)) / F.lit(997.0))).alias("x")))
    limit = broadcast_threshold(cells)
    wide = 32  # bytes per (index, value) row, with overhead
    by_row = dims["cols"] <= COLUMNS_TO_BROADCAST and limit > 0 and _crowded_rows(cells) is None
    if by_row:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        cells = cells.repartition(parts, "i").sortWithinPartitions("i").persist(StorageLevel.MEMORY_AND_DISK)

    def side(df: DataFrame, rows: int) -> DataFrame:
        return F.broadcast(df) if 0 < rows * wide <= limit else df

    def step(x: DataFrame) -> DataFrame:
        if by_row:
            u = cells.join(F.broadcast(x), "j").groupBy("i").agg(F.sum(F.col("v") * F.col("x")).alias("u"))
            return cells.join(u.hint("merge"), "i").groupBy("j").agg(F.sum(F.col("v") * F.col("u")).alias("x"))
        u = cells.join(side(x, dims["cols"]), "j").groupBy("i").agg(F.sum(F.col("v") * F.col("x")).alias("u"))
        return cells.join(side(u, dims["rows"]), "i").groupBy("j").agg(
            F.sum(F.col("v") * F.col("u")).alias("x"))

    sigma, last_change = 0.0, math.inf
    keeper = RoundKeeper()
    done = 0
    try:
        while done < max_iterations:
            batch = min(steps_per_checkpoint, max_iterations - done)
            for _ in range(batch):
                x = step(x)
            state = keeper.keep(x)
            done += batch
            a = state.agg(F.sum(F.col("x") * F.col("x")).alias("a")).collect()[0]["a"] or 0.0
            if a == 0.0:
                sigma = 0.0
                break
            # From a vector of length one, each step grows it towards sigma^2 times.
            estimate = a ** (0.25 / batch)
            x = state.select("j", (F.col("x") / F.lit(a ** 0.5)).alias("x"))
            change = abs(estimate - sigma)
            shrinks = change / last_change if last_change else 0.0
            sigma, last_change = estimate, change
            # Near the rounding error the factor means nothing, but then the change itself is small enough.
            if change <= tolerance * estimate or (
                    0 < shrinks < 0.1 and change * shrinks / (1 - shrinks) <= tolerance * estimate):
                break
        else:
            raise RuntimeError(f"the singular value has not settled after {max_iterations} steps")
    finally:
        if by_row:
            cells.unpersist()
    return spark.createDataFrame([(float(sigma * fro),)], "sigma double")


def _numbered(ids: DataFrame) -> DataFrame:
    """``(id, n)``: the distinct ids numbered from 0 without gaps, in no particular order.

    Rows are numbered within their partition; only one count per partition is
    needed to place the partitions one after another.
    """
    position = F.monotonically_increasing_id()
    placed = cut_lineage(ids.distinct().withColumn("p", position)).select(
        "id", F.shiftright("p", 33).alias("part"), F.col("p").bitwiseAND(F.lit((1 << 33) - 1)).alias("k"))
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("c"))
    before = F.sum("c").over(Window.orderBy("part")) - F.col("c")
    return placed.join(parts.select("part", before.alias("before")), "part").select(
        "id", (F.col("before") + F.col("k")).cast("int").alias("n"))


def low_rank_factors(m: DataFrame, *, rank: int = 8, iterations: int = 15,
                     reg: float = 0.05, seed: int = 7):
    """Fit row and column factors whose dot products approximate M's stored cells.

    Uses Spark ML's alternating least squares on the finite summed cells.
    Returns ``(row_factors, column_factors)`` DataFrames ``(id, factors)``.
    The fit takes 32-bit numbers only, so rows and columns are numbered for it;
    their ids may be any 64-bit values.
    """
    from pyspark.ml.recommendation import ALS

    cells = cut_lineage(_finite_cells(m))
    rows = cut_lineage(_numbered(cells.select(F.col("i").alias("id"))))
    cols = cut_lineage(_numbered(cells.select(F.col("j").alias("id"))))
    train = (cells.join(rows.select(F.col("id").alias("i"), F.col("n").alias("row")), "i")
             .join(cols.select(F.col("id").alias("j"), F.col("n").alias("col")), "j")
             .select("row", "col", F.col("v").alias("rating")))
    model = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="row", itemCol="col",
                ratingCol="rating", nonnegative=False, seed=seed,
                coldStartStrategy="nan").fit(train)

    def with_ids(factors: DataFrame, numbers: DataFrame) -> DataFrame:
        return factors.withColumnRenamed("id", "n").join(numbers, "n").select("id", F.col("features").alias("factors"))

    return with_ids(model.userFactors, rows), with_ids(model.itemFactors, cols)


def reconstruct(cells: DataFrame, row_factors: DataFrame, col_factors: DataFrame) -> DataFrame:
    """Cells ``(i, j, v)`` with ``estimate``, the dot product of their row and column factors."""
    rf = row_factors.select(F.col("id").alias("i"), F.col("factors").alias("__rf"))
    cf = col_factors.select(F.col("id").alias("j"), F.col("factors").alias("__cf"))
    joined = cells.join(rf, "i", "left").join(cf, "j", "left")
    dot = F.aggregate(F.zip_with("__rf", "__cf", lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t)
    return joined.select("i", "j", "v", dot.alias("estimate"))


def sampled_matmul(m: DataFrame, n: DataFrame, *, rate: float = 0.1, seed: int = 11) -> DataFrame:
    """Unbiased estimate of ``M x N`` from a sample of its partial products.

    An entry of M weighs its size times the summed sizes of the N row that it
    meets, which is what its products add to the result.  It is kept with
    probability ``p = rate + (1 - rate) * min(1, rate * weight / mean weight)``
    and counts ``1 / p`` times, so the expected value of every cell is the exact
    one, heavy entries are always kept, and no value grows more than
    ``1 / rate`` times.  At most about twice ``rate`` of M's entries take part,
    in a hot column as elsewhere; a rate of 1 gives the exact product.  Entries
    with a weight that is not finite are always kept.

    The coin is a hash of the entry and ``seed``, so reruns and recomputed tasks
    draw the same sample.  Output ``(i, j, v)``.
    """
    if not 0 < rate <= 1:
        raise ValueError("rate must be above 0 and at most 1")
    sizes = n.groupBy(F.col("i").alias("__k")).agg(F.sum(F.abs("v")).alias("__s"))
    a = m.where(F.col("v").isNotNull()).select("i", "j", "v")
    # Written once, since both the mean and every step of the product read it.
    weighed = cut_lineage(skew_safe_join(a, sizes, ["j"], ["__k"]).select(
        "i", "j", "v", (F.abs("v") * F.coalesce("__s", F.lit(0.0))).alias("w")))
    finite = F.when(~_nonfinite(F.col("w")), F.col("w"))
    mean = weighed.agg(F.avg(finite).alias("mean")).first()["mean"] or 0.0
    share = F.lit(1.0) if mean == 0.0 else F.least(F.lit(1.0), F.lit(rate / mean) * finite)
    p = F.coalesce(F.lit(rate) + F.lit(1 - rate) * share, F.lit(1.0))
    coin = (F.pmod(F.xxhash64("i", "j", "v", F.lit(seed)), F.lit(1 << 30)) + F.lit(0.5)) / F.lit(float(1 << 30))
    kept = weighed.withColumn("p", p).where(coin < F.col("p")).select("i", "j", (F.col("v") / F.col("p")).alias("v"))
    return matmul(kept, n)


def _nonzero_cells(m: DataFrame) -> DataFrame:
    """Summed cells without those that count as zero: not finite, or smaller than 1e-9."""
    return sum_cells(m).where(~_nonfinite(F.col("v")) & (F.abs("v") >= 1e-9))


def related_columns(m: DataFrame, k: int = 10) -> DataFrame:
    """``(a, place, b, similarity)``: for every column, the ``k`` others with the largest cosine above zero.

    Repeated entries add up first; cells whose sum is not finite, or smaller
    than 1e-9, count as zero.  The cosine is rounded to six decimals and ties go
    to the smaller column.
    """
    cells = cut_lineage(_nonzero_cells(m))
    length = cells.groupBy(F.col("j").alias("a")).agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    similarity = F.round(F.col("v") / (F.col("length") * F.col("other")), 6)
    pairs = (gram_matrix(cells).where("a <> b").join(length, "a")
             .join(length.select(F.col("a").alias("b"), F.col("length").alias("other")), "b")
             .select("a", "b", similarity.alias("similarity")).where("similarity > 0"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("similarity"), "b"))
    return pairs.withColumn("place", place).where(F.col("place") <= k).select("a", "place", "b", "similarity")


def recommended_columns(m: DataFrame, k: int = 10, *, pairs_per_salt: int = PAIRS_PER_SALT) -> DataFrame:
    """``(i, place, b, score)``: for every row, the ``k`` columns without a value in it that match it best.

    A column ``b`` scores the row's cells in all columns that have ``b`` among their
    ``k`` :func:`related_columns`, each times that similarity.  Scores are rounded
    to eight decimals, only those above zero count, and ties go to the smaller
    column.  Cells that count as zero there do so here.

    The row's own cells travel with the scores as marks, so that one aggregation
    both adds up the scores and finds the columns to leave out.
    """
    cells = cut_lineage(_nonzero_cells(m))
    related = cut_lineage(related_columns(cells, k).select("a", "b", "similarity"))
    terms = skew_safe_join(cells, related, ["j"], ["a"], pairs_per_salt=pairs_per_salt).select(
        "i", "b", (F.col("v") * F.col("similarity")).alias("term"), F.lit(False).alias("has"))
    own = cells.select("i", F.col("j").alias("b"), F.lit(0.0).alias("term"), F.lit(True).alias("has"))
    scores = (terms.unionByName(own).groupBy("i", "b")
              .agg(F.round(F.sum("term"), 8).alias("score"), F.bool_or("has").alias("has"))
              .where(~F.col("has") & (F.col("score") > 0)))
    best = top_cells_per_row(scores.select("i", F.col("b").alias("j"), F.col("score").alias("v")), k)
    return best.select("i", "place", F.col("j").alias("b"), F.col("v").alias("score"))
