"""Equi-joins that survive a hot key.

A join key that holds a large share of the rows (a matrix column every row
touches, a department half the staff belongs to) sends all of them, and all
the pairs they form, to a single shuffle partition.  :func:`skew_safe_join`
avoids that in two ways:

* when the other side is small by its counted rows, it is broadcast and the
  large side is never shuffled;
* otherwise the pairs that each key will form are counted from both sides.  A
  key with more rows than one task should sort, or more pairs than it should emit,
  has its rows of the first side spread over several salt values, and the matching
  rows of the other side are replicated once per salt.  All other keys keep
  salt 0, so they shuffle exactly as in a plain join.

The result does not depend on the counts: every salt value of a key meets
every replicated partner row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Pairs of one key that a single task may form.
PAIRS_PER_SALT = 4_000_000
#: Pairs that a task forms on average.
PAIRS_PER_TASK = 2_000_000
#: Rows of one key, on the larger side, that a single task may sort.
ROWS_PER_SALT = 1_000_000

_SALT = "__salt"
_SALTS = "__salts"


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimized plan, in bytes."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    # Estimates of joins can be astronomically large; clamp them to a finite "huge".
    if not isinstance(size, int):
        size = int(size.toString()) if size.bitLength() < 62 else 1 << 62
    return min(size, 1 << 62)


def broadcast_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    value = str(value).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if value.endswith(suffix):
            return int(float(value[: -len(suffix)]) * units[suffix])
    return int(value)


def _row_bytes(df: DataFrame) -> int:
    """Bytes that a row takes in memory, at Spark's default size of each column's type."""
    return 8 + df._jdf.schema().defaultSize()


def fits_broadcast(df: DataFrame, rows: int | None = None) -> bool:
    """True when ``df`` takes no more memory than the session's broadcast threshold.

    Estimates from compressed files, or from before an ``explode``, can be far
    too low, so a table that looks small has its rows counted unless the caller
    knows their number.
    """
    limit = broadcast_threshold(df)
    if limit <= 0 or (rows is None and estimated_bytes(df) > limit):
        return False
    most = limit // _row_bytes(df)
    return (df.limit(most + 1).count() if rows is None else rows) <= most


def _count_per_key(big: DataFrame, small: DataFrame, big_keys: Sequence[str], small_keys: Sequence[str]) -> DataFrame:
    """For every key that both sides hold, its rows in ``big`` and the pairs that it forms."""
    left = big.groupBy(*big_keys).agg(F.count(F.lit(1)).alias("__left_rows"))
    right = small.groupBy(*[F.col(s).alias(b) for b, s in zip(big_keys, small_keys)]).agg(
        F.count(F.lit(1)).alias("__right_rows"))
    return left.join(right, list(big_keys)).select(
        *big_keys, "__left_rows", (F.col("__left_rows").cast("double") * F.col("__right_rows")).alias("__pairs"))


def _too_large(counts: DataFrame, big_keys: Sequence[str], pairs_per_salt: int) -> DataFrame:
    wanted = F.greatest(F.ceil(F.col("__pairs") / F.lit(pairs_per_salt)), F.ceil(F.col("__left_rows") / F.lit(ROWS_PER_SALT)))
    salts = F.least(F.col("__left_rows"), wanted).cast("int")
    return counts.select(*big_keys, salts.alias(_SALTS)).where(F.col(_SALTS) > 1)


def hot_keys(big: DataFrame, small: DataFrame, big_keys: Sequence[str], small_keys: Sequence[str],
             pairs_per_salt: int) -> DataFrame:
    """Keys with too many pairs or rows for one task, with a salt count each.

    A key gets one salt per ``pairs_per_salt`` pairs or ``ROWS_PER_SALT`` rows of
    ``big``, whichever makes more, but no more than it has rows there.
    """
    return _too_large(_count_per_key(big, small, big_keys, small_keys), big_keys, pairs_per_salt)


def _divide(df: DataFrame, pairs: float, *keys: str) -> DataFrame:
    """``df`` divided by ``keys`` among as many tasks as ``pairs`` need; as it is if one is enough."""
    if pairs <= PAIRS_PER_TASK:
        return df
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(pairs / PAIRS_PER_TASK)), *keys)


def skew_safe_join(big: DataFrame, small: DataFrame, big_keys: Sequence[str],
                   small_keys: Sequence[str], *, salt_of: Sequence[Column] | None = None,
                   pairs_per_salt: int = PAIRS_PER_SALT, allow_broadcast: bool = True) -> DataFrame:
    """Inner equi-join ``big.big_keys == small.small_keys``; all columns of both sides kept.

    Column names of the two sides must not clash.  ``salt_of`` lists the
    columns hashed to pick a hot row's salt (default: all columns of ``big``).
    """
    cond = [big[b] == small[s] for b, s in zip(big_keys, small_keys)]
    if allow_broadcast and fits_broadcast(small):
        return big.join(F.broadcast(small), cond, "inner")
    counts = cut_lineage(_count_per_key(big, small, big_keys, small_keys))
    pairs = counts.agg(F.sum("__pairs")).first()[0] or 0
    hot = cut_lineage(_too_large(counts, big_keys, pairs_per_salt))
    if hot.isEmpty():
        big, small = _divide(big, pairs, *big_keys), _divide(small, pairs, *small_keys)
        return big.join(small, [big[b] == small[s] for b, s in zip(big_keys, small_keys)], "inner")
    hot_big = hot.select(*[F.col(b).alias(b) for b in big_keys], F.col(_SALTS))
    hot_small = hot.select(*[F.col(b).alias(s) for b, s in zip(big_keys, small_keys)],
                           F.col(_SALTS).alias(_SALTS + "_r"))
    spread = salt_of if salt_of is not None else [F.col(c) for c in big.columns]
    big_salted = (big.join(hot_big, list(big_keys), "left")
                  .withColumn(_SALT, F.when(F.col(_SALTS).isNull(), F.lit(0))
                              .otherwise(F.pmod(F.xxhash64(*spread), F.col(_SALTS)).cast("int")))
                  .drop(_SALTS))
    small_salted = (small.join(hot_small, list(small_keys), "left")
                    .withColumn(_SALT + "_r", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col(_SALTS + "_r") - 1, F.lit(0)))))
                    .drop(_SALTS + "_r"))
    big_salted = _divide(big_salted, pairs, *big_keys, _SALT)
    small_salted = _divide(small_salted, pairs, *small_keys, _SALT + "_r")
    cond = [big_salted[b] == small_salted[s] for b, s in zip(big_keys, small_keys)]
    cond.append(big_salted[_SALT] == small_salted[_SALT + "_r"])
    return big_salted.join(small_salted, cond, "inner").drop(_SALT, _SALT + "_r")
