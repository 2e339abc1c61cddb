"""Raw text lines from files, numbered by position in their file.

``spark.read.text`` splits large files into byte ranges and reads them in
parallel, but it does not number lines.  :func:`read_lines` recovers exact
1-based line numbers without funnelling a file through one task:

1. each line is tagged with its file, the start offset of the split it came
   from, and a per-task increasing id (ids are consecutive within a split);
2. a small aggregate counts the lines of every (file, split);
3. a running sum over each file's splits, in offset order, gives the number
   of lines before each split.

The per-split table has one row per split -- input size over the split size,
far smaller than the data -- and Catalyst decides how to join it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str], *, relative_to: str | None = None) -> DataFrame:
    """Lines of the text files under ``path`` as ``(path, line_no, line)``.

    ``path`` in the result is the file's URI, or its part below
    ``relative_to`` when that is given.  Line breaks (``\\n``, ``\\r\\n``)
    are removed by the reader; nothing else is changed.
    """
    raw = placed_lines(spark, path)
    numbered = number_lines(raw, raw)
    if relative_to is not None:
        prefix = relative_to.rstrip("/") + "/"
        numbered = numbered.withColumn("path", F.regexp_replace("path", "^.*?" + _regex_quote(_strip_scheme(prefix)), ""))
    return numbered.select("path", "line_no", "line")


def placed_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines as ``(path, block, place, line)``: their file's URI and split, and a number that ascends within it."""
    return spark.read.text([path] if isinstance(path, str) else list(path)).select(
        F.input_file_name().alias("path"), F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def number_lines(rows: DataFrame, every: DataFrame) -> DataFrame:
    """``rows`` with their ``line_no`` in place of ``block`` and ``place``.

    ``every`` holds these columns for all lines of the files that ``rows`` come from.
    """
    splits = every.groupBy("path", "block").agg(F.min("place").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "block", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    line_no = F.col("__before") + (F.col("place") - F.col("__first")) + F.lit(1)
    return (rows.join(splits, ["path", "block"]).withColumn("line_no", line_no.cast("bigint"))
            .drop("block", "place", "__first", "__before"))


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1].lstrip("/") if ":" in path.split("/", 1)[0] else path.lstrip("/")


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "/" else ch for ch in text)
