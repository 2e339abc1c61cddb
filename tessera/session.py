"""Session helpers: where shared scratch data lives and how lineage is cut.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach (HDFS, S3, a shared mount).  All staging, checkpoints and job outputs
that the library creates on its own go below it.  Only when the setting is
missing (a laptop or a unit test) does the library pick a local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only if unset."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root, for one run."""
    return f"{checkpoint_root(spark)}/tessera-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that lineage cuts wrote within the block, once it ends.

    For jobs that write their result themselves: do so within the block, since
    frames made there cannot be read afterwards.  Only folders that the
    block created are deleted, also if it fails.
    """
    paths: list[str] = []
    outer = _written.set(paths)
    try:
        yield
    finally:
        _written.reset(outer)
        for path in paths:
            _delete_own(spark, path)


def _write_scratch(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new scratch folder, which an open :func:`scratch_tables` block deletes."""
    path = scratch_path(df.sparkSession, name)
    block = _written.get()
    if block is not None:
        block.append(path)
    df.write.parquet(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back, without lineage.

    Iterative jobs call this once per round (or per few rounds) so plans stay
    short and a lost executor recomputes from the last written state rather
    than from round one.  A columnar, compressed Parquet write is several
    times cheaper than an RDD checkpoint of the same rows.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write_scratch(df, "state"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, S3...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its _SUCCESS marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The completely written ``attempt=<id>`` below ``folder``, or None."""
    if not path_exists(spark, folder):
        return None
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(status.getPath().getName() for status in fs.listStatus(root))
    done = (f"{folder.rstrip('/')}/{n}" for n in names if n.startswith("attempt="))
    return next((path for path in done if is_committed(spark, path)), None)


def stage_once(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as a table below ``folder``; if a finished one is there already, that one.

    Every attempt writes to a folder of its own, so what a stopped run left
    behind is neither read nor deleted.
    """
    spark = df.sparkSession
    path = finished_attempt(spark, folder)
    if path is None:
        path = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class StageMismatch(ValueError):
    """Raised when a folder of staged results was made from other input."""


def claim_stage(spark: SparkSession, folder: str, **inputs: DataFrame) -> None:
    """Tie a folder of staged results to the rows of its inputs, or check that it is theirs.

    The first run records the row count and a sum of row hashes of every
    input.  A later run with other rows would silently get the old results
    back; it raises :class:`StageMismatch` instead.  The order of rows and how
    they are split into files make no difference.
    """
    digests = []
    for name, df in sorted(inputs.items()):
        hashes = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
        n, total = df.agg(F.count(F.lit(1)), hashes).first()
        digests.append((name, n, str(total)))
    record = spark.createDataFrame(digests, "name string, n bigint, hashes string")
    kept = stage_once(record, f"{folder.rstrip('/')}/inputs")
    if sorted(tuple(r) for r in kept.collect()) != digests:
        raise StageMismatch(f"{folder} holds results of other input; choose a new folder")


class RoundKeeper:
    """Holds the latest state of an iterative job and cuts its lineage every round.

    Each round's state is written below the reliable checkpoint folder:
    plans stay one round deep, and a lost executor recomputes at most one
    round.  (Persist-and-unpersist chains are avoided on purpose: dropping an
    older cached plan makes Spark rebuild every cache derived from it.)  Once
    a round is committed, the one before it is deleted, so scratch space does
    not grow with the rounds; frames derived from an older round must be
    written before the next call of :meth:`keep`.
    """

    def __init__(self) -> None:
        self.rounds = 0
        self._path: str | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as the new state and drop the state it replaces."""
        spark = df.sparkSession
        path = _write_scratch(df, "round")
        if self._path is not None:
            _delete_own(spark, self._path)
        self.rounds += 1
        self._path = path
        return spark.read.schema(df.schema).parquet(path)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run created itself (see :func:`scratch_path`)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
