"""Folders that jobs write to: a fresh run folder under the cluster's checkpoint directory.

Stores, quarantines, exports and stream checkpoints must live on storage that every
executor and a restarted driver can reach, so they are placed under the folder named by
``spark.checkpoint.dir``. A local temporary folder is used only when the setting is
missing and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the directory set on the SparkContext). When
    neither is set and the master is local, a temporary folder is created and registered
    as the checkpoint directory; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="punchcard-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job (not created until written)."""
    return f"{checkpoint_root(spark)}/punchcard/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of a folder (empty if it does not exist).

    Only folder names are listed (metadata, one entry per partition), never data.
    """
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible direct entries (files and folders) of a folder.

    Hidden entries (leading '.' or '_', such as checksum side files) are skipped; a
    missing folder gives an empty list.
    """
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return [n for n in names if not n.startswith((".", "_"))]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record completed steps)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file, replacing its earlier content."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text, "utf-8"))
    out.close()


def read_note(spark: SparkSession, path: str) -> str:
    """The content of a file written by ``write_note``; empty if there is none."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return ""
    source = fs.open(hpath)
    text = bytes(source.readAllBytes()).decode("utf-8")
    source.close()
    return text


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


#: Lets Spark delete the shuffle files of a query when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_end_with_their_query(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


#: Folders of the copies that the innermost `copies_removed` block has made so far.
_COPIES: ContextVar[list[str] | None] = ContextVar("copies", default=None)


@contextmanager
def copies_removed(spark: SparkSession) -> Iterator[None]:
    """Delete the copies that ``staged`` makes inside the block when it ends.

    Only for blocks that also write their result: a DataFrame that still reads a copy is of no use afterwards.
    """
    made: list[str] = []
    outer = _COPIES.set(made)
    try:
        yield
    finally:
        _COPIES.reset(outer)
        for folder in made:
            remove_own_folder(spark, folder)


def staged_result(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns, staged; the copies made on the way to it are deleted once it is written."""
    folder = run_folder(spark, name)
    with copies_removed(spark):
        result = _written(build(), folder)
    _note_copy(folder)
    return result


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new run folder and read it back.

    For an intermediate that several branches of one plan consume, such as day rows
    that feed both totals and a two-level median: every branch then reads the written
    table, with column pruning, instead of recomputing the whole lineage (a scan and
    aggregation of the raw sessions) once per branch, and a lost executor re-reads the
    table rather than rerunning the upstream stages.

    Nothing else reads the shuffle files behind the table, so they go once it is written. Jobs of many
    steps thus need disk for their largest step, not for all of them together.
    """
    folder = run_folder(df.sparkSession, name)
    _note_copy(folder)
    return _written(df, folder)


def _note_copy(folder: str) -> None:
    if (made := _COPIES.get()) is not None:
        made.append(folder)


def _written(df: DataFrame, folder: str) -> DataFrame:
    spark, path = df.sparkSession, f"{folder}/data"
    with _shuffles_end_with_their_query(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
