"""Stored tables: write once per build, reuse only complete builds.

Every stored table lives in ``<root>/<name>/<build id>/`` as Parquet.  Spark's
file committer writes ``_SUCCESS`` only after the whole job has committed, so
a build directory holding ``_SUCCESS`` is complete and any other one is the
remains of an interrupted write.  Readers take the newest complete build and
ignore the rest.  Nothing is ever overwritten or deleted: an interrupted
build is left where it is and a rerun writes a new build beside it, so two
runs never race on the same directory and a rerun after a stop gives exactly
one clean copy of every row.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        str(status.getPath().getName()) for status in fs.listStatus(hpath) if status.isDirectory()
    )


def new_build_id() -> str:
    """Sortable, unique name for one build of a table."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now))
    return f"{stamp}{int((now % 1) * 1e6):06d}-{uuid.uuid4().hex[:8]}"


def complete_build(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete build of ``name`` under ``root``, if any."""
    base = f"{root.rstrip('/')}/{name}"
    for build in reversed(list_dirs(spark, base)):
        candidate = f"{base}/{build}"
        if path_exists(spark, f"{candidate}/{SUCCESS_MARKER}"):
            return candidate
    return None


#: Folders that one task may write to at a time.
OPEN_FOLDERS = 16


@contextmanager
def _unsorted_folders(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open in each folder, instead of sorting all their rows by folder first.

    That sort holds a task's whole share of a table in memory, or spills it.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(OPEN_FOLDERS, int(before))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: Stored tables are read by column many times. Ids and titles repeat, so a long dictionary is much
#: shorter than the values themselves.
FILE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 8 * 1024 * 1024}


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as a new build of table ``name``; return the build path.

    ``partition_by`` names columns with few values.
    """
    path = f"{root.rstrip('/')}/{name}/{new_build_id()}"
    writer = df.write.mode("errorifexists").options(**FILE_OPTIONS)
    if partition_by:
        with _unsorted_folders(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return path


def load_or_build(
    spark: SparkSession,
    root: str,
    name: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the stored table when a complete build exists, else build and store it.

    The result is always read back from storage, which cuts the lineage of the
    build: later jobs start from files, not from the plan that made them.
    """
    path = complete_build(spark, root, name)
    if path is None:
        path = write_table(build(), root, name, partition_by)
    return spark.read.parquet(path)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from ``spark.checkpoint.dir`` or from the folder set on the Spark
    context.  There is deliberately no fallback to a machine-local folder.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        # SparkContext.setCheckpointDir appends a per-context random folder;
        # stored tables belong beside it so later sessions can find them.
        return os.path.dirname(ctx_dir.rstrip("/"))
    raise RuntimeError(
        "No checkpoint folder is set: set spark.checkpoint.dir to a folder "
        "every executor can reach."
    )


def ensure_context_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable when only the conf names the folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_base(spark)}/rdd")


#: Raised whenever a stored stage changes its meaning, so that no job reads what older code stored.
STAGES_VERSION = 3


def _digest(*parts: str) -> str:
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def _location(source_dir: str) -> str:
    return (source_dir if "://" in source_dir else os.path.abspath(source_dir)).rstrip("/")


def input_files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file under ``path``, in order; empty if there is none."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def workspace_for(spark: SparkSession, source_dir: str, tables: Sequence[str]) -> str:
    """Folder for the stored tables derived from the present files of ``tables`` in ``source_dir``.

    A checkpoint folder outlives a session.  When an input file is added or
    replaced, the folder is another one, so no job returns old results.
    """
    files = [line for name in tables for line in input_files(spark, f"{source_dir}/{name}.parquet")]
    return f"{checkpoint_base(spark)}/reelrank/{_digest(_location(source_dir))}/{_digest(str(STAGES_VERSION), *files)}"


def stream_folder_for(spark: SparkSession, source_dir: str, version: int) -> str:
    """Folder for a feed's streams: it stays the same while files arrive, so streams go on where they were."""
    return f"{checkpoint_base(spark)}/reelrank/{_digest(_location(source_dir))}/streams-{version}"
