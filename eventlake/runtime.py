"""Session-level helpers: where jobs keep their state, and bounded broadcasts.

Jobs that write tables, checkpoints or intermediate results put them under the
shared folder the cluster names in ``spark.checkpoint.dir``; a machine-local
temporary folder would not survive the loss of an executor or the driver host.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
# Dimension-like inputs (topic partition floors, run dates) stay far below it.
BROADCAST_ROW_LIMIT = 100_000

# Folders whose files are moved at the same time: a move mostly waits for the file system.
_FOLDERS_AT_ONCE = 16


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster session must name one in ``spark.checkpoint.dir``.  A local-mode
    session without one (a single machine, as in tests) gets a fresh
    temporary folder, since all its executors share that machine's disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (HDFS, object store) "
            "for tables, stream checkpoints and lineage cuts"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of a job; nothing else uses it."""
    return f"{shared_root(spark)}/eventlake/{purpose}-{uuid.uuid4().hex[:12]}"


def run_tag(path: str) -> str:
    """A short identifier derived from a run folder, usable in table names."""
    return path.rsplit("-", 1)[-1]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that the side has at most ``max_rows`` rows.

    Above the bound the side is returned unchanged and the planner falls back to
    a shuffled join, so the broadcast can never grow with the data.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path on any file system Spark reads is a folder."""
    files, target = _file_system(spark, path)
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write job has finished its output at ``path``."""
    files, target = _file_system(spark, f"{path.rstrip('/')}/_SUCCESS")
    return files.exists(target)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    files, target = _file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in files.listStatus(target) if entry.isDirectory()) if files.exists(target) else []


def move_files(spark: SparkSession, source: str, target: str, elsewhere: Mapping[str, str] | None = None) -> set[str]:
    """Move the data files below one folder to the same places below another, or to those that ``elsewhere`` names; returns these places.

    Files keep their names, so a move that was interrupted can be repeated.
    """
    files, root = _file_system(spark, source)
    path_of = spark._jvm.org.apache.hadoop.fs.Path

    def move_folder(place: str) -> tuple[list[str], bool]:
        """Move the files of one folder; returns the folders in it, and whether it had files."""
        folder, inner, any_moved = (elsewhere or {}).get(place.strip("/"), f"{target}{place}"), [], False
        for entry in files.listStatus(path_of(f"{source}{place}")):
            path = entry.getPath()
            name = path.getName()
            if entry.isDirectory():
                inner.append(f"{place}/{name}")
            elif not name.startswith(("_", ".")):
                if not any_moved:
                    files.mkdirs(path_of(folder))
                    any_moved = True
                moved = path_of(f"{folder}/{name}")
                if not files.rename(path, moved) and not files.exists(moved):
                    raise OSError(f"could not move {path} to {folder}")
        return inner, any_moved

    places, folders = set(), [""] if files.exists(root) else []
    with ThreadPoolExecutor(_FOLDERS_AT_ONCE) as pool:
        while folders:
            found = list(pool.map(move_folder, folders))
            places |= {place.strip("/") for place, (_, any_moved) in zip(folders, found, strict=True) if any_moved}
            folders = [name for inner, _ in found for name in inner]
    return places


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    files, target = _file_system(spark, path)
    files.delete(target, True)


def cut_lineage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Materialise a DataFrame as Parquet under the shared root and read it back.

    Used where a plan would otherwise read a table it is about to overwrite.
    """
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block and restore the previous value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
