"""Hadoop file system helpers and the shared folder for intermediate data."""

import logging
import posixpath
import tempfile
import threading
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Spark's own _SUCCESS marker is written before a step's checks run, and can be disabled.
COMPLETION_MARKER = "_COMPLETE"

_local_folder_lock = threading.Lock()


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return posixpath.join(folder, *segments)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A session on one machine gets a temporary folder if the setting is missing. A cluster does
    not, because files on one executor's disk are lost with that executor.
    """
    sc = spark.sparkContext
    with _local_folder_lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if folder:
            return folder
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfold-"))
        return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Generate a unique name for a folder, namespace or database."""
    return f"{prefix}_{uuid.uuid4().hex}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), "tallyfold", make_unique_name(prefix))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given; otherwise generate, log and return a unique path."""
    if not output_dir:
        output_dir = make_unique_path(spark, "output")
        logger.info("writing to %s", output_dir)
    return output_dir


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder that is deleted when Spark's JVM exits."""
    folder = make_unique_path(spark, "work")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as Spark's readers and writers resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partitions in ``folder``; empty if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    prefix = f"{column}="
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def mark_complete(spark: SparkSession, folder: str, payload: str = "") -> None:
    """Write a completion marker to ``folder``, with an optional single-line payload."""
    write_text(spark, join_path(folder, COMPLETION_MARKER), payload + "\n")


def read_completion_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the marker's payload, or None if ``folder`` is unmarked since its last overwrite."""
    path = join_path(folder, COMPLETION_MARKER)
    line = read_text(spark, path) if exists(spark, path) else ""
    # A missing trailing newline means the marker was only partially written.
    return line[:-1] if line.endswith("\n") else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())
