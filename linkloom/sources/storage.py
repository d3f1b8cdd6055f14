"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_dirs_to_delete: ContextVar[list[str]] = ContextVar(
    "scratch folders of the innermost block"
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate files, shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique scratch path under the shared directory."""
    scratch_dir = f"{shared_folder(spark).rstrip('/')}/linkloom/{uuid.uuid4().hex}"
    _scratch_dirs_to_delete.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories allocated by ``new_scratch_path`` within this context.

    Any data needed afterwards must be written to a path allocated outside the context.
    """
    scratch_dirs: list[str] = []
    token = _scratch_dirs_to_delete.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_dirs_to_delete.reset(token)
        for scratch_dir in scratch_dirs:
            fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if the output path equals, is inside or contains the input path."""
    canonical_input, canonical_output = (
        _canonicalize_path(spark, path) for path in (input_path, output_path)
    )
    if canonical_input.startswith(canonical_output) or canonical_output.startswith(
        canonical_input
    ):
        raise ValueError(f"The output {output_path} overlaps the input {input_path}")


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    if fs.getScheme() == "file":
        return f"file:{fs.pathToFile(hadoop_path).getCanonicalPath().rstrip('/')}/"
    return f"{hadoop_path.toString().rstrip('/')}/"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
