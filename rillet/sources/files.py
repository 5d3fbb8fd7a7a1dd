"""Landed files: manifests, existence checks and header checks on real files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rillet.session import is_local_path, local_path


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder named the way Spark names it."""
    if is_local_path(uri):
        return pyarrow.fs.LocalFileSystem(), local_path(uri)
    return pyarrow.fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(filesystem: pyarrow.fs.FileSystem, root: str, name: str) -> Iterator[pyarrow.NativeFile]:
    """Write ``root/name``, which appears once it is complete; a task that is run again replaces it as a whole.

    Until then it lies in ``root/_unfinished``, a folder that must exist.
    """
    part = f"{root}/_unfinished/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(part, buffer_size=1 << 16) as out:
        yield out
    filesystem.move(part, f"{root}/{name}")


def zone_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Path and byte size of every non-empty file of a zone; file contents are not read.

    Spark's file listing skips zero-byte files, so they never appear here.
    """
    return spark.read.format("binaryFile").load(path).select("path", "length")


def require_dataset(spark: SparkSession, path: str) -> DataFrame:
    """The zone manifest; stops the pipeline when the path is missing or holds no data."""
    try:
        manifest = zone_manifest(spark, path)
    except AnalysisException as e:
        raise FileNotFoundError(f"dataset not found: {path}") from e
    if manifest.where(F.col("length") > 0).limit(1).count() == 0:
        raise FileNotFoundError(f"dataset is empty: {path}")
    return manifest


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """First line and byte size of every text file under ``path``: (file_path, header, size_bytes).

    Only the first block of each file is considered, and within it the line
    with the smallest row id, which is the first line of the file.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    return (
        lines.where(F.col("block_start") == 0)
        .groupBy("file_path")
        .agg(F.min_by("value", "row_id").alias("header"), F.first("size_bytes").alias("size_bytes"))
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path and byte size of every file directly in a folder, or of one file, zero-byte files included.

    The driver lists names and sizes only, without the checksum files that
    Spark keeps beside others.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    filesystem, root = open_folder(full)
    top = filesystem.get_file_info(root)
    if top.type == pyarrow.fs.FileType.NotFound:
        raise FileNotFoundError(f"dataset not found: {folder}")
    if top.is_file:
        found = [(full, top.size)]
    else:
        found = [(f"{full}/{f.base_name}", f.size) for f in filesystem.get_file_info(pyarrow.fs.FileSelector(root))
                 if f.is_file and not (f.base_name.startswith(".") and f.base_name.endswith(".crc"))]
    return spark.createDataFrame(found, "path string, size_bytes bigint")


def exact_headers(spark: SparkSession, path: str, longest: int = 65536) -> DataFrame:
    """First line of every non-empty file, with any byte-order mark: (path, header).

    Spark's text readers remove the mark.  A task holds one file at a time, so
    this is for files of a moderate size, such as those that arrive daily.
    """
    start = F.substring("content", 1, longest).cast("string")
    return spark.read.format("binaryFile").load(path).select(
        "path", F.split(start, "\\r?\\n", 2)[0].alias("header"))


def require_header(spark: SparkSession, path: str, expected: Sequence[str]) -> DataFrame:
    """Fail unless every file's header is exactly the expected names, order and case.

    A byte-order mark before the first name and a file without any line fail too.
    Returns (path, size_bytes, header) of every file; those whose name begins with
    ``_`` or ``.`` are not data.
    """
    wanted = ",".join(expected)
    listed = list_files(spark, path).where(~F.element_at(F.split("path", "/"), -1).rlike("^[_.]"))
    headers = listed.join(exact_headers(spark, path), "path", "left")
    bad = headers.where(~F.col("header").eqNullSafe(wanted)).limit(5).collect()
    if bad:
        raise ValueError(f"unexpected header in {[r['path'] for r in bad]}")
    return headers
