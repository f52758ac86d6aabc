"""Direct file I/O from Spark tasks, on any filesystem that Arrow supports."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import files

MANIFEST_DIR = "manifest"
# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_new_folder(spark: SparkSession, path: str) -> str:
    """Return an output folder's fully qualified URI. Raise if it exists, to prevent overwrites."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    return files.qualify_path(spark, path)


def part_name(file_index: int, suffix: str) -> str:
    """Return a part file name for this task. Names sort by partition and are stable on retry."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}{suffix}"


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename on success, so failed tasks publish no partial files."""
    fs, path = _resolve(folder)
    fs.create_dir(path)
    temp_path = posixpath.join(path, f"_{uuid4().hex}.open")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, posixpath.join(path, name))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Run the file-writing tasks and commit their output rows as the manifest."""
    manifest.write.parquet(f"{folder}/{MANIFEST_DIR}")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest of a completed write. Files from failed task attempts are not listed."""
    return spark.read.schema(schema).parquet(f"{folder}/{MANIFEST_DIR}")


def _resolve(uri: str) -> tuple[FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
