"""Direct file I/O from Spark tasks, for formats that Spark has no reader or writer for.

I/O goes through ``pyarrow.fs``, which supports ``file``, ``hdfs``, ``viewfs``, ``s3`` (also as ``s3a``), ``gs`` and
``abfs`` and takes credentials from each platform's standard environment. It ignores Spark's Hadoop configuration: set
its options in ``spark.calmroads.files.options`` as a URI query string, such as ``region=eu-central-1&scheme=https``.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from calmroads.runtime import register_pickle_by_value
from calmroads.sources.storage import VersionedFolder, qualify_uri

register_pickle_by_value(__name__)

OPTIONS_CONFIG_KEY = "spark.calmroads.files.options"


def get_folder_uri(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI, including options, that ``open_folder`` can open on any executor."""
    uri = qualify_uri(spark, directory).replace("s3a://", "s3://", 1)
    options = spark.conf.get(OPTIONS_CONFIG_KEY, None)
    return f"{uri}?{options}" if options else uri


def open_folder(uri: str) -> fs.SubTreeFileSystem:
    """Return a file system rooted at ``uri``."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return fs.SubTreeFileSystem(path, file_system)


def _write(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system = open_folder(uri)
    created_dirs = set()
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["file_name"].to_pylist(), batch["content"])
    )
    for file_name, file_chunks in groupby(chunks, itemgetter(0)):
        if (parent_dir := file_name.rpartition("/")[0]) not in created_dirs:
            file_system.base_fs.create_dir(file_system.base_path + parent_dir)
            created_dirs.add(parent_dir)
        # Two attempts of the same task may run concurrently, so each writes to its own temporary file.
        temp_name = f".{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(
            temp_name, compression=None, buffer_size=1 << 16
        ) as file:
            for _, content in file_chunks:
                file.write(content.as_buffer())
        file_system.move(temp_name, file_name)
    yield from ()


def write_encoded(
    df: DataFrame,
    encode: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    directory: str,
) -> None:
    """Apply ``encode`` to each partition and stream the chunks to files as they are produced, like ``write_files``."""
    uri = get_folder_uri(df.sparkSession, directory)
    write_df = df.mapInArrow(
        lambda batches: _write(uri, encode(batches)), "file_name string"
    )
    write_df.write.format("noop").mode("append").save()


def write_files(chunks_df: DataFrame, directory: str) -> None:
    """Stream ``file_name, content`` rows to files. Each file's rows must be contiguous and in order."""
    write_encoded(
        chunks_df.selectExpr("file_name", "CAST(content AS binary) AS content"),
        iter,
        directory,
    )


def replace_files(chunks_df: DataFrame, path: str, sort_columns: Sequence[str]) -> str:
    """Replace the export in ``path`` with files of chunks ordered by ``sort_columns``, and return their directory.

    The chunks must be partitioned by ``file_name``. The sort spills to disk and the write is streamed, so a file may
    be of any size. The export is committed only after all files are written.
    """
    sorted_df = chunks_df.sortWithinPartitions("file_name", *sort_columns)
    with VersionedFolder(chunks_df.sparkSession, path).adding() as version_dir:
        write_files(sorted_df, version_dir)
    return version_dir
