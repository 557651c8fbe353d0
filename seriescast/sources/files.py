"""Write one file per row from the executors, and read files back as rows."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, replace, url_decode, xxhash64

from seriescast.filesystem import FileSystem

# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_files(files: DataFrame, directory: str) -> int:
    """Write each row's ``content`` to ``file_name`` in ``directory``; return the number of files.

    Rows with null content are skipped. The directory is created if it is missing and must be
    reachable from every executor. Each file is written to a temporary path and then renamed, so a
    retried or speculative task cannot leave a partial file under the final name.
    """
    file_system = FileSystem(files.sparkSession, directory)
    file_system.make_folder(directory)
    qualified_path = file_system.qualify(directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = resolve_arrow_filesystem(qualified_path)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name:
                    raise ValueError(
                        f"File name {name!r} points outside of {qualified_path}"
                    )
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py())
                arrow_fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"n_files": [len(batch)]})

    file_counts = _select_non_null_contents(files).mapInArrow(
        write_partition, "n_files bigint"
    )
    return file_counts.agg(F.sum("n_files")).first()[0] or 0


def zip_files(
    files: DataFrame, key: str = "file_name", per_archive: int = 1000
) -> DataFrame:
    """Bundle files into zip archives, returned as rows of ``file_name``, ``content`` and ``n_files``.

    Files with the same ``key`` share an archive, and each archive has about ``per_archive`` files.
    The output is deterministic, regardless of how the input is partitioned.
    """

    def build_archive(group_key: tuple[pa.Scalar], members: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for row in members.sort_by("file_name").to_pylist():
                entry = zipfile.ZipInfo(row["file_name"])
                archive.writestr(entry, row["content"], zipfile.ZIP_DEFLATED)
        name = f"{group_key[0].as_py()}.zip"
        content = buffer.getvalue()
        return pa.table(
            {"file_name": [name], "content": [content], "n_files": [len(members)]}
        )

    archive_id = pmod(xxhash64(key), lit(files.count() // per_archive + 1)).alias(
        "archive"
    )
    grouped = _select_non_null_contents(files, archive_id).groupBy("archive")
    return grouped.applyInArrow(
        build_archive, "file_name string, content binary, n_files bigint"
    )


def read_binary_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each file in ``directory`` as a row of ``file_name`` and binary ``content``."""
    return _select_name_and_content(
        spark.read.format("binaryFile").load(directory), "content"
    )


def read_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each file in ``directory`` as a row of ``file_name`` and its whole text as ``content``."""
    return _select_name_and_content(spark.read.text(directory, wholetext=True), "value")


def _select_non_null_contents(files: DataFrame, *extra_columns: Column) -> DataFrame:
    contents = files.select("file_name", col("content").cast("binary"), *extra_columns)
    return contents.dropna(subset="content")


def _select_name_and_content(files: DataFrame, content_column: str) -> DataFrame:
    # Spark reports URI-encoded names, where "+" is literal. Escape it so it is not decoded as a space.
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return files.select(name.alias("file_name"), col(content_column).alias("content"))


def resolve_arrow_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path, for use inside a task."""
    scheme, path = qualified_path.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )
