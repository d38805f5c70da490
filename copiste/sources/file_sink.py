"""A Spark sink for files that people or other programs open.

Tasks write under a folder of their own. Only when all of them have succeeded are the files
moved to their names, each in one step. A failed or repeated task therefore leaves neither a part
of a file nor a second copy of it, and a repeated run replaces the files of the same names.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from copiste.session import output_folder, ship_by_value

SINK = "copiste_files"
MOVES_AT_ONCE = 16
MANIFEST_SCHEMA = "path string, n_parts bigint, n_bytes bigint"


@dataclass
class _Written(WriterCommitMessage):
    """Files of one task: (path below the output folder, rows that made it up, bytes, where it is now)."""

    files: list[tuple[str, int, int, str]]


class FileWriter(DataSourceArrowWriter):
    def __init__(self, base: str, manifest: str):
        self.base = base
        self.manifest = manifest
        self.pending = f"_pending-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        fs, root = pafs.FileSystem.from_uri(self.base)
        folder = f"{root}/{self.pending}/{uuid.uuid4().hex}"
        fs.create_dir(folder, recursive=True)
        files: list[tuple[str, int, int, str]] = []
        out, path, parts, size = None, None, 0, 0
        try:
            for batch in iterator:
                for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                    if name != path:
                        if out is not None:
                            out.close()
                            files.append((path, parts, size, place))
                        path, parts, size, place = name, 0, 0, f"{folder}/{len(files)}"
                        out = fs.open_output_stream(place)
                    data = content.as_buffer()
                    out.write(data)
                    parts, size = parts + 1, size + data.size
        finally:
            if out is not None:
                out.close()
        if path is not None:
            files.append((path, parts, size, place))
        return _Written(files)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, root = pafs.FileSystem.from_uri(self.base)
        files = [f for m in messages if m is not None for f in m.files]
        for folder in sorted({f"{root}/{path}".rsplit("/", 1)[0] for path, *_ in files}):
            fs.create_dir(folder, recursive=True)
        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            list(pool.map(lambda f: fs.move(f[3], f"{root}/{f[0]}"), files))
        with fs.open_output_stream(f"{root}/{self.manifest}") as out:
            for path, parts, size, _ in sorted(files):
                out.write(json.dumps({"path": path, "n_parts": parts, "n_bytes": size}).encode() + b"\n")
        self._forget(fs, root)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._forget(*pafs.FileSystem.from_uri(self.base))

    def _forget(self, fs: pafs.FileSystem, root: str) -> None:
        """Remove the folder that this run's tasks wrote to."""
        if fs.get_file_info(f"{root}/{self.pending}").type == pafs.FileType.Directory:
            fs.delete_dir(f"{root}/{self.pending}")


class FileSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return SINK

    def writer(self, schema, overwrite: bool) -> FileWriter:
        return FileWriter(self.options["path"], self.options["manifest"])


def write_files(parts: DataFrame, out_dir: str, path: Column, order: list[str | Column], content: str = "content") -> DataFrame:
    """Write one file per value of ``path`` (below ``out_dir``) and return the list of files.

    A file is the ``content`` of its rows in the given order: a binary column as it is, or a
    text column with a line feed after each row, in UTF-8. Null content adds nothing. Rows are
    streamed, so a task holds one batch of them, however large a file is. The result has path (below
    ``out_dir``), n_parts (rows) and n_bytes; it is also kept in ``out_dir`` as ``files-<run>.jsonl``.
    """
    spark = parts.sparkSession
    ship_by_value(__name__)
    spark.dataSource.register(FileSink)
    base = output_folder(spark, out_dir)
    data = F.col(content)
    if dict(parts.dtypes)[content] == "string":
        data = F.concat(data, F.lit("\n")).cast("binary")
    keys = [c if isinstance(c, Column) else F.col(c) for c in order]
    keyed = parts.select(path.alias("path"), *[k.alias(f"_{i}") for i, k in enumerate(keys)], data.alias("content"))
    keyed = keyed.filter(F.col("content").isNotNull())
    rows = keyed.repartition("path").sortWithinPartitions("path", *[f"_{i}" for i in range(len(keys))]).select("path", "content")
    manifest = f"files-{uuid.uuid4().hex}.jsonl"
    rows.write.format(SINK).mode("append").option("manifest", manifest).save(base)
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{base}/{manifest}")
