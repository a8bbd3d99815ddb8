"""A Spark data source for folders of many small text files, one row per line.

Spark's own text source reads small files as whole values or loses the numbers of
their lines.  This one packs files into tasks by their size and streams each file
line by line, so a task holds a few thousand lines at a time however large its files are.

    spark.dataSource.register(NumberedLines)
    spark.read.format("numbered_lines").load("/data/incoming")
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Bytes of files that a task reads, and what opening a file counts as.
TASK_BYTES, OPEN_BYTES = 64 << 20, 64 << 10
#: Files that a task reads when their names are given.
TASK_FILES = 4_000
#: Bytes read from a file at once, and lines that are handed over together.
READ_BYTES, BATCH_LINES = 1 << 20, 5_000


class FileGroup(InputPartition):
    """Files that one task reads."""

    def __init__(self, paths: list[str]):
        self.paths = paths


def packed(sizes: list[tuple[str, int]], most: int) -> list[list[str]]:
    """Deal files to groups of about ``most`` bytes; a larger file gets a group of its own."""
    groups: list[list[str]] = []
    filled = most
    for path, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        if filled + size + OPEN_BYTES > most:
            groups.append([])
            filled = 0
        groups[-1].append(path)
        filled += size + OPEN_BYTES
    return groups


def lines_of(chunks: Iterator[bytes]) -> Iterator[str]:
    """Lines of a file without their ends, "\n" or "\r\n".  An end closes its line and begins no other."""
    begun: list[bytes] = []
    for chunk in chunks:
        first, *others = chunk.split(b"\n")
        begun.append(first)
        if others:
            *whole, last = b"".join(begun), *others
            yield from (x.removesuffix(b"\r").decode("utf-8", "replace") for x in whole)
            begun = [last]
    if rest := b"".join(begun):
        yield rest.decode("utf-8", "replace")


class NumberedLines(DataSource):
    """Files directly in a folder as rows of file name, line number from 1, and line.

    The option ``suffix`` keeps only files whose names end with it.
    """

    @classmethod
    def name(cls) -> str:
        return "numbered_lines"

    def schema(self) -> str:
        return "file_name string, line_no int, line string"

    def reader(self, schema) -> NumberedLinesReader:
        return NumberedLinesReader(self.options["path"], self.options.get("suffix", ""))


class NumberedLinesReader(DataSourceReader):
    def __init__(self, folder: str, suffix: str):
        self.folder, self.suffix = folder, suffix

    def _files(self) -> tuple[pa.fs.FileSystem, str]:
        return (pa.fs.FileSystem.from_uri(self.folder) if ":" in self.folder.split("/")[0]
                else (pa.fs.LocalFileSystem(), self.folder))

    def partitions(self) -> list[FileGroup]:
        files, root = self._files()
        found = [(x.path, x.size or 0) for x in files.get_file_info(pa.fs.FileSelector(root))
                 if x.type == pa.fs.FileType.File and x.base_name.endswith(self.suffix) and not x.base_name.startswith((".", "_"))]
        return [FileGroup(paths) for paths in packed(found, TASK_BYTES)]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        files, _ = self._files()
        rows: list[tuple[str, int, str]] = []
        for path in partition.paths:
            with files.open_input_stream(path) as stream:
                for number, line in enumerate(lines_of(iter(lambda: stream.read(READ_BYTES), b"")), 1):
                    rows.append((posixpath.basename(path), number, line))
                    if len(rows) == BATCH_LINES:
                        yield self._batch(rows)
                        rows = []
        if rows:
            yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple[str, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
            zip(*rows, strict=True), (pa.string(), pa.int32(), pa.string()), strict=True)], ["file_name", "line_no", "line"])


def read_named_files(names: DataFrame, folder: str) -> DataFrame:
    """``NumberedLines`` rows of the files of a folder that the column ``file_name`` lists.

    No process holds the names of all files: each task looks for its own share of
    them.  Files that do not exist give no rows.
    """
    reader = NumberedLinesReader(folder, "")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = reader._files()
        for batch in batches:
            paths = [posixpath.join(root, name) for name in batch.column(0).to_pylist()]
            yield from reader.read(FileGroup([x.path for x in files.get_file_info(paths) if x.type == pa.fs.FileType.File]))

    n_tasks = names.count() // TASK_FILES + 1
    return names.select("file_name").repartition(n_tasks, "file_name").mapInArrow(lines, NumberedLines({}).schema())
