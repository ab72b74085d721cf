"""A data source for folders of delimited files whose headers differ.

``spark.read.format("headed_files")`` gives every file its own partition. The task that reads a
file takes the columns from its first line, so files of any number of layouts load in one scan
and no header passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as csv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Filled in beside the asked columns: the names in the file's header, and the file.
HEADER, SOURCE = "file_header", "source_file"
BLOCK_BYTES = 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path names (a local folder where it names none) and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


class OneFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


class HeadedFileReader(DataSourceReader):
    def __init__(self, folder: str, names: list[str], delimiter: str):
        self.folder, self.names, self.delimiter = folder, names, delimiter

    def partitions(self) -> list[OneFile]:
        """All files below the folder with content; names that begin with a dot or underscore are not data."""
        store, path = _open(self.folder)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [OneFile(f.path) for f in sorted(found, key=lambda f: f.path)
                if f.type == fs.FileType.File and f.size and not f.base_name.startswith((".", "_"))]

    def read(self, partition: OneFile) -> Iterator[pa.RecordBatch]:
        """The file's rows, block by block, so that memory doesn't grow with the file."""
        store, _ = _open(self.folder)
        options = csv.ParseOptions(delimiter=self.delimiter, newlines_in_values=True)
        with store.open_input_stream(partition.path) as top:
            names = csv.open_csv(top, csv.ReadOptions(block_size=BLOCK_BYTES), options).schema.names
        header, places = [name.strip().lower() for name in names], [str(i) for i in range(len(names))]
        with store.open_input_stream(partition.path) as lines:
            # Columns go by their places, since names may repeat, and are all text, since blocks could suggest different types.
            rows = csv.open_csv(lines, csv.ReadOptions(block_size=BLOCK_BYTES, column_names=places, skip_rows_after_names=1), options,
                                csv.ConvertOptions(column_types={i: pa.string() for i in places}, null_values=[""],
                                                   strings_can_be_null=True, quoted_strings_can_be_null=False))
            for batch in rows:
                made = {HEADER: lambda n: pa.repeat(pa.scalar(header, pa.list_(pa.string())), n),
                        SOURCE: lambda n: pa.repeat(partition.path, n)}
                columns = [made[name](batch.num_rows) if name in made
                           else batch.column(header.index(name)) if name in header else pa.nulls(batch.num_rows, pa.string())
                           for name in self.names]
                yield pa.RecordBatch.from_arrays(columns, names=self.names)


class HeadedFiles(DataSource):
    """Reads the columns of the given schema, all of them text; ``delimiter`` is a comma if not set."""

    @classmethod
    def name(cls) -> str:
        return "headed_files"

    def reader(self, schema: T.StructType) -> HeadedFileReader:
        return HeadedFileReader(self.options["path"], schema.fieldNames(), self.options.get("delimiter", ","))


def read_headed_files(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The named columns of every file below ``folder`` as text, null where a file lacks one.

    Names match in any case. ``file_header`` (the names in the row's file, in lower case) and
    ``source_file`` follow. An unquoted empty field is null, a quoted one ''.
    """
    spark.dataSource.register(HeadedFiles)
    schema = T.StructType([*(T.StructField(c, T.StringType()) for c in columns), T.StructField(HEADER, T.ArrayType(T.StringType())),
                           T.StructField(SOURCE, T.StringType())])
    return spark.read.format("headed_files").schema(schema).load(folder)
