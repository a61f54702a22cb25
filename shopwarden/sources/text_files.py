"""Line-delimited text files and CSV backups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import BooleanType

from shopwarden.functions.text import quoted
from shopwarden.session import configure
from shopwarden.sources.folders import Folder

BYTE_ORDER_MARK = "\ufeff"
_CURRENT = "current"
_SUPERSEDED = "superseded-{:06d}"
# RFC 4180 quoting, preserving whitespace and line endings inside fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or a folder recursively, as `file`, `line_id` and `raw_line`.

    Lines are split on LF only. `line_id` sorts in file and line order, even when a large file is
    split across tasks. As usual in Spark, names that start with `_` or `.` are ignored.
    """
    lines = configure(spark).read.text(path, lineSep="\n", recursiveFileLookup=True)
    file = col("_metadata.file_path").alias("file")
    split = col("_metadata.file_block_start").alias("split")
    return lines.select(
        file,
        struct(file, split, monotonically_increasing_id().alias("row")).alias(
            "line_id"
        ),
        make_valid_utf8("value").alias("raw_line"),
    )


class CsvBackup:
    """A CSV export of a table. Each file has a BOM and a header for spreadsheet compatibility.

    The current export is always at `path` and is replaced only once the new one is complete. The
    previous one is retained alongside as `superseded-<number>`, so a good backup is never lost.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.path = f"{folder.path}/{_CURRENT}"

    def overwrite(self, df: DataFrame) -> "CsvBackup":
        """Export `df`, writing booleans as 1 and 0."""
        bool_cols = [
            field.name for field in df.schema if field.dataType == BooleanType()
        ]
        encoded_df = df.withColumns(
            {name: col(quoted(name)).cast("int") for name in bool_cols}
        )
        string_df = encoded_df.select(
            [col(quoted(name)).cast("string") for name in df.columns]
        )
        export_df = string_df.toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
        with self.folder.draft("_") as staging:
            export_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(staging.path)
            if self.folder.exists(_CURRENT):
                version = self.folder.next_number(_SUPERSEDED)
                self.folder.rename(_CURRENT, _SUPERSEDED.format(version))
            self.folder.rename(staging.name, _CURRENT)
        return self

    def read(self) -> DataFrame:
        """Read the current export as strings. CSV has no null, so nulls become empty strings."""
        reader = self.folder.spark.read.options(**_CSV_OPTIONS, multiLine=True)
        df = reader.csv(self.path)
        first_col, *other_cols = df.columns
        return df.toDF(first_col.removeprefix(BYTE_ORDER_MARK), *other_cols).fillna("")
