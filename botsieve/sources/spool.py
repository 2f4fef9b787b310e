"""Spool directories where web servers drop completed log files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from botsieve.sources.tables import UNLIMITED_FILE_AGE_OPTIONS

_LINES_PER_PART = 250_000
# Short enough to fit in a directory name even if Spark escapes every character.
_LABEL_PIECE_LENGTH = 80
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class SpoolFolder:
    """A directory of UTF-8 log files, read as ``file_name`` and ``line_text`` columns.

    Files must be added atomically by rename; names starting with ``.`` or ``_`` are ignored. They
    are read as text lines rather than JSON documents so Spark can split large files across tasks.
    LF is the only line separator, and a leading byte order mark (BOM) is stripped from each file.

    ``label_levels`` is set by ``restore``, which encodes file names in partition directories.
    """

    path: str
    max_files_per_batch: int | None = None
    label_levels: tuple[str, ...] = ()

    @classmethod
    def restore(cls, lines_df: DataFrame, path: str) -> SpoolFolder:
        """Write archived log lines back to text files in a new directory.

        Large logs are written in parts by multiple tasks. Spark controls the output file names, so
        each part goes to a partition directory labelled ``<part>-<URL-encoded name>``. Long labels
        are split across nested directories.
        """
        label = F.expr(
            f"concat(abs(line_no div {_LINES_PER_PART}), '-', url_encode(file_name))"
        )
        files_df = lines_df.groupBy("file_name").agg(
            F.expr("max(abs(line_no)) AS line_no")
        )
        max_label_length = files_df.select(F.max(F.length(label))).first()[0] or 0
        label_cols = {
            f"label_{start}": F.substring(label, start + 1, _LABEL_PIECE_LENGTH)
            for start in range(0, max_label_length, _LABEL_PIECE_LENGTH)
        }
        line = F.col("line_text")
        is_first_line = (
            F.row_number().over(Window.partitionBy(*label_cols).orderBy("line_no")) == 1
        )
        # The reader strips a leading BOM, so prepend another to preserve one that is in the data.
        bom = F.when(
            is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
        )
        output_df = lines_df.withColumns(label_cols).select(
            *label_cols, F.concat_ws("", bom, line)
        )
        output_df.write.partitionBy(*label_cols).text(path, lineSep="\n")
        return cls(path, label_levels=tuple(label_cols))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the lines of all files in the directory."""
        return self._lines(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the lines of each new file. The query's checkpoint tracks processed files."""
        reader = spark.readStream
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return self._lines(reader.options(**UNLIMITED_FILE_AGE_OPTIONS))

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.label_levels:
            label_expr = f"concat_ws('', {', '.join(self.label_levels)})"
            name_expr = f"substr({label_expr}, instr({label_expr}, '-') + 1)"
        else:
            name_expr = "replace(_metadata.file_name, '+', '%2B')"
        schema = ", ".join(
            f"{column} string" for column in ("value", *self.label_levels)
        )
        lines_df = reader.schema(schema).text(self.path, lineSep="\n")
        return lines_df.selectExpr(
            f"url_decode({name_expr}) AS file_name", "value AS line_text"
        )
