"""Read and write CSV files in the formats used by standalone loggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.csv_text import format_line
from seriescast.operators.csv_lines import CsvFormat, validate_lines, with_header
from seriescast.operators.joins import lookup_join

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def read_csv(spark: SparkSession, csv_format: CsvFormat, *paths: str) -> DataFrame:
    """Read and validate the lines of all files under ``paths``, regardless of file size or header.

    Spark splits files into blocks. A first pass finds each block's line count and first line, which are used to
    derive line numbers and attach the file's header to every block. The file ID is a hash of the file path.
    """
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    window = Window.partitionBy("file_name").orderBy("block")
    blocks = (
        lines.groupBy("file_name", "block")
        .agg(
            F.count("*").alias("n"),
            F.max("position").alias("last"),
            F.min_by("line", "position").alias("opening"),
        )
        .withColumns(
            {
                "shift": F.sum("n").over(window) - F.col("last"),
                "opening": F.first("opening").over(window),
            }
        )
    )
    numbered_lines = lookup_join(
        lines, with_header(blocks, "opening", csv_format), "file_name", "block"
    ).withColumns(
        {
            "file_id": F.xxhash64("file_name"),
            "line_no": F.col("position") + F.col("shift"),
        }
    )
    return validate_lines(numbered_lines, csv_format)


def write_csv(df: DataFrame, folder: str, csv_format: CsvFormat) -> None:
    """Write ``df`` to an empty folder as UTF-8 CSV files with one header each, even if there are no rows.

    With CRLF line endings, Spark's CSV writer rewrites line breaks inside quoted fields, which would alter names.
    Lines are therefore formatted in a column and written as text, with the header prepended to each task's first line.
    """
    line = format_line(csv_format.columns)
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    header = F.when(is_first_row, csv_format.header + csv_format.line_end).otherwise("")
    # The first task writes a file even if it has no rows, so give it a header-only partition.
    header_only = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(csv_format.header)
    )
    lines = header_only.union(df.select(F.concat(header, line)))
    lines.write.mode("append").option("maxRecordsPerFile", 0).text(
        folder, lineSep=csv_format.line_end
    )


def read_data_lines(
    spark: SparkSession, csv_format: CsvFormat, *folders: str
) -> DataFrame:
    """Read the raw lines from exported folders, excluding headers."""
    lines = spark.read.text(list(folders), lineSep=csv_format.line_end).toDF("line")
    return lines.filter(F.col("line") != csv_format.header)
