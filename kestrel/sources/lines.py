"""Plain text line sources: a folder of text files, read in batch or as a stream.

Each row is one line with the file it came from. As a stream, new files
landing in the folder are picked up by later micro-batches (at most
``max_files_per_trigger`` per batch); the checkpoint records which files were
read, so a restarted query reads only unseen files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: file_name and line."""
    df = spark.read.text(path)
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of text files landing under ``path``: file_name and line."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path)
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
