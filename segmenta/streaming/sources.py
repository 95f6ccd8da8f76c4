"""Streaming reads of export-line tables with a fixed schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from segmenta.sources.lines import LINE_SCHEMA


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet export-line table at ``path``.

    ``path`` is a folder of Parquet files (new files are picked up as they land) or a
    single Parquet file, which is streamed from its folder through a file-name filter.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = path.rstrip("/")
    name = posixpath.basename(path)
    files = spark.read.schema(LINE_SCHEMA).parquet(path).inputFiles()
    if files and all(f.rstrip("/").endswith("/" + name) for f in files):
        return reader.option("pathGlobFilter", name).parquet(posixpath.dirname(path))
    return reader.parquet(path)
