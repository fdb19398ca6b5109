"""Stored document files read straight from a folder tree.

Spark's ``binaryFile`` source lists the tree on the executors and reads each file's bytes
once; the MIME type comes from the file-name extension as in
:func:`docpulse.operators.content.mime_from_name`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.operators.content import mime_from_name


def read_content_folder(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """``(path, file_name, size, mime_from_name, modified_at, content)`` for every file under ``root``.

    Spark's file sources skip zero-length files, so an empty document does not appear here;
    the ``content_store`` table keeps such versions.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root)
    name = F.substring_index(F.col("path"), "/", -1)
    return files.select(
        "path",
        name.alias("file_name"),
        F.col("length").alias("size"),
        mime_from_name(name).alias("mime_from_name"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
