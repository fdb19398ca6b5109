"""Input tables of the corpus jobs, one Parquet table each in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``, with its columns cast to their declared types."""
    wanted = spark.createDataFrame([], SCHEMAS[name]).schema
    table = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in wanted])
