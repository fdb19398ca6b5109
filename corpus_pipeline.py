"""From raw documents to token ids of a mixed training corpus, in five stages.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of input tables, and
returns the documents it keeps; the last returns their token ids.  ``run`` writes the result of
every stage as Parquet and gives it to the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docpulse.llm.byte_bpe import encode_corpus
from docpulse.llm.exact_duplicates import drop_exact_duplicates
from docpulse.llm.jaccard_join import keep_one_of_each
from docpulse.llm.source_mixing import repeat_by_mix
from docpulse.llm.tables import read
from docpulse.llm.toxicity import drop_toxic
from docpulse.session import run_dir

STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", keep_one_of_each),
    ("source mixing", repeat_by_mix),
    ("token ids", encode_corpus),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    folder, docs = run_dir(spark, "corpus"), read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
