"""Tables that live jobs keep current without rewriting stored rows.

A batch only adds its changes.  Reading folds them to the current rows, so a fold must give the same
result whatever the order of its rows and however often one of them is repeated: a maximum, a newest
row, distinct rows.  A batch that is replayed therefore changes nothing.

::

    <path>/changes/<part>=.../span=...   rows as batches added them; a span is a run of batches
    <path>/folded/<part>=.../upto=...    the part's current rows from all spans before ``upto``

The first batch of a span folds the parts that the last spans changed, each into a new folder that
appears at once.  Readers take a part's newest folder and the changes of later spans.  What no reader
needs any more stays until the owner of the table removes it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.sources.sinks import NULL_PARTITION, partition_values, read_or_empty, write_table


@dataclass
class FoldedTable:
    """The table in ``path``, with rows of ``schema`` in a folder for each value of the column ``part``."""

    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    part: str = "year_month"
    batches_per_span: int = 360

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's changes; at the start of a span, first fold those of the spans before."""
        span = batch_id // self.batches_per_span
        if batch_id and batch_id % self.batches_per_span == 0:
            self.compact(rows.sparkSession, span)
        changes = self.fold(rows).withColumn("span", F.lit(span).cast("long"))
        write_table(changes, f"{self.path}/changes", [self.part, "span"], mode="append")

    def compact(self, spark: SparkSession, span: int) -> None:
        """Fold the changes of all spans before ``span`` into the parts that they belong to."""
        newest = self._newest(spark)
        changed = {part for part, at in partition_values(spark, f"{self.path}/changes", [self.part, "span"])
                   if newest.get(part, 0) <= int(at) < span}
        if changed:
            rows = self.fold(self._rows(spark, newest, changed, span)).withColumn("upto", F.lit(span).cast("long"))
            write_table(rows, f"{self.path}/folded", [self.part, "upto"])

    def read(self, spark: SparkSession, parts: set[str | int | None] | None = None) -> DataFrame:
        """The current rows, of all parts or of some; other parts are not opened."""
        if parts is not None:
            parts = {None if p is None else str(p) for p in parts}
        return self.fold(self._rows(spark, self._newest(spark), parts, None))

    def _newest(self, spark: SparkSession) -> dict[str | None, int]:
        newest: dict[str | None, int] = {}
        for part, upto in partition_values(spark, f"{self.path}/folded", [self.part, "upto"]):
            newest[part] = max(newest.get(part, 0), int(upto))
        return newest

    def _rows(self, spark: SparkSession, newest: dict, parts: set | None, before: int | None) -> DataFrame:
        """Folded rows and later changes.  All conditions are on folder names, so Spark lists few folders."""
        name = F.coalesce(F.col(self.part).cast("string"), F.lit(NULL_PARTITION))
        changes = read_or_empty(spark, f"{self.path}/changes", f"{self.schema}, span long")
        if parts is not None:
            changes = changes.where(name.isin([NULL_PARTITION if p is None else p for p in parts]))
            newest = {part: upto for part, upto in newest.items() if part in parts}
        if before is not None:
            changes = changes.where(F.col("span") < before)
        if not newest:
            return changes.drop("span")
        since = F.try_element_at(F.create_map(*[
            F.lit(x) for part, upto in newest.items() for x in (NULL_PARTITION if part is None else part, upto)]), name)
        folded = read_or_empty(spark, f"{self.path}/folded", f"{self.schema}, upto long").where(F.col("upto") == since)
        return changes.where(F.col("span") >= F.coalesce(since, F.lit(0))).drop("span").unionByName(folded.drop("upto"))
