"""Result tables and message sinks.

Tables are Parquet folders.  A write replaces only the partitions present in its
input (dynamic partition overwrite), so rerunning a month replaces that month and
leaves the others alone.  An upsert keeps one row per key, the newest winning; the
merged rows are checkpointed before the table is overwritten, because a table cannot be
overwritten while the plan that produces the new rows still reads it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docpulse.session import materialize


# Spark's name for the folder of rows without a partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Files that a task may have open at once when it writes rows as they come.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 100

# Pages and dictionaries large enough for repeats to be found in them.
REPEATING_ROWS = {"compression": "zstd", "parquet.page.row.count.limit": "1000000", "parquet.dictionary.page.size": "8388608"}


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    fs, jvm = _file_system(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    fs, jvm = _file_system(spark, path)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds committed table data (files or partition folders).

    A dynamic-partition write leaves no ``_SUCCESS`` marker at the table root, so the
    folder's visible entries are checked instead; staging folders start with '.' or '_'.
    """
    if not is_directory(spark, path):
        return False
    fs, jvm = _file_system(spark, path)
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path)):
        name = status.getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False


def partition_values(spark: SparkSession, path: str, columns: Sequence[str]) -> list[tuple[str | None, ...]]:
    """The values in the names of a table's partition folders, one tuple for each innermost folder."""
    fs, jvm = _file_system(spark, path)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path("/".join([path, *[f"{c}=*" for c in columns]])))
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    out = []
    for status in found or []:
        names = status.getPath().toString().split("/")[-len(columns):]
        values = [unescape(name.split("=", 1)[1]) for name in names]
        out.append(tuple(None if v == NULL_PARTITION else v for v in values))
    return out


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, sort_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows into the ``batch_id`` partition of ``path``.

    Replaying a batch id replaces that partition only, so a retried batch never writes
    its rows twice.
    """
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), mode: str = "overwrite",
                cluster: bool = False) -> None:
    """Write ``df`` as a Parquet table, replacing only the partitions it contains.

    Rows are sorted within each task by the partition columns and ``sort_by``, so files
    hold sorted key runs and a read of one partition and key range skips most row groups.
    With ``cluster`` the rows are first range-partitioned on those columns: a large month is
    spread over many tasks, each writing one contiguous key range (fewer, tighter files for
    lookup tables, at the cost of a sampling pass and a shuffle).  Without it the
    rows of a partition are gathered into few files, a large one over several tasks.
    """
    out = df
    if cluster and (partition_by or sort_by):
        out = out.repartitionByRange(*partition_by, *sort_by)
    elif partition_by:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
    if sort_by or partition_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_where_made(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """:func:`write_table` for far more rows than can be shuffled or sorted: each task writes its own, in their order.

    Rows that repeat the values of rows shortly before take next to no space, so keep such rows together.
    """
    spark = df.sparkSession
    before = spark.conf.get(OPEN_FILES_SETTING)
    # Spark sorts the rows by partition first unless a task may have a file open for each.
    spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).options(
            partitionOverwriteMode="dynamic", **REPEATING_ROWS).parquet(path)
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a result table; pass ``schema`` so partition columns keep their declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def upsert(existing: DataFrame | None, delta: DataFrame, keys: Sequence[str],
           order_by: Sequence[Column] = ()) -> DataFrame:
    """One row per key from ``existing`` and ``delta`` together.

    The greatest ``order_by`` wins; on a tie (or without ``order_by``) the delta row wins.
    """
    fresh = delta.withColumn("_p", F.lit(1))
    union = fresh
    if existing is not None:
        union = existing.withColumn("_p", F.lit(0)).unionByName(fresh.select(*existing.columns, "_p"))
    order = [*(c.desc() for c in order_by), F.col("_p").desc()]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return union.withColumn("_r", rank).where(F.col("_r") == 1).drop("_r", "_p")


def touched_partitions(existing: DataFrame, delta: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of ``existing`` in the partitions that ``delta`` has rows of, the null partition included.

    The values are looked up first, so that Spark knows them when it plans the read and opens no file of
    another partition.  They are as many as the folders that the result will be written to.
    """
    same = [
        reduce(and_, [F.col(c).eqNullSafe(F.lit(value)) for c, value in zip(partition_by, values)])
        for values in delta.select(*partition_by).distinct().toLocalIterator()
    ]
    return existing.where(reduce(or_, same, F.lit(False)))


def upsert_table(spark: SparkSession, path: str, delta: DataFrame, keys: Sequence[str],
                 order_by: Sequence[Column] = (), partition_by: Sequence[str] = ()) -> None:
    """Create the table at ``path`` if absent, else merge ``delta`` into it by ``keys``.

    With ``partition_by`` only the partitions that ``delta`` touches are read and rewritten.
    Rerunning with the same delta leaves the same table.
    """
    if not table_exists(spark, path):
        write_table(delta, path, partition_by, keys)
        return
    existing = spark.read.schema(delta.schema).parquet(path)
    if partition_by:
        delta = materialize(delta)
        existing = touched_partitions(existing, delta, partition_by)
    merged = materialize(upsert(existing, delta, keys, order_by))
    write_table(merged, path, partition_by, keys)


def erase_rows(spark: SparkSession, path: str, schema, gone: Column, month: str = "year_month") -> tuple[int, int]:
    """Remove the rows for which ``gone`` is true from a table stored by ``month``; returns removed and kept rows.

    Only months that hold such rows are rewritten.  Their other rows are first written whole to a table beside
    this one.  A run that finds rows there completes the interrupted run that left them, so erasing can be
    repeated after a failure; nothing else may write to the table in between.
    """
    rest = f"{path}_rest"

    def put_back() -> None:
        write_where_made(read_table(spark, rest, schema), path, [month])
        read_table(spark, rest, schema).limit(0).write.mode("overwrite").parquet(rest)

    if path_exists(spark, f"{rest}/_SUCCESS"):
        put_back()
    gone = F.coalesce(gone, F.lit(False))
    table = read_table(spark, path, schema)
    removed, kept = table.agg(F.count_if(gone), F.count_if(~gone)).first()
    if removed:
        touched_partitions(table.where(~gone), table.where(gone), [month]).write.mode("overwrite").options(
            **REPEATING_ROWS).parquet(rest)
        put_back()
        # A month that held nothing else got no new rows, so it still has the old ones.
        emptied = read_table(spark, path, schema).where(gone).select(month).distinct().collect()
        for (value,) in emptied:
            name = NULL_PARTITION if value is None else value
            table.limit(0).drop(month).write.mode("overwrite").parquet(f"{path}/{month}={name}")
    return removed, kept


def to_messages(df: DataFrame, topic: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keyless JSON messages ``(topic, value)``, one per row, keys in column order."""
    cols = list(columns or df.columns)
    return df.select(F.lit(topic).alias("topic"), F.to_json(F.struct(*cols)).alias("value"))


def publish(messages: DataFrame, sink_format: str = "parquet", path: str | None = None,
            **options: str) -> None:
    """Send messages with a null key to a message sink.

    ``sink_format='kafka'`` writes ``topic``, a null ``key`` and ``value`` to Kafka (pass
    ``kafka.bootstrap.servers``).  A file format appends the rows, with a null ``key`` and
    any extra columns (such as a window end) kept for replays, to ``path``.
    """
    out = messages.withColumn("key", F.lit(None).cast("string"))
    if sink_format == "kafka":
        out.select("topic", "key", "value").write.format("kafka").options(**options).save()
    else:
        out.write.mode("append").format(sink_format).options(**options).save(path)
