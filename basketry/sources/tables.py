"""Where results are stored: tables with a name, and tables kept partition by partition.

Both are plain Parquet written by Spark. A named table is written to a folder of its own
before the name leads there, so a run that stops half way leaves the previous table as it
was, and readers of that table aren't disturbed. Old folders stay until the storage's own
retention rules remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from basketry.session import shared_dir

#: Most tables that are written at the same time.
_PARALLEL_WRITES = 4


def default_root(spark: SparkSession, name: str) -> str:
    """Where a job keeps its files when the caller names no folder.

    Below the shared folder that ``spark.checkpoint.dir`` names, or else below the
    warehouse folder, where Spark itself stores tables.
    """
    try:
        base = shared_dir(spark)
    except RuntimeError:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/basketry/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path))


def publish_table(rows: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store ``rows`` as the table ``name``, replacing it, and return the stored rows.

    A session view of that name is dropped, as it would hide the table.
    """
    spark = rows.sparkSession
    path = f"{root or default_root(spark, 'tables')}/{name}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=stored.schema)
    return spark.table(name)


def publish_tables(tables: dict[str, DataFrame], root: str | None = None) -> dict[str, DataFrame]:
    """As :func:`publish_table` for several tables, whose jobs share the cluster."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(max_workers=_PARALLEL_WRITES) as pool:
        # The threads carry the caller's job group, pool and job tags.
        publish = inheritable_thread_target(spark)(publish_table)
        written = {name: pool.submit(publish, rows, name, root) for name, rows in tables.items()}
        return {name: table.result() for name, table in written.items()}


def replace_partitions(rows: DataFrame, path: str, *columns: str, order: Sequence[str] = ()) -> None:
    """Write ``rows`` to the table in ``path``, replacing the partitions that they belong to.

    Each file has its rows in the given ``order``, if any.
    """
    # A partition's rows come together first, and large partitions are split, so files are few and even.
    rows = rows.hint("rebalance", *columns)
    if order:
        rows = rows.sortWithinPartitions(*columns, *order)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)
