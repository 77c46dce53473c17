"""Written intermediate tables and size-checked lookups.

Long chains of joins are cut by writing the intermediate result as Parquet
into a shared folder and reading it back: the plan that follows starts from
a scan, a lost executor only costs re-reading files, and later jobs reuse the
table.  The folder comes from the session's ``spark.checkpoint.dir`` (or the
SparkContext checkpoint directory), which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_MAX_BYTES_CONF = "reelstat.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder; "
            "intermediate tables are written there"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder name under the shared root, unique to this run."""
    return f"{shared_root(spark)}/reelstat-{label}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_laid_out(df: DataFrame, path: str, key: str, parts: int) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` in ``parts`` buckets by ``key`` and return the table read back.

    All rows of a key value lie in one bucket.  Such tables with the same
    number of buckets are grouped and joined by the key without a shuffle.
    """
    spark, name = df.sparkSession, f"reelstat_{uuid.uuid4().hex}"
    writer = df.repartition(parts, key).write.bucketBy(parts, key).mode("errorifexists")
    writer.option("path", path).saveAsTable(name)
    table = spark.table(name)
    # The name only served to write buckets; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return table


def _least_width(schema: T.StructType) -> int:
    """Bytes of a row whose texts and arrays are empty."""
    return 16 + sum(24 if isinstance(f.dataType, (T.StringType, T.BinaryType, T.ArrayType)) else 8 for f in schema.fields)


def _content_bytes(table: DataFrame) -> int:
    """Bytes that the texts and arrays of ``table`` hold."""
    sizes = []
    for field in table.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.octet_length(column))
        elif isinstance(field.dataType, T.ArrayType):
            sizes.append(8 * F.size(column) + F.octet_length(F.to_json(column)))
    if not sizes:
        return 0
    return table.agg(F.sum(sum((F.coalesce(size, F.lit(0)) for size in sizes), F.lit(0)).cast("long"))).first()[0] or 0


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_BYTES_CONF, str(DEFAULT_BROADCAST_MAX_BYTES)))


def fits_broadcast(table: DataFrame, rows: int | None = None) -> bool:
    """Whether ``table`` is small enough to ship to every executor.

    The size is the exact row count times the width of fixed columns, plus the
    measured bytes of texts and arrays, which are read only if the rest fits.
    Call it on written tables, where counting reads only metadata.
    """
    if rows is None:
        rows = table.count()
    limit = broadcast_limit(table.sparkSession)
    fixed = rows * _least_width(table.schema)
    return fixed <= limit and fixed + _content_bytes(table) <= limit


def sized(table: DataFrame, rows: int | None = None) -> DataFrame:
    """``table`` with a broadcast hint when its checked size allows one.

    Beyond the limit the table is left to an ordinary shuffle join, where
    adaptive execution still splits skewed partitions.
    """
    return F.broadcast(table) if fits_broadcast(table, rows) else table


def lookup(
    frame: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    rows: int | None = None,
    null_safe: bool = True,
    in_place: bool = False,
) -> DataFrame:
    """Join ``table`` (keyed by ``key``) onto ``frame``.

    With ``null_safe`` a null key matches a null key, so a null value is a
    group of its own as it is in ``groupBy``.  Given the exact row count of a
    written table, the table is broadcast when that checked size fits.
    Without a count the choice is left to adaptive execution, which
    broadcasts only after measuring the table's shuffle output against
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    ``in_place`` is for tables that are laid out by ``key`` as ``frame`` is:
    each part of a table too large to broadcast is hashed, so that the rows of
    ``frame`` are neither shuffled nor sorted.
    """
    other = "__key"
    right = table.withColumnRenamed(key, other)
    if rows is not None and fits_broadcast(table, rows):
        right = F.broadcast(right)
    elif in_place:
        right = right.hint("shuffle_hash")
        # A null-safe comparison would shuffle both sides again, and without a null key it finds no more.
        null_safe = null_safe and not table.filter(F.col(key).isNull()).isEmpty()
    cond: Column = frame[key].eqNullSafe(right[other]) if null_safe else frame[key] == right[other]
    return frame.join(right, cond, how).drop(other)
