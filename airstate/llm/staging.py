"""Intermediate tables, and key sets small enough to send to every task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from airstate.sources.workspace import new_run_dir

#: Slots of a sieve: 2^27 bits, 16 MB at most, whatever the number of keys.
SIEVE_SLOTS = 1 << 27


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet into the shared folder and read back, so
    later steps neither repeat its work nor depend on any one executor."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SIEVE_SLOTS))


def sieve(keys: DataFrame, column: str) -> DataFrame:
    """A bitmap of the hashed keys, in blocks of 4 KB."""
    slot = _slot(F.col(column))
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("sieve_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("sieve_bits")
    )


def split(df: DataFrame, key: Column, bitmap: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` is surely not among the bitmap's keys, and
    the rest.  The bitmap has a fixed largest size, so it is sent to every task
    and ``df`` is not shuffled; a fuller bitmap only lets more rows through to
    the exact step that follows."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    slot = _slot(key)
    joined = df.select(
        row, F.bitmap_bucket_number(slot).alias("sieve_block"), F.bitmap_bit_position(slot).alias("sieve_at")
    ).join(F.broadcast(bitmap), "sieve_block", "left")
    byte = F.conv(F.hex(F.expr("substring(sieve_bits, cast(sieve_at div 8 as int) + 1, 1)")), 16, 10).cast("int")
    bit = F.expr("cast(pow(2, sieve_at % 8) as int)")
    found = F.coalesce(byte.bitwiseAND(bit) != 0, F.lit(False))
    return joined.where(~found).select("row.*"), joined.where(found).select("row.*")


def without_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in ``ids``.  Only rows that may be
    in it are shuffled; all others stay where they were read."""
    clear, unsure = split(docs, F.col(column), sieve(ids, column))
    kept = unsure.join(ids.select(column), column, "left_anti").select([f"`{c}`" for c in docs.columns])
    return clear.unionByName(kept)


def with_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """``docs`` joined with the columns of ``ids``, for ids of a part of the
    rows: rows that can't match are left out before the shuffle."""
    return split(docs, F.col(column), sieve(ids, column))[1].join(ids, column)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Rows that an Arrow batch of texts may hold.  Spark's default, 10,000, takes
#: hundreds of megabytes if texts are long, several times over.
BATCH_ROWS = 1000
_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_batches(df: DataFrame, function: Callable, added: dict[str, str]) -> DataFrame:
    """``mapInArrow`` for a function that keeps all columns and appends those
    ``added`` (name and type), which ``df`` lacks.  Lowers the session's limit of
    rows per Arrow batch to BATCH_ROWS if it is higher."""
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_ROWS_KEY)) <= BATCH_ROWS:
        conf.set(_BATCH_ROWS_KEY, str(BATCH_ROWS))
    fields = [StructField(name, DataType.fromDDL(kind)) for name, kind in added.items()]
    return df.mapInArrow(function, StructType([*df.schema, *fields]))


def map_with(df: DataFrame, function: Callable, name: str, kind: str) -> DataFrame:
    """``map_batches`` for one column; a column of that name is replaced."""
    return map_batches(df.drop(name), function, {name: kind})
