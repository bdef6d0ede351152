"""Stream sources and versioned stores for ``foreachBatch``.

A store deals its keys to hash buckets.  A micro-batch writes the buckets of
its own keys to a new folder under ``data`` and then one line under ``log``, which makes
them part of the store.  Nothing is overwritten or deleted.

* In an upsert store the newest folder of a bucket holds all its records; a
  batch merges its records into it and leaves the other buckets as they are.
* In an insert-if-absent store all folders together hold the records.  Every
  folder comes with Bloom filters of its keys under ``filters``, and a batch reads
  only the folders that may hold one of its own keys.

Spark re-runs a batch with the same id and the same input files after a
failure.  The batch is then in the log and skipped, or it has no line there and
is merged anew.  Either way the result is exactly-once on top of at-least-once
execution.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from trawl.operators.joins import first_per_key
from trawl.operators.merge import insert_new, upsert
from trawl.session import cut_lineage, ship_package
from trawl.sources.tables import SCHEMAS

BATCH_COL = "batch_id"
BUCKET = "bucket"
BUCKETS = 16  # of a new store; a bucket should fit well into a few tasks, so large stores need more
LOG = "folder string, buckets int, written array<int>, schema string, batch_id long"
FILTERS = "folder string, bucket int, bits binary"
BITS_PER_KEY, PROBES = 24, 12  # about one key in 70,000 passes a filter that does not hold it


def capture_stream(spark: SparkSession, source: str) -> DataFrame:
    """Captures as a stream: Parquet files of the capture schema landing in ``source``.

    A micro-batch takes every file that has landed.  A slice of captures may
    land as several files with mixed page_ids, so its files must not be
    dealt to different batches: the first batch would decide which record wins.
    """
    return spark.readStream.schema(SCHEMAS["captures"]).parquet(source)


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now, batch by batch, then stop.

    The checkpoint records which files each batch id covered, so the next
    run resumes after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store, empty if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class _Store:
    """Paths, log and buckets of a store, seen by one batch or reader."""

    def __init__(self, spark: SparkSession, path: str, up_to: int | None = None) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        log = _read(spark, f"{self.path}/log", LOG)
        self.log = log if up_to is None else log.where(F.col(BATCH_COL) <= up_to)
        newest = self.log.agg(F.max_by(F.struct("buckets", "schema", BATCH_COL), BATCH_COL).alias("n")).first().n
        self.last = newest.batch_id if newest else None
        self.buckets = newest.buckets if newest else None
        self.schema = T.StructType.fromJson(json.loads(newest.schema)) if newest else None

    def holds(self, batch_id: int) -> bool:
        return self.last is not None and self.last >= batch_id

    def lines(self) -> DataFrame:
        """(bucket, batch_id, folder) of everything written."""
        return self.log.select(F.explode("written").alias(BUCKET), BATCH_COL, "folder")

    def read(self, parts: list[tuple[str, int]]) -> DataFrame:
        """Records of the given (folder, bucket) pairs; fails if one is missing."""
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/folder={f}/{BUCKET}={b}" for f, b in sorted(parts)])

    def write(self, records: DataFrame, batch_id: int, buckets: int, written: list[int], folder: str) -> None:
        """``records`` have their bucket; the line in the log comes last."""
        if written:
            records.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/data/folder={folder}")
        line = self.spark.createDataFrame([(folder, buckets, written, records.drop(BUCKET).schema.json(), batch_id)], LOG)
        line.coalesce(1).write.mode("append").parquet(f"{self.path}/log")


def _place(key: str, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)


def _buckets_of(records: DataFrame) -> list[int]:
    return sorted(r[0] for r in records.select(BUCKET).distinct().collect())


def _new_folder(batch_id: int) -> str:
    return f"{batch_id}-{uuid.uuid4().hex}"


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The places of each hash in a Bloom filter of so many bits, one row for each probe."""
    start, step = hashes.astype(np.uint64), (hashes.astype(np.uint64) >> np.uint64(17)) | np.uint64(1)
    with np.errstate(over="ignore"):
        return np.array([(start + np.uint64(k) * step) % np.uint64(bits) for k in range(PROBES)], np.int64)


def bloom_filter(hashes: np.ndarray) -> bytes:
    marks = np.zeros(-(-len(hashes) * BITS_PER_KEY // 8) * 8, bool)
    marks[_probes(hashes, len(marks)).ravel()] = True
    return np.packbits(marks).tobytes()


def may_hold(bits: bytes, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether the filter may hold it; never false for one that it does hold."""
    marks = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
    return marks[_probes(hashes, len(marks))].all(axis=0)


def _filter_of(rows: pa.Table) -> pa.Table:
    return pa.table({BUCKET: pa.array([rows[BUCKET][0].as_py()], pa.int32()), "bits": pa.array([bloom_filter(rows["hash"].to_numpy())], pa.binary())})


def _possible_folders(filters: pa.Table, keys: pa.Table) -> pa.Table:
    hashes = keys["hash"].to_numpy()
    found = [len(hashes) > 0 and bool(may_hold(bits.as_py(), hashes).any()) for bits in filters["bits"]]
    return filters.select(["folder", BUCKET]).filter(pa.array(found, pa.bool_()))


def insert_new_sink(
    store: str, to_records: Callable[[DataFrame], DataFrame], key: str, order: list[str], columns: list[str], buckets: int = BUCKETS
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each batch's unseen keys to ``store``.

    A key once stored is never replaced.  Within a batch the first record by
    ``order`` wins.  Earlier records are read only from folders whose Bloom
    filter may hold a key of the batch.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ship_package(spark)
        kept = _Store(spark, store)
        if kept.holds(batch_id):
            return
        dealt = kept.buckets or buckets
        records = to_records(batch).where(F.col(key).isNotNull()).select(*columns)
        fresh = cut_lineage(first_per_key(records, key, order).select(*columns, _place(key, dealt)))
        hashes = F.xxhash64(key, F.lit(0)).alias("hash")
        if kept.schema is not None:
            filters = _read(spark, f"{kept.path}/filters", FILTERS).join(kept.log.select("folder"), "folder", "left_semi").select("folder", BUCKET, "bits")
            possible = filters.groupBy(BUCKET).cogroup(fresh.select(BUCKET, hashes).groupBy(BUCKET)).applyInArrow(_possible_folders, "folder string, bucket int")
            stored = kept.read([(r.folder, r[BUCKET]) for r in possible.collect()])
            fresh = cut_lineage(insert_new(stored.select(key), fresh, key, order))
        written, folder = _buckets_of(fresh), _new_folder(batch_id)
        if written:
            own = fresh.select(BUCKET, hashes).groupBy(BUCKET).applyInArrow(_filter_of, "bucket int, bits binary")
            own.select(F.lit(folder).alias("folder"), BUCKET, "bits").write.mode("append").parquet(f"{kept.path}/filters")
        kept.write(fresh, batch_id, dealt, written, folder)

    return on_batch


def _current(store: _Store, among: list[int] | None = None) -> list[tuple[str, int]]:
    """(folder, bucket) of the newest version of each bucket, at most one for each bucket of the store."""
    lines = store.lines() if among is None else store.lines().where(F.col(BUCKET).isin(among))
    newest = lines.groupBy(BUCKET).agg(F.max_by("folder", F.struct(BATCH_COL, "folder")).alias("folder"))
    return [(r.folder, r[BUCKET]) for r in newest.collect()]


def upsert_sink(
    store: str, to_records: Callable[[DataFrame], DataFrame], key: str, order: list[str], columns: list[str], buckets: int = BUCKETS
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging each batch into the buckets of its keys.

    ``order`` decides between records of one key, see :func:`upsert`.  A batch
    reads and writes only the buckets that its own keys fall into.
    :func:`unused_folders` names what no version of interest needs any longer.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        kept = _Store(batch.sparkSession, store)
        if kept.holds(batch_id):
            return
        dealt = kept.buckets or buckets
        records = cut_lineage(to_records(batch).select(*columns, _place(key, dealt)))
        touched = _buckets_of(records)
        previous = kept.read(_current(kept, touched)) if kept.schema is not None else None
        merged = upsert(previous, records.drop(BUCKET), key, order)
        kept.write(merged.select("*", _place(key, dealt)), batch_id, dealt, touched, _new_folder(batch_id))

    return on_batch


def _existing(spark: SparkSession, path: str, up_to: int | None = None) -> _Store:
    store = _Store(spark, path, up_to)
    if store.schema is None:
        raise ValueError(f"no batches in {path}")
    return store


def current_snapshot(spark: SparkSession, store: str, up_to: int | None = None) -> DataFrame:
    """An upsert store as it is now, or as it was after the batch ``up_to``."""
    kept = _existing(spark, store, up_to)
    return kept.read(_current(kept))


def all_inserted(spark: SparkSession, store: str) -> DataFrame:
    """Every row of an insert-if-absent store."""
    kept = _existing(spark, store)
    if kept.lines().isEmpty():
        return kept.read([])
    parts = T.StructType([T.StructField("folder", T.StringType()), T.StructField(BUCKET, T.IntegerType())])
    written = spark.read.schema(T.StructType([*kept.schema, *parts])).parquet(f"{kept.path}/data")
    return written.join(kept.log.select("folder"), "folder", "left_semi").select(kept.schema.names)


def unused_folders(spark: SparkSession, store: str, since: int) -> list[str]:
    """Bucket folders of an upsert store that no version from batch ``since`` on reads.

    The store's owner removes them, by hand or by a rule of the storage.
    """
    kept = _existing(spark, store)
    needed = kept.lines().where(F.col(BATCH_COL) <= since).groupBy(BUCKET).agg(F.max(BATCH_COL).alias("oldest"))
    old = kept.lines().join(needed, BUCKET).where(F.col(BATCH_COL) < F.col("oldest"))
    return sorted(f"{kept.path}/data/folder={r.folder}/{BUCKET}={r[BUCKET]}" for r in old.collect())
