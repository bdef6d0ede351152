"""Shards cut from a Hilbert curve over several metadata dimensions.

Each dimension is quantised into cells of about equal row counts.  Rows are
sorted by the position of their cell on a Hilbert curve, along which neighbours
are close in every dimension at once.  A run of the curve therefore spans a
narrow range of each dimension, and the minimum and maximum that Parquet keeps
for every file let a reader skip most files for a filter on any of them.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from trawl.operators.joins import join_small
from trawl.session import cut_lineage, scratch_path

BITS = 4  # cells of a dimension: 2 ** BITS


def hilbert_position(point: tuple[int, ...], bits: int) -> int:
    """Position on the Hilbert curve of a cell, after J. Skilling's transpose method."""
    x = list(point)
    high = 1 << bits - 1
    q = high
    while q > 1:
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                swap = (x[0] ^ x[i]) & q - 1
                x[0] ^= swap
                x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, q = 0, high
    while q > 1:
        if x[-1] & q:
            turn ^= q - 1
        q >>= 1
    return sum(((x[i] ^ turn) >> b & 1) << b * len(x) + len(x) - 1 - i for i in range(len(x)) for b in range(bits))


def _text_edges(frame: DataFrame, column: str, cells: int) -> list[str | None]:
    """Values of a text column that end each of ``cells`` runs of about equal row counts, but the last; null comes first.

    Distinct values are sorted whole and their counts summed up in that order.
    """
    values = frame.groupBy(column).count().orderBy(F.asc_nulls_first(column))
    values = cut_lineage(values.select(F.col(column).alias("value"), "count", F.spark_partition_id().alias("part")))
    parts = values.groupBy("part").agg(F.sum("count").alias("rows"))  # one row per task of the sort
    before = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("count").over(Window.partitionBy("part").orderBy(F.asc_nulls_first("value")))
    ranked = join_small(values, before, "part").select("value", "total", "count", upto.alias("upto"))
    run = lambda rows: F.least(F.floor(rows * cells / F.col("total")), F.lit(cells - 1))
    ends = ranked.select("value", "upto", (run(F.col("upto")) - run(F.col("upto") - F.col("count"))).alias("times")).where("times > 0")
    return [r.value for r in sorted(ends.collect(), key=lambda r: r.upto) for _ in range(r.times)]


def curve_position(frame: DataFrame, dimensions: list[str], bits: int = BITS) -> Column:
    """Position of each row's cell; cell edges are quantiles over all rows of ``frame``, null before everything.

    The curve is a table of 2 ** (bits * dimensions) entries: keep that product at 16 or less.
    """
    cells = 1 << bits
    shares = [k / cells for k in range(1, cells)]
    texts = {d for d in dimensions if frame.schema[d].dataType.typeName() == "string"}
    value = {d: F.col(d) if d in texts else F.coalesce(F.col(d).cast("double"), F.lit(float("-inf"))) for d in dimensions}
    edges = {d: _text_edges(frame, d, cells) for d in texts}
    if numbers := [d for d in dimensions if d not in texts]:
        edges |= zip(numbers, frame.agg(*[F.percentile_approx(value[d], shares, 10_000) for d in numbers]).first())
    cell = F.lit(0)
    for i, d in enumerate(dimensions):
        for edge in edges[d] or []:
            beyond = value[d].isNotNull() if edge is None else value[d] > edge
            cell = cell + F.when(beyond, cells ** (len(dimensions) - 1 - i)).otherwise(0)
    curve = [hilbert_position(point, bits) for point in product(range(cells), repeat=len(dimensions))]
    return F.element_at(F.array(*map(F.lit, curve)), cell + 1)


def write_shards(documents: DataFrame, path: str, shards: int, dimensions: list[str]) -> DataFrame:
    """Write all rows to ``path``/shard=k in curve order and return that table.

    Row counts of shards differ by one at most.  ``slot`` numbers the rows of a
    shard from 0.  Within a cell, equal texts are neighbours, then ids decide.
    An input column named shard or slot is kept under that name with ``_input``
    added, as often as it takes to be new.  ``path`` must not exist.
    """
    spark = documents.sparkSession
    for name in ("shard", "slot"):
        if name in documents.columns:
            free = f"{name}_input"
            while free in documents.columns:
                free += "_input"
            documents = documents.withColumnRenamed(name, free)
    order = [curve_position(documents, dimensions), F.xxhash64("text"), F.col("doc_id")]
    sorted_path = scratch_path(spark, "curve")
    documents.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(sorted_path)

    # files are runs of the order: a row's rank is the rows of earlier files plus its place in its own
    ordered = spark.read.schema(documents.schema).parquet(sorted_path).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    part = lambda pattern: F.regexp_extract("_file", pattern, 1).cast("long")
    in_order = Window.orderBy(part(r"^part-(\d+)"), part(r"-c(\d+)"), "_file")  # a task may write several files
    sizes = ordered.groupBy("_file").count()
    files = cut_lineage(sizes.select("_file", (F.sum("count").over(in_order) - F.col("count")).alias("_before"), F.sum("count").over(Window.partitionBy()).alias("_total")))
    placed = join_small(ordered, files, "_file")
    rank, total = F.col("_before") + F.col("_row"), F.col("_total")
    shard = F.floor(rank * shards / total).cast("integer")
    first = F.ceil(shard.cast("long") * total / shards)
    placed.select(*documents.columns, (rank - first).alias("slot"), shard.alias("shard")).write.partitionBy("shard").parquet(path)
    return spark.read.schema(T.StructType([*documents.schema]).add("slot", "long").add("shard", "integer")).parquet(path)
