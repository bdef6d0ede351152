"""Row addresses: choose rows by their narrow columns, then take their wide columns where they lie.

A row of a Parquet table is known by its file and its number there.  Jobs
that keep one capture of many decide on a few narrow columns and their
addresses.  The addresses are then broadcast to the scan of the page bodies, so
that no body is ever shuffled, neither of a row that stays nor of one that goes.

A broadcast holds the addresses of about ``ROWS_AT_ONCE`` rows.  More are sent in
blocks by file, and each block reads only its own files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from trawl.session import cut_lineage, scratch_path

FILE, ROW = "_file", "_row"
ADDRESS = [FILE, ROW]
ROWS_AT_ONCE = 1_000_000


def with_addresses(table: DataFrame) -> DataFrame:
    """The table with the address of each row; one that is not read from Parquet files is written first."""
    address = F.xxhash64("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW)
    if table.inputFiles():
        try:
            return table.select("*", *address)
        except AnalysisException:  # files of another format, or a table made from several
            pass
    path = scratch_path(table.sparkSession, "rows")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select("*", *address)


def _join_in_blocks(table: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    chosen = cut_lineage(chosen)
    blocks = -(-chosen.count() // ROWS_AT_ONCE) or 1
    if blocks == 1:
        return table.join(F.broadcast(chosen), ADDRESS, how)
    own = [F.pmod(FILE, F.lit(blocks)) == k for k in range(blocks)]
    return reduce(DataFrame.unionByName, [table.where(block).join(F.broadcast(chosen.where(block)), ADDRESS, how) for block in own])


def rows_at(table: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of an addressed table that ``chosen`` names, with the other columns of ``chosen``."""
    return _join_in_blocks(table, chosen, "inner").drop(*ADDRESS)


def without_copies(table: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` of an addressed table whose rows with equal keys are copies.  Null is a key too."""
    narrow = table.select(F.col(key).alias("_key"), *ADDRESS)
    first = narrow.groupBy(F.col("_key").alias("_repeated")).agg(F.min(F.struct(*ADDRESS)).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    copies = narrow.join(first, F.col("_key").eqNullSafe(F.col("_repeated"))).where(F.struct(*ADDRESS) != F.col("_first"))
    return _join_in_blocks(table, copies.select(*ADDRESS), "left_anti").drop(*ADDRESS)
