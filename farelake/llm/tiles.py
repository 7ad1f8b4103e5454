"""Split candidate buckets into tiles so that tasks stay small regardless of data skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import lookup_join
from farelake.runtime.workspace import materialize


def assign_tiles(
    members: DataFrame, block_rows: int, settled: Column | None = None
) -> DataFrame:
    """Split each ``bucket`` into tiles so that every pair of its ``node`` rows shares a tile.

    A small bucket is a single ``tile``. A large one is hashed into blocks of about ``block_rows``
    rows, and each pair of blocks forms a tile, limiting each task to roughly two blocks. Two rows
    that both satisfy ``settled`` need no comparison and are not guaranteed to share a tile.
    """
    return assign_tiles_with_blocks(members, block_rows, settled).drop(
        "block", "is_first_tile"
    )


def assign_tiles_with_blocks(
    members: DataFrame, block_rows: int, settled: Column | None = None
) -> DataFrame:
    """Like :func:`assign_tiles`, but also return each row's ``block`` and ``is_first_tile`` flag.

    Rows in a block appear together in all of its tiles, but only need comparing in the first.
    """
    members = members.withColumn(
        "_settled", F.lit(False) if settled is None else settled
    )
    is_settled = F.col("_settled")
    large_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count_if(~is_settled).alias("open"),
            F.count_if(is_settled).alias("closed"),
        )
        .filter(F.col("open") + F.col("closed") > 2 * block_rows)
        .select(
            "bucket",
            F.ceil(F.col("open") / block_rows).alias("_open"),
            F.ceil(F.col("closed") / block_rows).alias("_closed"),
        )
    )
    n_open = F.col("_open")
    n_closed = F.col("_closed")
    row_hash = F.xxhash64("node", "bucket")
    block = F.when(is_settled, n_open + F.pmod(row_hash, n_closed)).otherwise(
        F.pmod(row_hash, n_open)
    )
    block_limit = F.when(is_settled, n_open).otherwise(n_open + n_closed)
    other_blocks = F.filter(
        F.sequence(F.lit(0), block_limit), lambda b: (b != block) & (b < block_limit)
    )
    tile_ids = F.transform(
        other_blocks, lambda b: F.least(block, b) * 2**32 + F.greatest(block, b)
    )
    return (
        lookup_join(members, materialize(large_buckets), ["bucket"], "node", "left")
        .withColumn(
            "tile",
            F.explode(F.when(n_open.isNull(), F.array(F.lit(0))).otherwise(tile_ids)),
        )
        .withColumn("block", F.coalesce(block, F.lit(0)))
        .withColumn("is_first_tile", F.col("tile") <= F.greatest("block", F.lit(1)))
        .drop("_settled", "_open", "_closed")
    )
