"""Tiling for all-pairs comparison within a group, with bounded task size.

Each group is partitioned into blocks. A *tile* covers one or two blocks, so that every pair of members
is compared in exactly one tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE_KEYS = ["low_block", "high_block"]


def with_tiles(df: DataFrame, member_col: str) -> DataFrame:
    """Hash rows by ``member_col`` into their group's ``n_blocks`` blocks and replicate each to its ``block``'s tiles."""
    return replicate_across_tiles(
        df.withColumn("block", pmod(xxhash64(member_col), "n_blocks").cast("int"))
    )


def replicate_across_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to the tiles pairing its ``block`` with the first ``n_blocks`` blocks. ``n_blocks`` must not be 0."""
    block = col("block")
    other_block = col("other_block")
    replicated_df = df.withColumn(
        "other_block", explode(sequence(lit(0), col("n_blocks").cast("int") - 1))
    )
    tiled_df = replicated_df.withColumns(
        {
            "low_block": least("block", other_block),
            "high_block": greatest("block", other_block),
        }
    )
    return tiled_df.drop("n_blocks", "other_block")


def get_tile_row_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high blocks. For a single-block tile, both cover all rows."""
    blocks = tile["block"].to_numpy()
    low_indices, high_indices = (
        np.flatnonzero(blocks == tile[key][0].as_py()) for key in TILE_KEYS
    )
    return low_indices, high_indices
