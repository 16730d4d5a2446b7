"""Pairwise comparison of the rows in each cell, using tiles of bounded size.

Each cell is hash-partitioned into blocks, and each pair of blocks to compare forms a tile. Tiles
are distributed across the cluster, so a cell of any size is compared exhaustively, no task holds
more than two of its blocks, and only the comparison's results are materialised as rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, count_if

from orderloom.llm.batches import ddl_to_arrow_schema
from orderloom.operators.joins import lookup
from orderloom.session import ship_library_to_executors


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Compare each ``resident`` row with every other ``node`` in its ``cell``, in exactly one tile.

    ``compare`` receives a block of resident rows and a second block, both non-empty. When a block
    is compared with itself, both arguments are the same object. Two non-resident rows are never
    compared.
    """
    ship_library_to_executors()
    block_counts = members.groupBy("cell").agg(
        ceil(count_if("resident") / block_rows).alias("home_blocks"),
        ceil(count_if(~col("resident")) / block_rows).alias("guest_blocks"),
        count("*").alias("cell_rows"),
    )
    block_sql = """IF(resident, pmod(xxhash64(node), home_blocks),
                  home_blocks + pmod(xxhash64(node), guest_blocks))"""
    paired_blocks_sql = "sequence(0, home_blocks + IF(resident, guest_blocks, 0) - 1)"
    tiled = (
        lookup(
            members,
            block_counts.filter("home_blocks > 0 AND cell_rows > 1"),
            ["cell"],
            "inner",
        )
        .selectExpr(
            "*", f"{block_sql} AS block", f"explode({paired_blocks_sql}) AS partner"
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
        )
    )
    empty_result = ddl_to_arrow_schema(schema).empty_table()

    def compare_tile(key, tile):
        _, first_block, second_block = key
        if first_block == second_block:
            return compare(tile, tile)
        left, right = (
            tile.filter(pc.equal(tile["block"], block_id))
            for block_id in (first_block, second_block)
        )
        return (
            compare(left, right) if left.num_rows and right.num_rows else empty_result
        )

    return tiled.groupBy("cell", "first_block", "second_block").applyInArrow(
        compare_tile, schema
    )
