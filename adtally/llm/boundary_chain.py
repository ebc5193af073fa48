"""Separate true record boundaries from false positives in independently scanned file splits.

Each candidate offset points to its successor. The true records are those reachable from offset 0.
Pointer jumping finds them at two levels: within a split, to find where each candidate's chain
exits it; and across splits, using a number of joins logarithmic in the splits per file.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from adtally.workspace import materialize


def exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not in the split's ``offsets``.

    ``offsets`` must be sorted in ascending order.
    """
    jumps = _get_successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        jumps = jumps[jumps]
    return successors[jumps]


def find_reachable_offsets(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int
) -> np.ndarray:
    """Return a mask of the split's sorted ``offsets`` that are reachable from ``entry_offset``."""
    is_reachable = offsets == entry_offset
    jumps = _get_successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        is_reachable[jumps[is_reachable]] = True
        jumps = jumps[jumps]
    return is_reachable


def entries(edges: DataFrame, max_splits: int) -> DataFrame:
    """Return the (``file``, ``offset``, ``exit``) rows where the chain from 0 enters a split."""
    join_keys = ["file", "offset"]
    targets = edges.select(
        "file", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    candidates = materialize(
        edges.join(targets, join_keys, "left_semi").select(
            *join_keys,
            "exit",
            col("exit").alias("jump"),
            (col("offset") == 0).alias("reached")
        )
    )
    for _ in range((max_splits - 1).bit_length()):
        reached_targets = candidates.filter("reached").selectExpr(
            "file", "jump AS offset", "true AS hit"
        )
        next_jumps = candidates.selectExpr("file", "offset AS jump", "jump AS further")
        candidates = materialize(
            candidates.join(reached_targets, join_keys, "left")
            .join(next_jumps, ["file", "jump"], "left")
            .selectExpr(
                *join_keys,
                "exit",
                "further AS jump",
                "reached OR hit IS TRUE AS reached"
            )
        )
    return candidates.filter("reached").select(*join_keys, "exit")


def _get_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(offsets, successors, side="right") - 1
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))
