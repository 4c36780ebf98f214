"""Combining many DataFrames of the same shape."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(frames: list[DataFrame]) -> DataFrame:
    """``unionByName`` of all frames, combined as a balanced tree.

    Chaining ``unionByName`` one frame at a time re-analyses the growing plan
    at every step, which costs quadratic planning time for reports made of
    dozens of small queries; pairing frames level by level keeps it n log n.
    """
    if not frames:
        raise ValueError("nothing to combine")
    level = list(frames)
    while len(level) > 1:
        paired = [level[i].unionByName(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            paired.append(level[-1])
        level = paired
    return level[0]
