"""Greedy packing of long sequences in parallel.

Frames of one key follow each other in segments of at most ``limit`` bytes; a
new segment starts where the next frame would not fit.  Where a segment starts
depends on all frames before it, yet the work splits well: byte positions are
cut into slices, and each slice answers for every frame that might start a
segment near its beginning which frame starts the first segment of a later
slice.  Following these few links in leaps that double finds the true starts.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.running import running_total
from fleetscope.session import run_folder, ship_by_value

SLICE_SEGMENTS = 64


def greedy_segments(frames: DataFrame, limit: int, slice_segments: int = SLICE_SEGMENTS) -> DataFrame:
    """Segment number (from 0) of every frame: host, end, segment.

    ``frames`` has columns (host, end, size): the key, the position after the
    frame's last byte, counted from the key's first frame, and its positive
    size.  A frame above the limit has a segment of its own.
    """
    width = limit * slice_segments
    own = F.floor((F.col("end") - 1) / width).cast("long")
    # A slice also sees the frames behind it that can start the next segment.
    seen_from = F.greatest(F.lit(0), F.ceil((F.col("end") - F.col("size") - limit) / width) - 1).cast("long")
    placed = frames.select("host", "end", "size", F.explode(F.sequence(F.least(seen_from, own), own)).alias("slice"))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        end, start, following, count = _chain(rows, limit, width)
        leap = following.copy()
        while (inside := leap < count).any():
            leap[inside] = leap[leap[inside]]
        near = start[:count] <= rows["slice"].iloc[0] * width + limit
        later = np.append(end, 0)[leap[near]]
        return pd.DataFrame({"host": rows["host"].iloc[0], "entry": end[:count][near], "later": later})

    def marked(rows: pd.DataFrame) -> pd.DataFrame:
        end, _, following, count = _chain(rows, limit, width)
        starts = np.zeros(count, np.int64)
        at = int(np.searchsorted(end, rows["entry"].iloc[0])) if rows["entry"].notna().iloc[0] else count
        while at < count:
            starts[at] = 1
            at = following[at]
        return pd.DataFrame({"host": rows["host"].iloc[0], "end": end[:count], "slice": rows["slice"].iloc[0], "starts": starts})

    entries = _reached(frames, placed.groupBy("host", "slice").applyInPandas(links, "host string, entry long, later long"))
    entries = entries.select("host", "entry", F.floor((F.col("entry") - 1) / width).cast("long").alias("slice"))
    flagged = placed.join(entries, ["host", "slice"], "left").groupBy("host", "slice").applyInPandas(
        marked, "host string, end long, slice long, starts long")
    numbered = running_total(flagged, ["host"], F.col("slice"), [F.col("end")], F.col("starts"), "number")
    return numbered.select("host", "end", (F.col("number") - 1).alias("segment"))


def _chain(rows: pd.DataFrame, limit: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Ends and starts of a slice's frames in order, the frame after a segment that starts at each, and how many are its own."""
    rows = rows.sort_values("end")
    end = rows["end"].to_numpy(np.int64)
    start = end - rows["size"].to_numpy(np.int64)
    count = int(np.searchsorted(end, (rows["slice"].iloc[0] + 1) * width, "right"))
    following = np.maximum(np.searchsorted(end, start + limit, "right"), np.arange(len(end)) + 1)
    return end, start, following[:count], count


def _reached(frames: DataFrame, links: DataFrame) -> DataFrame:
    """First segment start of every slice that has one: host, entry."""
    spark = frames.sparkSession
    folder = run_folder(spark, "packing")
    reached, leaps, step = frames.groupBy("host").agg(F.min("end").alias("entry")), links, 0
    while True:
        reached.write.parquet(f"{folder}/reached/{step}")
        leaps.filter("later > 0").write.parquet(f"{folder}/leaps/{step}")
        reached, leaps = (spark.read.parquet(f"{folder}/{part}/{step}") for part in ("reached", "leaps"))
        if leaps.isEmpty():
            return reached
        reached = reached.unionByName(reached.join(leaps, ["host", "entry"]).select("host", F.col("later").alias("entry"))).distinct()
        leaps = leaps.join(leaps.select("host", F.col("entry").alias("later"), F.col("later").alias("next")), ["host", "later"]).select(
            "host", "entry", F.col("next").alias("later"))
        step += 1


ship_by_value(sys.modules[__name__])
