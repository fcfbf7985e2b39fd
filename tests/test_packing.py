"""Parallel greedy packing against packing one frame after another."""

import random

import pytest

from fleetscope.operators.packing import greedy_segments


def one_by_one(sizes, limit):
    segment, used, out = 0, 0, []
    for size in sizes:
        if used and used + size > limit:
            segment, used = segment + 1, 0
        used += size
        out.append(segment)
    return out


@pytest.mark.parametrize("slice_segments", [1, 3])
def test_segments_equal_sequential_packing(spark, slice_segments):
    rng = random.Random(slice_segments)
    hosts = {"hot": [rng.randint(5, 60) for _ in range(3000)], "even": [50] * 40, "": [7], "one": [100],
             "large": [rng.choice([5, 99, 100, 101, 450, 2000]) for _ in range(200)]}
    rows, expected = [], set()
    for host, sizes in hosts.items():
        end = 0
        for size, segment in zip(sizes, one_by_one(sizes, 100)):
            end += size
            rows.append((host, end, size))
            expected.add((host, end, segment))
    rng.shuffle(rows)
    found = greedy_segments(spark.createDataFrame(rows, "host string, end long, size long"), 100, slice_segments).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_no_frames(spark):
    assert greedy_segments(spark.createDataFrame([], "host string, end long, size long"), 100).count() == 0
