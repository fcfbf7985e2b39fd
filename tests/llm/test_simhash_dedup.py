import random

import numpy as np
import pytest
import xxhash

from fleetscope.llm import simhash_dedup
from fleetscope.llm.components import connected_components
from fleetscope.llm.simhash_dedup import link_near_duplicates, near_links, simhash


def plain_simhash(text, k):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text).replace("\t", " ").replace("\n", " ")
             .replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c d e É x y\rz", "a b c " * 50])
def test_fingerprint_matches_its_definition(text, monkeypatch):
    assert simhash(text, 3) == plain_simhash(text, 3)
    monkeypatch.setattr(simhash_dedup, "_PIECE_BYTES", 7)
    assert simhash(text, 3) == plain_simhash(text, 3)


@pytest.mark.parametrize("max_bits,block", [(1, 4096), (3, 4096), (3, 40), (4, 4096)])
def test_links_connect_what_brute_force_connects(spark, max_bits, block):
    rng = random.Random(max_bits)
    values = {0, 2**64 - 1}
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(12):  # chains of small changes, some too far apart to link
            values.add(x)
            for bit in rng.sample(range(64), rng.randint(1, max_bits + 1)):
                x ^= 1 << bit
    centre = rng.getrandbits(64)
    values |= {centre ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(20)}
    signed = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits, block)
    bits = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert all(bits(r.a, r.b) <= max_bits for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == components(signed, lambda a, b: bits(a, b) <= max_bits)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(200, 400)}


def test_documents_with_copies_nulls_and_clashing_columns(spark):
    words = [f"w{i}" for i in range(400)]
    text = " ".join(words)
    near = " ".join(words[:200] + ["changed"] + words[201:])
    rows = [(9, text, 1), (4, near, 2), (30, text.upper(), 3), (12, None, 4), (8, "", 5), (7, "\t", 6), (1, "other words here", 7)]
    got = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int"))
    found = {r.doc_id: r.component_id for r in got.collect()}
    want = components([r[0] for r in rows], lambda a, b: (
        plain_simhash(dict(r[:2] for r in rows)[a] or "", 3) ^ plain_simhash(dict(r[:2] for r in rows)[b] or "", 3)).bit_count() <= 3)
    assert found == want and found[12] == found[8] == found[7] == 7 and found[30] == found[9]
    assert link_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
