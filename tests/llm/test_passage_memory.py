"""What a task holds while it looks for repeated passages."""

import tracemalloc

import numpy as np

from shoplens.llm.packs import expand, squeeze
from shoplens.llm.substrings import _seen_earlier


def test_runs_are_compared_in_little_memory():
    values = np.random.default_rng(1)
    packs = [(np.unique(values.integers(0, 1 << 22, 100_000).astype(np.uint64)), number) for number in range(20)]
    packs = [(hashes, np.full(len(hashes), number, np.int64)) for hashes, number in packs]
    bodies, size = [squeeze(pack, level=1) for pack in packs], sum(hashes.nbytes + ids.nbytes for hashes, ids in packs)
    tracemalloc.start()
    replies = _seen_earlier(bodies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    seen = np.zeros(1 << 22, bool)
    for (hashes, _), reply in zip(packs, replies, strict=True):
        assert (np.unpackbits(expand(reply), count=len(hashes)).astype(bool) == seen[hashes.astype(np.int64)]).all()
        seen[hashes.astype(np.int64)] = True
    assert peak < 2 * size
