"""The tree of codes under the scoring network."""

import numpy as np

from campusflow.llm import scoring


def test_slopes_of_a_node_are_neighbours_in_one_level():
    rng = np.random.default_rng(1)
    parent, right, odds = scoring._tree((1e6 / np.arange(1, 701) ** 1.5).astype(np.int64) + 1)
    words = scoring.Vocabulary({b"%d" % i: i for i in range(699)}, {}, parent, right, odds,
                               np.zeros(0, np.int32), np.zeros(0))
    network = scoring.WindowNetwork(words)
    codes = rng.integers(0, 700, 2000)
    codes = codes[np.argsort(network.rank[codes])]
    ways = [set() for _ in codes]
    place, sides = network.choices_at_top(codes)
    at, column = np.divmod(place, network.offsets - network.top)
    for i, row, side in zip(at, column + network.top, sides):
        ways[i].add((row, side))
    seen = set()
    for at, rows, sides in network.choices_below(codes):
        starts = rows[scoring._runs(rows)[0]].tolist()
        assert len(set(starts)) == len(starts) and not seen & set(starts)
        seen |= set(starts)
        for i, row, side in zip(at, rows, sides):
            ways[i].add((row, side))
    assert seen
    for code, way in zip(codes, ways):
        expected = set()
        while parent[code] != code:
            expected.add((parent[code] - 700 + network.nodes, right[code]))
            code = parent[code]
        assert way == expected
