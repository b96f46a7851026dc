"""Sets that share most of their members are linked as by comparing all pairs."""

import numpy as np

from ledgerloom.llm.jaccard_join import overlapping_sets


def groups(links, n):
    least = np.arange(n)
    for a, b in links:
        least[np.isin(least, [least[a], least[b]])] = min(least[a], least[b])
    return least.tolist()


def test_links_of_sets_with_common_members():
    random = np.random.default_rng(1)
    base = np.arange(60)
    sets = []
    for _ in range(400):
        own = base.copy()
        changed = random.integers(2, 16)
        own[random.choice(60, changed, False)] = random.integers(60, 400, changed)
        sets.append(np.unique(own))
    begin, every = np.concatenate([[0], np.cumsum([len(x) for x in sets])]), np.ones(len(sets), bool)
    near = [(a, b) for a in range(400) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    found = overlapping_sets(np.concatenate(sets), begin, every, every, 80)
    assert near
    assert set(found) <= set(near)
    assert groups(found, 400) == groups(near, 400)
