from collections import Counter, defaultdict

import numpy as np

from slicekeeper.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards


def test_shards_are_exact_and_keep_every_row(docs, no_docs, text_rows):
    found = shuffle_into_shards(docs, 8, block_rows=10).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, t) for i, t, _ in text_rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shuffle_into_shards(no_docs, 8).count() == 0


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    for marked, unmarked, drawn in ((5, 9, 6), (400, 900, 300), (0, 5, 3), (5, 0, 3)):
        ours = np.array([draw_hypergeometric(rng, marked, unmarked, drawn) for _ in range(4000)])
        theirs = rng.hypergeometric(marked, unmarked, drawn, 4000)
        assert abs(ours.mean() - theirs.mean()) < 0.12 * theirs.std() + 1e-9
        assert abs(ours.std() - theirs.std()) <= 0.08 * theirs.std()
    huge = draw_hypergeometric(rng, 10**12, 7 * 10**12, 10**6)
    assert abs(huge - 125_000) < 5000


def test_matrix_has_the_asked_sums():
    matrix = communication_matrix([0, 7, 100, 3], [28, 28, 27, 27], 3)
    assert matrix.sum(axis=0).tolist() == [28, 28, 27, 27]
    assert matrix.sum(axis=1).tolist() == [0, 7, 100, 3] and matrix.min() >= 0
