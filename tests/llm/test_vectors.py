import numpy as np

from slicekeeper.llm.embedding_dedup import near_duplicate_vectors

ODD = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [], [2.0, 4.0]]


def made_vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = []
    for i in range(600):
        vector = centres[rng.integers(30)] + rng.normal(size=16) * rng.choice([0.05, 0.25, 1.0])
        rows.append((i, vector.astype(np.float32).tolist(), int(rng.integers(3))))
    rows += [(700 + i, rows[3][1], rows[3][2]) for i in range(80)]
    rows += [(800 + i, rows[4][1], None) for i in range(3)]
    rows += [(900 + i, v, 1) for i, v in enumerate(ODD)]
    return [*rows, (None, rows[9][1], rows[9][2])]


def test_links_match_all_pairs(spark):
    rows = made_vectors()
    schema = "vec_id long, embedding array<float>, label int, vector string, node int"
    found = near_duplicate_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], schema), block_rows=50).collect()
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links, root = [0] * len(usable), list(range(len(usable)))
    unit = [np.array(v) / np.linalg.norm(v) for _, v, _ in usable]
    for i in range(len(usable)):
        for j in range(len(usable)):
            if i != j and usable[i][2] == usable[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93:
                links[i] += 1
                a, b = root[i], root[j]
                if a != b:
                    root = [a if r == b else r for r in root]
    want = {r[0]: (0, r[0]) for r in rows}
    for i, row in enumerate(usable):
        ids = [usable[j][0] for j in range(len(usable)) if root[j] == root[i] and usable[j][0] is not None]
        want[row[0]] = (links[i], min(ids, default=None))
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert sum(links) > 1000


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
