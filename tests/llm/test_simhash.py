import random
import re
from collections import Counter

import pytest
import xxhash

from slicekeeper.llm.simhash import drop_near_duplicates, link_prints, near_duplicates


def plain_print(text):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    values = list(values)
    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    return {v: find(v) for v in values}


def test_components_match_all_pairs(docs, text_rows):
    prints = [plain_print(t) for _, t, _ in text_rows]
    roots = components(set(prints), 2)
    least = {}
    for (doc_id, _, _), value in zip(text_rows, prints, strict=True):
        if doc_id is not None:
            least[roots[value]] = min(doc_id, least.get(roots[value], doc_id))
    want = Counter((r[0], v, least.get(roots[v])) for r, v in zip(text_rows, prints, strict=True))
    found = near_duplicates(docs).collect()
    assert Counter((r.doc_id, r["print"] % (1 << 64), r.component_id) for r in found) == want
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(roots.values()))


@pytest.mark.parametrize(("distance", "largest_bucket"), [(0, 8), (1, 1), (1, 1000), (2, 1), (2, 8), (2, 1000), (3, 1000)])
def test_links_connect_what_all_pairs_connect(spark, distance, largest_bucket):
    """With crowded buckets, and with none."""
    rng = random.Random(distance)
    values = {0, (1 << 64) - 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value)
            value ^= 1 << rng.randrange(64)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for v in values], "print long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in link_prints(prints, distance, largest_bucket).collect()]
    assert all((a ^ b).bit_count() <= distance for a, b in links)
    want, found = components(values, distance), {v: v for v in values}
    for _ in values:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if all(found[a] == found[b] for a, b in links):
            break
    same = lambda groups: {frozenset(v for v in values if groups[v] == g) for g in set(groups.values())}
    assert same(found) == same(want)


def test_signatures_are_not_broadcast(spark):
    """A few prints still stand for very many signatures, which must not go through one machine."""
    links = link_prints(spark.range(1000).selectExpr("xxhash64(id) AS print"), 2)
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).count() == 0
