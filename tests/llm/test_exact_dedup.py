import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from slicekeeper.llm.exact_dedup import drop_copies, find_copies


def squeeze(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[squeeze(text)].append((-len(text or ""), doc_id is None, doc_id or 0))
    out = Counter()
    for doc_id, text, _ in rows:
        group = groups[squeeze(text)]
        _, unknown, keep = min(group)
        digest = hashlib.sha256(squeeze(text).encode()).hexdigest()
        out[doc_id, None if unknown else keep, len(group), digest] += 1
    return out, len(groups)


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.lpad(F.hex(F.length(text) % 7), 2, "0")])
def test_groups_match_plain_comparison(docs, text_rows, content_hash):
    """Also with a hash so weak that most groups mix texts."""
    found = find_copies(docs, content_hash).collect()
    want, groups = expected(text_rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == groups
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_one_document_of_each_group_stays(docs, text_rows):
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == expected(text_rows)[1]


def test_empty_table(no_docs):
    assert find_copies(no_docs).count() == 0 == drop_copies(no_docs).count()
