import numpy as np

from slicekeeper.llm.url_filter import RULES, judge_pages, parent_domains, propagate, public_suffixes

PAGES = [
    (1, "HTTP://News.Example.ORG/en/2", None),
    (2, "http://a.example.org/es/x?y", ""),
    (3, "http://a.example.org/en/17#z", "<a href='http://b.example.net/'>"),
    (4, "http://x.com/de/1", None),
    (5, "http://x.com/fr/1", None),
    (6, "http://notorg/1", None),
    (7, "http://example.org", None),
    (8, None, None),
    (9, "mailto:a@b", None),
    (10, "http://good.info/1", None),
    (11, "http://bad.info/1", '<a class=k href="https://spam.com/de/1">'),
    (12, "http://spam.com/de/9", None),
    (13, "http://w.org/1", '<A HREF="//Good.info/z">'),
    (13, "http://w.org/1", None),
]


def test_rules_and_links(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rows = judge_pages(pages).collect()
    assert len(rows) == len(PAGES)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert found[1] == ("news.example.org", "/en/2", "org/", "allow")
    assert found[2] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert found[3] == ("a.example.org", "/en/17", "example.org/en/1", "block")
    assert found[4][2:] == ("com/de/", "block") and found[5][2:] == ("com/fr/", "allow")
    assert found[6][:3] == ("notorg", "/1", None)
    assert found[7][:3] == ("example.org", "", None)
    assert found[8][:3] == found[9][:3] == ("", "", None)
    assert found[10] == ("good.info", "/1", None, "allow")  # a trusted host links to it
    assert found[11] == ("bad.info", "/1", None, "block")  # it links to a blocked host


def test_unrelated_sites_below_a_public_suffix(spark):
    pages = [
        (1, "http://www.bad.co.uk/", '<a href="http://spam.com/de/1">'), (2, "http://clean.co.uk/", None),
        (3, "http://shop.bad.co.uk/", None), (4, "http://spam.com/de/9", None),
        (5, "http://bad.github.io/", '<a href="http://spam.com/de/1">'), (6, "http://clean.github.io/", None),
    ]
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    verdicts = {r.page_id: r.verdict for r in found}
    assert verdicts == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "block", 6: "allow"}


def test_distrust_reaches_the_start_of_a_long_chain(spark):
    pages = [(i, f"http://h{i}.info/", f'<a href="http://h{i + 1}.info/">') for i in range(14)]
    pages += [(14, "http://h14.info/", '<a href="http://spam.com/">'), (15, "http://spam.com/de/1", None)]
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 16 and {r.verdict for r in found} == {"block"}


def test_flows_equal_the_limit(spark):
    rng = np.random.default_rng(2)
    matrix = np.zeros((12, 12))
    for a, b in rng.integers(0, 12, (40, 2)).tolist():
        matrix[a, b] = a != b
    matrix[np.arange(12), (np.arange(12) + 1) % 12] = 1
    links = [(f"h{a}", f"h{b}", 1.0) for a, b in np.argwhere(matrix).tolist()]
    links = spark.createDataFrame(links, "source string, target string, weight double")
    found = propagate(links, spark.createDataFrame([("h0", 1, 0), ("h7", 0, 2)], "host string, trusted long, blocked long"))
    for kind, seed, steps in (("trust", 0, matrix), ("distrust", 7, matrix.T)):
        flow = np.eye(12) - 0.85 * (steps / steps.sum(axis=1, keepdims=True)).T
        limit = np.linalg.solve(flow, 0.15 * np.eye(12)[seed])
        ranks = {r.host: r[kind] for r in found.collect()}
        assert np.allclose([ranks[f"h{i}"] for i in range(12)], limit, rtol=2e-3)


def test_parent_domains():
    above = lambda host: parent_domains(host, public_suffixes())
    assert above("a.b.c.co.uk:80") == ["b.c.co.uk:80", "c.co.uk:80"] and above("a.b.unlisted") == ["b.unlisted"]
    assert above("a.b.example.com") == ["b.example.com", "example.com"]
    assert above("a.b.c.ck") == ["b.c.ck"] and above("a.www.ck") == ["www.ck"]
    assert all(above(host) == [] for host in ("", "com", "co.uk", "x.co.uk", "10.0.0.1", "[::1]:80", "a." * 999))


def test_empty_table(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
