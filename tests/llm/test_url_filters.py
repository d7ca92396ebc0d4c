import numpy as np

from recspark.llm.url_filters import judge_urls


def test_parts_and_rules(spark):
    cases = [
        (1, "https://Blog.A.com/x?y#z", "blog.a.com", "/x", "com/", "allow"),
        (2, "http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        (3, "http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
        (4, "http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        (5, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (6, "//x.net/es/1", "", "", None, "allow"),
        (7, None, "", "", None, "allow"),
        (8, "ftp://x.com", "x.com", "", None, "allow"),
        (9, "x://É.NET?://", "É.net", "", None, "allow"),
        (9, "x://É.NET?://", "É.net", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(c[0], c[1], None, "?") for c in cases], "id long, url string, html string, host string")
    got = judge_urls(pages, "id", "url", "html").orderBy("id").collect()
    assert [(r.id, r.host, r.path, r.rule, r.verdict) for r in got] == [(c[0], *c[2:]) for c in cases]
    assert judge_urls(pages.limit(0), "id", "url", "html").count() == 0


def test_links_carry_trust_forward_and_distrust_backward(spark):
    link = lambda *hosts: " ".join(f'<a href="https://{h}/">x</a><a href="/own">y</a>' for h in hosts)
    pages = [
        (1, "http://bad.net/es/", link("bad.net")),
        (2, "http://farm.org/", link("BAD.net")),
        (3, "http://good.com/", link("fine.org")),
        (4, "http://fine.org/", link("bad.net")),
        (5, "http://alone.org/", ""),
    ]
    frame = spark.createDataFrame(pages, "id long, url string, html string")
    got = {r.id: r for r in judge_urls(frame, "id", "url", "html").collect()}
    # fine.org and farm.org link to bad.net only; that both do makes neither better.
    assert abs(got[2].distrust - 0.85) < 1e-3 and abs(got[4].distrust - 0.85) < 1e-3 and got[2].verdict == "block"
    assert abs(got[4].trust - 0.85) < 1e-3 and got[2].trust == 0
    one = {r.id: r.verdict for r in judge_urls(frame.where("id != 4"), "id", "url", "html").collect()}
    assert one == {1: "block", 2: "block", 3: "allow", 5: "allow"}


def test_farm_of_many_hosts_is_blocked(spark):
    link = lambda hosts: " ".join(f'<a href="https://{h}/">x</a>' for h in hosts)
    bad = [f"bad{i}.net" for i in range(10)]
    pages = [(f"http://{h}/es/", "") for h in bad] + [(f"http://farm{i}.org/", link(bad)) for i in range(100)]
    pages += [("http://behind.org/", link(["farm1.org"])), ("http://wide.org/", link(["bad1.net", "a.org", "b.org"]))]
    got = judge_urls(spark.createDataFrame(pages, "url string, html string"), "url", "url", "html").collect()
    assert [r.host for r in got if r.verdict == "allow"] == ["wide.org"]


def test_hosts_do_not_talk_each_other_up(spark):
    # Two made-up hosts, a tenth of whose pages are blocked, link to each other; so does a third to both.
    link = lambda *hosts: " ".join(f'<a href="https://{h}/">x</a>' for h in hosts)
    pages = [(f"http://{h}.net/{'es' if i == 0 else i}/", link(*to)) for h, to in (("a", ["b.net"]), ("b", ["a.net"])) for i in range(10)]
    pages += [("http://c.org/", link("a.net", "b.net"))]
    got = judge_urls(spark.createDataFrame(pages, "url string, html string"), "url", "url", "html").collect()
    assert {r.url for r in got if r.verdict == "block"} == {"http://a.net/es/", "http://b.net/es/"}
    assert all(abs(r.distrust - (0.085 if r.host == "c.org" else 0.1)) < 1e-3 for r in got)


def test_scores_solve_the_equations(spark):
    rng = np.random.default_rng(6)
    n, own = 12, {"trust": np.zeros(12), "distrust": np.zeros(12)}
    links = rng.random((n, n)) < 0.2
    np.fill_diagonal(links, False)
    pages = []
    for i in range(n):
        kind = ("com", "net", "org")[i % 3]
        pages += [(i, f"http://h{i}.{kind}/es/", " ".join(f'<a href="//h{j}.{("com", "net", "org")[j % 3]}/">' for j in np.flatnonzero(links[i])))]
        own["trust"][i], own["distrust"][i] = kind == "com", kind == "net"
    got = {r.id: r for r in judge_urls(spark.createDataFrame(pages, "id int, url string, html string"), "id", "url", "html").collect()}
    weight = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    for kind, into in (("trust", weight.T), ("distrust", weight)):
        total = into.sum(axis=1, keepdims=True)
        mean = into / np.where(total > 0, total, 1)
        kept = np.where(total[:, 0] > 0, 0.15, 1)
        want = np.linalg.solve(np.eye(n) - 0.85 * mean, kept * own[kind])
        assert np.allclose([got[i][kind] for i in range(n)], want, atol=1e-3)
