import random

from pyspark.sql import functions as F

from loadgate.llm import url_filter


def judged(spark, rows, rules=url_filter.RULES):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    return {r.page_id: r for r in url_filter.judge(pages, rules).collect()}


def test_rules_by_hand(spark):
    urls = {
        1: ("http://WWW.Example.com/en/a?x=/b", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("https://a.example.com/en/#t", "a.example.com", "/en/", "example.com/en/", "block"),
        3: ("x://b.com", "b.com", "", None, "allow"),
        4: ("x://b.com/://c.net/es/", "b.com", "/://c.net/es/", "com/", "allow"),
        5: ("//b.com/", "", "", None, "allow"),
        6: (None, "", "", None, "allow"),
        7: ("http://a.net/fr/1", "a.net", "/fr/1", "net/fr/", "block"),
        8: ("http://a.net/de/1", "a.net", "/de/1", None, "allow"),
        9: ("http://xcom/en/", "xcom", "/en/", None, "allow"),
        10: ("http://com?q/", "com", "", None, "allow"),
    }
    got = judged(spark, [(i, u[0], None) for i, u in urls.items()])
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in got.items()} == {i: u[1:] for i, u in urls.items()}


def test_trust_and_distrust_flow_over_links(spark):
    link = '<a href="{}">x</a>'.format
    rows = [
        (1, "http://good.com/", link("http://FRIEND.org/a") + link("/own")),
        (2, "http://friend.org/", link("//farther.org")),
        (3, "http://farther.org/", ""),
        (4, "http://bad.net/es/", ""),
        (5, "http://helper.org/", link("https://bad.net/es/") * 3),
        (6, "http://helpers-helper.org/", "<img src=http://helper.org/x.png>"),
        (7, "http://nobody.org/", None),
    ]
    got = judged(spark, rows)
    assert [got[i].verdict for i in range(1, 8)] == ["allow", "allow", "allow", "block", "block", "block", "allow"]
    assert got[1].trust > got[2].trust > got[3].trust > 0 == got[3].distrust


def test_few_blocked_pages_leave_a_host_allowed(spark):
    rows = [
        (100 * blocked + i, f"http://{host}.net/{'fr' if i % 10 < blocked else 'de'}/{i}", None)
        for host, blocked in (("big", 2), ("bad", 8))
        for i in range(20)
    ]
    got = judged(spark, rows)
    assert {r.verdict for r in got.values() if r.host == "big.net" and r.rule is None} == {"allow"}
    assert {r.verdict for r in got.values() if r.host == "bad.net"} == {"block"}


def plain_ranks(seeds, links):
    """Personalised PageRank by plain rounds over all hosts."""
    total = sum(seeds.values())
    start = {h: w / total for h, w in seeds.items()}
    ranks = start
    for _ in range(200):
        new = {h: (1 - url_filter.DAMPING) * r for h, r in start.items()}
        for host, rank in ranks.items():
            for to in links.get(host, ()):
                new[to] = new.get(to, 0) + url_filter.DAMPING * rank / len(links[host])
        ranks = new
    return ranks


def test_ranks_match_plain_rounds(spark):
    rng = random.Random(2)
    hosts = [f"h{i}" for i in range(40)]
    pairs = {(a, b) for a in hosts for b in rng.sample(hosts, rng.randrange(4)) if a != b} | {(h, "h0") for h in hosts[1:]}
    seeds = [("trust", "h1", 3), ("trust", "h2", 1), ("distrust", "h0", 2), ("distrust", "h9", 1)]
    ranked = url_filter.host_ranks(
        spark.createDataFrame(seeds, "flow string, host string, weight long"),
        spark.createDataFrame(list(pairs), "source string, target string"),
    )
    got = {(r.flow, r.host): r["rank"] for r in ranked.collect()}
    for flow, edges in (("trust", pairs), ("distrust", {(b, a) for a, b in pairs})):
        links = {}
        for a, b in edges:
            links.setdefault(a, []).append(b)
        wanted = plain_ranks({h: w for f, h, w in seeds if f == flow}, links)
        # Ranks stop within the tolerance of a round, so within that over 1 - DAMPING.
        allowed = url_filter.TOLERANCE / (1 - url_filter.DAMPING)
        assert sum(abs(rank - got.get((flow, h), 0)) for h, rank in wanted.items()) < allowed


def test_repeated_rows_and_very_long_pages(spark):
    long = "<p>word</p>" * 300_000 + '<a href="http://bad.net/es/">x</a>'
    rows = [(1, "http://helper.org/", long)] * 2 + [(2, "http://bad.net/es/", None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [(r.page_id, r.verdict) for r in url_filter.judge(pages).orderBy("page_id").collect()] == [(1, "block")] * 2 + [(2, "block")] * 2


def test_corpus_and_empty_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    assert url_filter.page_verdicts(spark, sf001).count() == pages.count()
    assert url_filter.judge(pages.limit(0)).collect() == []
