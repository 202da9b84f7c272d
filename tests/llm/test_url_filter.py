from pyspark.sql import functions as F

from capsight.llm import url_filter as uf

RULES = [("com", "/", "allow"), ("bad.com", "/a/", "block"), ("www.bad.com", "/a/", "allow"), ("uk", "/", "block")]


def test_hosts_paths_and_domains(spark):
    urls = [("HTTPS://Www.A.com/P/q?x#y", "www.a.com", "/P/q", "a.com", "com"), ("ftp://h?x://y/z", "h", "", "h", "h"),
            ("no scheme/a", "", "", "", ""), (None, "", "", "", ""), ("http://a.b.co.uk", "a.b.co.uk", "", "b.co.uk", "co.uk"),
            ("x://É.com/\n/a", "É.com", "/\n/a", "É.com", "com")]
    table = spark.createDataFrame(urls, "url string, host string, path string, domain string, suffix string")
    host = uf.host_of(F.col("url"))
    got = table.select(host, uf.path_of(F.col("url")), uf.domain_of(host), uf.suffix_of(host)).collect()
    assert [tuple(r) for r in got] == [u[1:] for u in urls]


def test_the_longest_rule_decides_and_reputation_judges_the_rest(spark):
    pages = [(1, "http://x.bad.com/a/1"), (2, "http://www.bad.com/a/1"), (3, "http://x.bad.com/b"), (4, "http://x.com"),
             (5, "http://spam.org/1"), (6, "http://new.spam.org/2"), (7, "http://fine.org/3"), (8, None),
             (9, "http://unlucky.net/"), (10, "http://" + "a." * 50_000 + "uk/b"), (5, "http://spam.org/1")]
    outcomes = [("http://spam.org/z", i % 20 != 0) for i in range(200)] + [("http://fine.org/z", i % 20 == 0) for i in range(200)]
    outcomes += [(f"http://h{i}.net/", False) for i in range(300)] + [("http://unlucky.net/", True), (None, None)]
    got = uf.filter_urls(spark.createDataFrame([(*p, "r", "v", 1.0) for p in pages],
                                               "page_id long, url string, rule string, verdict string, rate double"),
                         spark.createDataFrame(RULES, "host string, path string, verdict string"),
                         spark.createDataFrame(outcomes, "url string, bad boolean")).collect()
    assert len(got) == len(pages)
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        1: ("bad.com/a/", "block"), 2: ("www.bad.com/a/", "allow"), 3: ("com/", "allow"), 4: (None, "allow"),
        5: (None, "block"), 6: (None, "block"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"),
        10: ("uk/", "block")}


def test_without_outcomes_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    outcomes = spark.createDataFrame([], "url string, bad boolean")
    assert [r.verdict for r in uf.filter_urls(pages, rules, outcomes).collect()] == ["allow"]
    assert uf.filter_urls(pages.where("page_id = 2"), rules, outcomes).count() == 0
