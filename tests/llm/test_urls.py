import random

from strata.llm.urls import judge


def test_rules_and_learned_verdicts(spark):
    rows = {
        None: ("", "", None, None),
        "no scheme": ("", "", None, None),
        "http://WWW.Example.NET/en/1?x=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://a.example.com/de/#y": ("a.example.com", "/de/", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.net?q=/": ("x.net", "", None, None),
        "http://a.b://c/d": ("a.b:", "//c/d", None, None),
    }
    # Made-up hosts: blocked ones are long and full of digits.
    rng = random.Random(3)
    many = [f"http://{rng.getrandbits(99)}.net/a/{rng.getrandbits(60)}" for _ in range(200)]
    many += [f"http://{rng.choice('abcdef')}site.org/fr/page" for _ in range(200)]
    pages = spark.createDataFrame(list(enumerate([*rows, *many, *rows])), "page_id long, url string")
    got = judge(pages).collect()
    assert len(got) == pages.count()
    assert {r.verdict for r in got} == {"allow", "block"}
    for r in got:
        if r.url in rows:
            host, path, rule, verdict = rows[r.url]
            assert (r.host, r.path, r.rule) == (host, path, rule), r.url
            assert verdict in (None, r.verdict)


def test_held_out_urls_are_told_apart(spark):
    rng = random.Random(4)
    bad = [f"http://h{i}.test/{rng.getrandbits(80)}?a=1&b={rng.getrandbits(40)}" for i in range(300)]
    good = [f"http://h{i}.test/news/{rng.choice(['sun', 'rain'])}" for i in range(300)]
    rules = [("block", f"h{i}.test", "/" + bad[i].split("/", 3)[3].split("?")[0]) for i in range(20)] + [("allow", f"h{i}.test", "/news/") for i in range(20)]
    got = judge(spark.createDataFrame([(u,) for u in bad + good], "url string"), rules=rules).where("rule is null").collect()
    right = [r.verdict == ("allow" if "/news/" in r.url else "block") for r in got]
    assert len(right) == 560 and sum(right) > 0.95 * len(right)


def test_looks_decide_where_host_ending_and_verdict_disagree(spark):
    rng = random.Random(5)

    def bad(host):
        return f"http://{host}/{rng.getrandbits(80)}?a=1&b={rng.getrandbits(40)}"

    def good(host):
        return f"http://{host}/news/{rng.choice(['sun', 'rain'])}.html"

    # Labelled hosts: those under .bad are blocked, those under .good allowed. Others look the other way round.
    rows = [(bad(f"h{i}.bad"), None) for i in range(200)] + [(good(f"h{i}.good"), None) for i in range(200)]
    rows += [(good(f"n{i}.bad.example"), "allow") for i in range(100)] + [(bad(f"n{i}.good.example"), "block") for i in range(100)]
    rows = [(u, w, "other") for u, w in rows]
    pages = spark.createDataFrame(rows, "url string, want string, host string")
    got = judge(pages, rules=(("block", "bad", "/"), ("allow", "good", "/"))).where("want is not null")
    assert got.columns == ["url", "want", "host", "path", "rule", "verdict"]
    right = [r.verdict == r.want for r in got.collect()]
    assert len(right) == 200 and sum(right) > 0.95 * len(right)


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([("http://a.b/",), (None,)], "url string")
    assert [r.verdict for r in judge(pages).collect()] == ["allow", "allow"]
    assert judge(pages.limit(0)).count() == 0
