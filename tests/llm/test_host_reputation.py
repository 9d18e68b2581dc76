from pyspark.sql import functions as F

from tacticlens.llm.host_reputation import host_reputations, judge_pages, readable, with_domain

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
PAGES = "page_id long, url string, host string"


def test_rules_and_parts(spark):
    urls = {
        "http://A.Example.NET/en/1?q=/x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "x://myexample.com/de/#a": ("myexample.com", "/de/", None, "allow"),
        "x://m.example.com/de/a://b": ("m.example.com", "/de/a://b", "example.com/de/", "block"),
        "example.net/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "http://?": ("", "", None, "allow"), "a\nb://ÄB.org/fr/\n#": ("Äb.org", "/fr/\n", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], PAGES)
    outcomes = spark.createDataFrame([], "page_id long, good boolean")
    found = sorted(judge_pages(pages, outcomes, RULES).collect())
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())
    assert judge_pages(pages.limit(0), outcomes, RULES).count() == 0


def test_reputation_is_shrunk_towards_the_domain(spark):
    rows, labels = [], []
    for host, bad, n in [("a.bad.com", 40, 40), ("b.bad.com", 30, 32), ("new.bad.com", 0, 0), ("once.good.com", 1, 1),
                         ("a.good.com", 1, 60), ("b.good.com", 0, 50), ("c.fine.com", 2, 60)]:
        for i in range(max(n, 1)):
            rows.append((len(rows), f"http://{host}/{i}", None))
            if i < n:
                labels.append((len(rows) - 1, i >= bad))
    outcomes = spark.createDataFrame([*labels, labels[0], (None, None)], "page_id long, good boolean")
    found = {r.host: r for r in judge_pages(spark.createDataFrame(rows, PAGES), outcomes, {}).collect()}
    assert [h for h, r in sorted(found.items()) if r.verdict == "block"] == ["a.bad.com", "b.bad.com", "new.bad.com"]
    assert found["new.bad.com"].reputation < 0.4 < found["once.good.com"].reputation < found["a.good.com"].reputation


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "x.shop.co.uk": ("shop.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"),
             "10.1.2.3:8080": ("10.1.2.3", "numeric"), "me@www.example.org:80": ("example.org", "org"), "local": ("local", "local"), "": ("", "")}
    found = with_domain(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert {r.host: (r.domain, r.suffix) for r in found} == hosts


def test_bad_neighbours_under_a_shared_ending(spark):
    rows = [(i, f"spam{i % 3}.co.uk") for i in range(60)] + [(100 + i, f"good{i % 9}.co.uk") for i in range(90)] + [(999, "honest.co.uk")]
    pages = spark.createDataFrame(rows, "page_id long, host string")
    found = {r.host: r for r in host_reputations(pages, pages.where("page_id < 999").select("page_id", (F.col("page_id") >= 100).alias("good"))).collect()}
    assert found["spam0.co.uk"].mean + 1.64 * found["spam0.co.uk"].deviation < 0.5 < found["honest.co.uk"].mean + 1.64 * found["honest.co.uk"].deviation
    assert found["honest.co.uk"].deviation > found["good1.co.uk"].deviation


def test_readable_pages(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    pages = {f"<html><script>var a = 1</script><p>{prose}</p>": True, f"<p>{'again and ' * 50}</p>": False, f"<script>{prose}</script>": False,
             "<p>short</p>": False, "": False, None: False, prose: True}
    found = spark.createDataFrame([(i, h) for i, h in enumerate(pages)], "i int, html string").select("i", readable("html").alias("good")).collect()
    assert [r.good for r in sorted(found)] == list(pages.values())
