import re

from pyspark.sql import functions as F

from ridgeline.llm.url_filter import fit_urls, host_and_path, judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES for h, p in [r.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(fits, key=len, default=None)


URLS = [None, "", "no scheme/en/", "http://", "HTTP://WWW.Example.COM/en/1?x=1", "http://example.com/en/", "http://example.com/en",
        "http://a.example.com/en/x", "http://badexample.com/en/x", "https://x.net/es/1#a", "https://net/fr/", "https://x.net?/es/",
        "http://x.org/a://b.net/es/", "ftp://ÄÖ.net/es/é\nb", "http://x.com:80/en/", "http://u@x.com/", "http://x.com#/", "x" * 5000]


def test_hosts_paths_and_rules_equal_plain_python(spark):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(URLS * 3)], "page_id bigint, url string").selectExpr("*", "'h' as host", "1 as label")
    rows = judge_urls(df, RULES).collect()
    assert len(rows) == 3 * len(URLS)
    for r in rows:
        host, path, rule = plain(URLS[r.page_id % len(URLS)])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ("allow", "block") and (rule is None or r.verdict == RULES[rule])


def test_trees_learn_from_labels(spark):
    urls = spark.range(4000).selectExpr("id", """if(id % 2 = 0, concat('http://shop', id * 7717 % 99991, '-', id * 31 % 977, '.info/?a=', id, '&b=2'),
        concat('https://www.news', char(97 + id % 20), '.org/world/article')) as url""", "cast(id % 2 = 0 as int) as label")
    host, path = host_and_path("url")
    urls = urls.withColumns({"host": host, "path": path})
    model = fit_urls(urls.where("id < 3000"))
    right = model.block_probability(urls.where("id >= 3000")).where((F.col("blocked") >= 0.5) == (F.col("label") == 1))
    assert right.count() > 990


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string"), RULES).count() == 0
