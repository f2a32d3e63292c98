from paperlake.llm.url_filters import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("Example.org", "/en/1", "block"), ("com", "", "block"), ("com", "", "allow"), ("a.com", "/x", "allow")]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [(len(h + p), v == "block", h.lower() + p, v) for h, p, v in RULES if f".{host}".endswith("." + h.lower()) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_verdicts_equal_a_plain_loop(spark):
    urls = [
        None, "", "no scheme.org/", "http://", "http://org", "http://ORG/", "https://www.Example.ORG/es/1?q=/x", "https://example.org/en/17#top", "https://example.org/en/2",
        "http://badexample.org/es/", "ftp://b.a.com/xyz", "http://a.com", "http://a.com?x://b.org/", "http://É.com/", "http://x.net/" + "p/" * 3000, "http://a..org./", "http://org:80/", "http://a.com/x\ny",
    ]
    pages = spark.createDataFrame([*((i, u, "clash") for i, u in enumerate(urls)), (None, urls[6], ""), (5, urls[5], "")], "page_id long, url string, rule string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 2
    for r in got:
        assert tuple(r)[1:] == expected(urls[6 if r.page_id is None else r.page_id]), r
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
