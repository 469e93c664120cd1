from martforge.llm.url_rules import judge_urls, page_links


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "p", "j") for i, u in enumerate(urls)],
                                 "page_id long, url string, path string, judged_rule string")


def verdicts(spark, urls, links=()):
    links = spark.createDataFrame(list(links), "url string, alias string")
    return [tuple(r) for r in judge_urls(pages(spark, urls), links)
            .orderBy("page_id").select("judged.*").collect()]


def test_longest_rule_wins(spark):
    urls = ["http://Shop.EXAMPLE.com/en/1?x=/", "http://www.example.com/en/2", "http://example.com/EN/",
            "http://a.net/es/3#f", "http://anet/es/", "http://notexample.com/en/", "net/es/", None, "",
            "http://a.net?/es/", "http://exam.org/en/"]
    got = verdicts(spark, urls)
    assert [r[2:] for r in got] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"),
        ("net/es/", "block"), (None, "allow"), ("com/", "allow"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "allow"), (None, "allow")]
    assert got[0][:2] == ("shop.example.com", "/en/1") and got[9][:2] == ("a.net", "")
    assert got[6][:2] == got[7][:2] == ("", "")


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    links = [("http://a.org/1", "http://b.org/2"), ("http://b.org/2", "http://c.net/es/3"),
             ("http://d.org/4", "http://e.net/es/5"), ("http://e.com/6", "http://d.org/4"),
             (None, "http://c.net/es/3"), ("http://a.org/1", "http://b.org/2")]
    urls = ["https://A.org/1?utm_source=x#top", "http://b.org/2", "http://d.org/4", "http://f.org/",
            "http://a.org/1", None]
    assert [r[3] for r in verdicts(spark, urls, links)] == [
        "block", "block", "allow", "allow", "block", "allow"]


def test_links_named_by_a_page(spark):
    html = ['<link rel="canonical" href="http://a.org/x">', "<link href='http://b.org/' rel='canonical'/>",
            '<meta http-equiv="refresh" content="0; url=http://c.org/">', "<p>http://d.org</p>", None]
    table = spark.createDataFrame([("http://p.org", h) for h in html], "url string, html string")
    assert {r.alias for r in page_links(table).collect()} == {
        "http://a.org/x", "http://b.org/", "http://c.org/"}


def test_relative_links_and_either_order_of_attributes(spark):
    canonical = {
        "/en/a": "http://p.org/en/a", "//b.net/es/a": "http://b.net/es/a",
        "c?x=/../1": "http://p.org/d/c?x=/../1", "../e/./f": "http://p.org/e/f",
        "../../..": "http://p.org/", "?y=2": "http://p.org/d/page?y=2",
        "#top": "http://p.org/d/page?q=1", "https://z.org/../k": "https://z.org/../k", "mailto:a": None}
    other = {
        '<meta content="0; url=/r" http-equiv="refresh">': "http://p.org/r",
        """<meta content="0;URL='//s.org/t'" http-equiv=refresh>""": "http://s.org/t",
        "<meta http-equiv=refresh content='5; url=u'>": "http://p.org/d/u",
        '<base href="/w/"><link rel="canonical" href="v">': "http://p.org/w/v",
        '<meta content="url=/no" name="description"><p http-equiv="refresh">': None}
    want = {f'<link rel="canonical" href="{k}">': v for k, v in canonical.items()} | other
    table = spark.createDataFrame([("http://p.org/d/page?q=1", h) for h in want]
                                  + [(u, '<link rel="canonical" href="/a">') for u in (None, "p")],
                                  "url string, html string")
    assert sorted(r.alias for r in page_links(table).collect()) == sorted(filter(None, want.values()))
