import re

import pytest

from citaflow.llm import url_filter
from citaflow.llm.url_filter import judge_urls, unwanted_hosts

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _expected(url, listed):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [rule for rule in RULES if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES[rule] if rule else ("block" if host in listed else "allow")


def _urls():
    hosts = [f"h{number}.example.{end}" for number in range(400) for end in ("com", "net")]
    urls = [f"http://{host}/{path}" for host in hosts for path in ("en/1", "de/2")]
    return urls + [
        None, "", "no host", "://", "HTTP://WWW.Example.ORG/es/1?x=/de/", "https://example.org/en/12#a", "https://example.org", "http://org/", "a://b://c/d",
        "http://notexample.org/es/1", "http://x.com/fr/://y.net/", "http://x.com?u=http://y.org/", "http://ÄB.net/\nfr/", "http://x.com/fr", "http://x.com/fr/",
    ] * 2


@pytest.mark.parametrize("most_bits", [url_filter.MOST_BITS, 64])
def test_verdicts_equal_plain_python(spark, monkeypatch, most_bits):
    monkeypatch.setattr(url_filter, "MOST_BITS", most_bits)
    urls = _urls()
    listed = {f"h{number}.example.{end}" for number in range(0, 400, 3) for end in ("com", "net")} | {"elsewhere.net"}
    pages = spark.createDataFrame([(key, url, "x") for key, url in enumerate(urls)], "page_id long, url string, host string")
    rows = judge_urls(pages, spark.createDataFrame([(host,) for host in [*listed, None]], "name string")).collect()
    assert {row.page_id: tuple(row)[1:] for row in rows} == {key: _expected(url, listed) for key, url in enumerate(urls)}
    assert len(rows) == len(urls)


def test_empty_tables_and_listed_names(spark):
    pages = spark.createDataFrame([(1, "http://cheap-pills.example.net/"), (2, "http://window.example.net/"), (3, None)], "page_id long, url string")
    assert [row.host for row in unwanted_hosts(pages).collect()] == ["cheap-pills.example.net"]
    assert judge_urls(pages, unwanted_hosts(pages).limit(0)).where("verdict = 'block'").count() == 0
    assert judge_urls(pages.limit(0), unwanted_hosts(pages)).count() == 0
