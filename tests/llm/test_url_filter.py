"""Address rules against a plain reading of them, and path templates on made-up sites."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.llm.url_filter import HAND_RULES, divergence, judge_urls, merged_branches

ODD = [None, "", "no address", "http://", "HTTP://WWW.Example.NET/en/1?x=/de/", "x://example.net/de/a", "a://net", "a://net/",
       "a://planet/x", "a://example.com/de/1", "a://m.example.com/de", "a://example.com/fr/", "a://b.org/fr/x#y", "a://org/fr",
       "a://h/p://q/r", "a://h#://z", "a://example.net/en/" + "x/" * 3000, "a://É.net/É\n/b?c"]


def plain_verdict(url):
    """Host, path and rule, character by character."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = rest[:min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host):]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in HAND_RULES if ("." + host).endswith("." + r.split("/", 1)[0])
            and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


@pytest.fixture(scope="module")
def judged(spark):
    urls = list(ODD) + ["a://h/p"] * 3
    urls += [f"http://shop.test/{lang}/{kind}/{i}.html" for lang in ("en", "de") for kind in ("offer", "news") for i in range(60)]
    urls += [f"http://shop.test/user/name{chr(97 + i % 26) * (i // 26 + 1)}" for i in range(60)]
    rules = HAND_RULES | {f"shop.test/{lang}/offer/{i}": "block" for lang in ("en", "de") for i in range(1, 4)}
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, template string").repartition(3)
    return urls, {r.page_id: r for r in judge_urls(pages, rules).collect()}


def test_parts_and_rules(judged):
    urls, found = judged
    assert len(found) == len(urls)
    for i, url in enumerate(ODD):
        host, path, rule = plain_verdict(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        assert found[i].verdict == (HAND_RULES[rule] if rule else "allow")


def test_learnt_templates(judged):
    """Rules decide a third of the offers; the rest of their template follows, the news doesn't."""
    urls, found = judged
    for i, url in enumerate(urls):
        if url and "shop.test" in url:
            assert found[i].verdict == ("block" if "/offer/" in url else "allow")
    templates = {found[i].template for i, url in enumerate(urls) if url and "shop.test" in url}
    assert templates == {"/{de|en}/offer/#.html", "/{de|en}/news/#.html", "/user/*"}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_branches_merge_by_what_follows():
    assert divergence(np.array([1.0, 3]), np.array([2.0, 6])) == 0
    assert divergence(np.array([1.0, 0]), np.array([0.0, 5])) == 1
    branches = [("a", np.array([50.0, 0])), ("b", np.array([0.0, 40])), ("c", np.array([30.0, 1]))]
    assert merged_branches(branches) == {"a": "{a|c}", "b": "b", "c": "{a|c}"}
