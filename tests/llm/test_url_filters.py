import random
import re

from devicecensus.llm.url_filters import GlobAutomaton, filter_urls


def test_automaton_agrees_with_regular_expressions():
    rng = random.Random(3)
    globs = ["".join(rng.choice(["a", "b", "/", "?", "*", "**"]) for _ in range(rng.randint(0, 9))) for _ in range(60)]
    texts = ["".join(rng.choice("ab/") for _ in range(rng.randint(0, 12))) for _ in range(300)]
    hits = GlobAutomaton([GlobAutomaton.tokens(g) for g in globs]).match([t.encode() for t in texts])
    for j, glob in enumerate(globs):
        parts = re.split(r"(\*\*|\*|\?)", glob)
        pattern = re.compile("".join({"**": ".*", "*": "[^/]*", "?": "."}.get(p, re.escape(p)) for p in parts))
        for i, text in enumerate(texts):
            assert hits[i, j] == bool(pattern.fullmatch(text)), (glob, text)


def test_rules_cover_subdomains_and_the_longest_wins(spark):
    urls = [
        "https://shop.org/a", "http://example.com/en/1", "http://EXAMPLE.com/de/1", "http://www.example.com/en/1?x=/",
        "http://a.b.example.com/en/", "http://notexample.com/en/", "http://x.net/es/1", "http://x.net/de/1",
        "http://x.org/y.net/es/1", "http://x.org/login", "http://com", None, "", "no scheme", "://com/#a",
        "https://x.org/" + "long/" * 5000 + "a.jpg", "https://x.org/?a=.jpg", "http://x.net/es/1",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS host")
    got = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages).collect()}
    assert len(got) == len(urls)
    want = [
        (None, "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("www.example.com/en/", "allow"),
        ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block"), (None, "allow"),
        (None, "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
        ("com/", "allow"), (None, "block"), (None, "allow"), ("net/es/", "block"),
    ]
    assert [got[i][2:] for i in range(len(urls))] == want
    assert got[2][:2] == ("example.com", "/de/1") and got[3][:2] == ("www.example.com", "/en/1")
    assert got[11][:2] == ("", "") and got[14][:2] == ("com", "/")


def test_no_rows_and_no_rules(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(none).collect() == []
    one = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    assert filter_urls(one, rules=[], block_globs=[]).first()["verdict"] == "allow"
