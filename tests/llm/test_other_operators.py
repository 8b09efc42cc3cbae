"""Vectors, URLs, preference pairs and packing against plain statements of their rules."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest

from adpulse.llm.packing import first_fit_decreasing, read_tokenizer
from adpulse.llm.preferences import conversation_turns, format_preferences
from adpulse.llm.url_rules import DEFAULT_RULES, PLACES, filter_rule, judge_urls
from adpulse.llm.vector_search import CoverTree, top_k_search


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return read_tokenizer()


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-900, 900, (12, 6))
    points = np.concatenate([centres[rng.integers(0, 12, 900)] + rng.integers(-9, 10, (900, 6)), np.tile(centres[0], (40, 1))])
    assert len(CoverTree(points.astype(float)).nodes) > 5
    rows = [(i, [int(x) for x in p], 0) for i, p in enumerate(points)]
    rows += [(5000, None, 0), (5001, [1, None, 2, 3, 4, 5], 0), (5002, [], 0), (5003, [7, 7], 0), (5004, [1, 2], 0)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>, score int")
    got = defaultdict(list)
    for r in top_k_search(data, data.where("vec_id % 50 = 0 or vec_id > 5000"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    expected = {5003: [(5004, 21)], 5004: [(5003, 21)]}
    for q in range(0, len(points), 50):
        score = points @ points[q]
        expected[q] = [(i, int(score[i])) for i in sorted(set(range(len(points))) - {q}, key=lambda i: (-score[i], i))[:5]]
    assert got == expected
    assert top_k_search(data.limit(0), data.limit(0)).count() == 0


def test_urls_are_judged_by_the_longest_place_then_by_words(spark):
    urls = [None, "", "no scheme.com/en/", "http://Example.COM/en/x", "https://www.example.com/en/?q", "http://a.www.example.com/en/1",
            "http://notexample.com/en/", "http://x.net/es/a", "http://x.net/es", "http://x.net/esp/", "http://x.org/casino#a",
            "http://best-online-casino.org", "http://x.org/CASINO", "http://casinos.org/", "http://free-bets.org/a", "a://b.com",
            "x://y.com/://net/es/", "http://x.net/es/casino"] * 2
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = judge_urls(pages, DEFAULT_RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [p for p in PLACES if (host == p[0].partition("/")[0] or host.endswith("." + p[0].partition("/")[0]))
                and path.startswith("/" + p[0].partition("/")[2])]
        rule = max(fits, key=lambda p: len(p[0]), default=(None, None))
        assert (r.host, r.path, r.rule) == (host, path, rule[0])
        words = re.search(r"(^|[^a-z])(casino|free.bets)([^a-z]|$)", (host + path).lower())
        assert r.verdict == (rule[1] or ("block" if words else "allow"))
    assert judge_urls(pages.limit(0), DEFAULT_RULES).count() == 0


def test_filter_list_lines_decide_pages(spark):
    # an invented filter list and invented addresses
    lines = ["[Adblock Plus 2.0]", "! comment", "", "example.com##.banner", "||parts.example^$third-party", "||ads.example^", "@@||good.ads.example^",
             "/banner/*/top", "|https://start.example/Buy", "offer.html|", r"/pop[0-9]{3}\.js/", "||shop.example/sale^$document", "track*pixel"]
    rules = [r for r in map(filter_rule, lines) if r]
    assert len(rules) == 8
    expected = {"http://ads.example/": "||ads.example^", "http://x.ADS.example": "||ads.example^", "http://myads.example/": None,
                "http://ads.example.org/": None, "http://good.ads.example/a": "@@||good.ads.example^", "http://a.example/banner/9/TOPmost": "/banner/*/top",
                "http://a.example/banner/top": None, "https://start.example/buyer": "|https://start.example/Buy", "http://a.example/start.example/buy": None,
                "http://a.example/myoffer.html?x=1": "offer.html|", "http://a.example/offer.html/x": None, "http://a.example/pop123.js": r"/pop[0-9]{3}\.js/",
                "http://shop.example/sale/1": "||shop.example/sale^$document", "http://shop.example/sales": None, "http://parts.example/": None,
                "http://a.example/mytracker/xpixels": "track*pixel"}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    for row in judge_urls(pages, rules).collect():
        rule = list(expected.values())[row.page_id]
        assert (row.rule, row.verdict) == (rule, "block" if rule and not rule.startswith("@@") else "allow"), row
    assert judge_urls(pages, []).where("rule is null and verdict = 'allow'").count() == len(expected)


def test_preference_pairs_share_their_common_beginning(spark):
    # made-up chat turns
    a, b, c = ("user", "hi"), ("assistant", "yes"), ("assistant", "no")
    cases = [([a, b], [a, c]), ([a, b], [a, b]), ([a, b, a], [a]), ([], [a]), (None, None), ([(None, None), b], [(None, None), c]), ([b, a], [c, a])]
    pairs = spark.createDataFrame([(i, x, y, "x") for i, (x, y) in enumerate(cases)],
                                  "pair_id long, chosen array<struct<role:string,text:string>>, "
                                  "rejected array<struct<role:string,text:string>>, prompt string")
    render = lambda turns: "".join(f"<|{r or ''}|>\n{t or ''}\n" for r, t in turns)
    for row in format_preferences(pairs).collect():
        chosen, rejected = (x or [] for x in cases[row.pair_id])
        shared = next((i for i, (x, y) in enumerate(zip(chosen, rejected)) if x != y), min(len(chosen), len(rejected)))
        assert row.shared_turns == shared and row.prompt == render(chosen[:shared])
        for side, turns in ((row.chosen, chosen), (row.rejected, rejected)):
            assert "".join(p.text for p in side) == render(turns[shared:])
            assert [p.text for p in side if p.learn] == [t + "\n" for r, t in turns[shared:] if r == "assistant"]


def test_messages_are_gathered_in_order_once(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)]
    got = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}


def test_first_fit_takes_the_first_open_bin():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 50, 300):
        sizes, free, expected = rng.integers(1, 100, n), [100] * n, np.zeros(n, int)
        for i in np.argsort(-sizes, kind="stable"):
            expected[i] = next(b for b in range(n) if free[b] >= sizes[i])
            free[expected[i]] -= sizes[i]
        assert (first_fit_decreasing(sizes, 100) == expected).all()
