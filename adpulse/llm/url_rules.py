"""Allow and block decisions for URLs from many pattern rules.

Each rule is a regular expression with literal tokens that every matching URL contains.
The rule is filed under the one of its tokens that is rarest among the URLs judged, so a
URL's own tokens fetch a few candidate rules, and only those run.
"""

import re
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.tables import read_table

TOKENS = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``name`` is reported; ``pattern`` is searched in ``host + path``; of several matching
    rules the highest ``rank`` wins, then the longest name."""

    name: str
    pattern: str
    tokens: tuple
    verdict: str
    rank: int = 0


def place_rule(place: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and a path prefix, such as ``example.com/en/``."""
    host, slash, path = place.partition("/")
    start = r"^(?:[^/]*\.)?" + re.escape(host) + re.escape(slash + path)
    # the last token of the path may be the beginning of a longer one
    whole = TOKENS.findall(host) + TOKENS.findall(re.sub(r"[a-z0-9]+$", "", path))
    return Rule(place, start, tuple(whole), verdict, 1)


def word_rule(words: str, verdict: str = "block") -> Rule:
    """A rule for neighbouring words anywhere in host or path, such as ``online casino``."""
    tokens = tuple(TOKENS.findall(words))
    return Rule(words, r"(?<![a-z0-9])" + r"[^a-z0-9]+".join(tokens) + r"(?![a-z0-9])", tokens, verdict)


#: Options of a filter line that concern whole pages; lines with others are about parts of pages.
PAGE_OPTIONS = {"document", "doc", "all", "important"}


def filter_rule(line: str) -> Rule | None:
    """The rule of one line of an ad-blocker filter list, such as ``||example.com/ads^``.

    ``||`` begins a host or subdomain, ``|`` the URL or its end, ``*`` is any text and ``^`` a
    separator or the end; ``/.../`` is a regular expression and ``@@`` an exception, which allows
    and wins over blocking lines.  Schemes are left out, as rules see host and path only.  Comments,
    headers, element rules and lines for other than whole pages give None.
    """
    line = line.strip()
    if not line or line[0] in "![" or re.search(r"#[@?$]*#", line):
        return None
    verdict, rank, text = ("allow", 3, line[2:]) if line.startswith("@@") else ("block", 2, line)
    options = re.search(r"\$([\w~=|.,-]+)$", text)
    if options:
        if set(options[1].split(",")) - PAGE_OPTIONS:
            return None
        text = text[:options.start()]
    if len(text) > 2 and text[0] == text[-1] == "/":
        return Rule(line, f"(?i){text[1:-1]}", (), verdict, rank)
    start, text = re.fullmatch(r"(?s)(\|\||\|?[a-z]*://|\||)(.*)", text.lower()).groups()
    end = text.endswith("|")
    text = text[:-1] if end else text
    body = "".join({"*": ".*", "^": r"(?:[^\w.%-]|\Z)"}.get(c, re.escape(c)) for c in text)
    anchor = r"^(?:[^/]*\.)?" if start == "||" else "^" if start else ""
    # a token beside "*" or an open end may be part of a longer one
    edges = (" " if start else "*") + text + (" " if end else "*")
    tokens = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", edges)
    return Rule(line, f"(?is){anchor}{body}" + (r"\Z" if end else ""), tuple(tokens), verdict, rank)


PLACES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
          ("net/es/", "block"), ("net/fr/", "block")]
#: Words that mark advertising, gambling, adult and counterfeit sites.
SPAM_WORDS = ["casino", "poker", "free bets", "betting", "cheap pills", "viagra", "cialis", "payday loan", "replica watches",
              "porn", "xxx", "escort", "jackpot", "lottery", "miracle cure", "click here"]
DEFAULT_RULES = [place_rule(*p) for p in PLACES] + [word_rule(w) for w in SPAM_WORDS]


def split_url(url: str):
    """Host (A-Z lower-cased) and path as column expressions; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Judge each page's URL: ``page_id, host, path, rule, verdict``, one row per page.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  ``rule`` is the name of
    the place rule that decided, else null; word rules and then ``default`` decide the rest.
    Null URLs and those without ``://`` have an empty host and path and get the default.
    Path case counts for place rules and not for word rules.  The rules travel to every
    task; their number is the caller's list, not a share of the data.
    """
    host, path = split_url("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit("([a-z0-9]+)"), F.lit(1)))
    sought = pages.sparkSession.createDataFrame([(t,) for t in wanted], "token string")
    seen = parts.select(F.explode(tokens).alias("token")).join(F.broadcast(sought), "token")
    common = {r["token"]: r["count"] for r in seen.groupBy("token").count().collect()}
    filed = {}
    for rule in rules:
        key = min(rule.tokens, key=lambda t: (common.get(t, 0), t)) if rule.tokens else ""
        filed.setdefault(key, []).append(rule)

    def judge(batches):
        compiled = cache(lambda rule: re.compile(rule.pattern, 0 if rule.rank else re.I))
        for pdf in batches:
            names, verdicts = [], []
            for place in pdf["host"] + pdf["path"]:
                fetched = [r for t in {"", *TOKENS.findall(place.lower())} for r in filed.get(t, ())]
                hits = [r for r in fetched if compiled(r).search(place)]
                best = max(hits, key=lambda r: (r.rank, len(r.name), r.name), default=None)
                names.append(best.name if best and best.rank else None)
                verdicts.append(best.verdict if best else default)
            yield pdf.assign(rule=names, verdict=verdicts)

    return parts.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), DEFAULT_RULES)
