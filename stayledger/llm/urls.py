"""Allow and block verdicts for urls: explicit rules, then a weighted vocabulary.

The vocabulary holds strict terms, of which one blocks a url, and soft terms
with a weight each. Soft terms occur on harmless sites too, so they block a url
only when several different ones weigh enough together; in the host, which
names what a site is about, they weigh double. An Aho-Corasick automaton finds
all terms in one pass over the whole url; a hit counts only where it stands
between characters that are neither letters nor digits.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Terms that by themselves mark a site as adult, gambling, pharmacy spam or
# piracy. With * at an end, a word may go on there.
STRICT_TERMS = (
    "*blowjob*", "*camgirl*", "*camsex*", "*gangbang*", "*hentai*", "*milf", "milfs", "*porn*", "*sexcam*", "*sexshop*", "*sexvideo*", "hardcore",
    "xxx", "*blackjack*", "*casino", "casinos", "jackpot*", "*poker", "poker*", "*roulette", "slots", "*sportsbook*", "*sportwetten*",
    "cialis", "levitra", "*viagra*", "*sildenafil*", "*warez*", "*keygen*")

# Terms that also occur on harmless sites, by weight.
SOFT_TERMS = {
    # Everyday words of shops and advertising.
    **dict.fromkeys(("bargain", "bonus", "buy", "cam", "cams", "cash", "cheap", "click", "clicks", "credit", "deal", "deals", "discount", "farm", "free",
                     "gratis", "girls", "hot", "live", "loan", "loans", "lottery", "online", "promo", "teen", "track", "tracker", "tracking", "win",
                     "winner"), 1),
    # Words that are mostly, but not always, about such sites.
    **dict.fromkeys(("ads", "adserver", "adult", "adults", "banner", "banners", "bet", "bets", "betting", "bingo", "clickbait", "crack", "cracked", "dating",
                     "escort", "escorts", "fetish", "flirt", "gambling", "hookup", "naked", "nude", "nudes", "payday", "popup", "popups", "replica",
                     "sex", "sexy", "spam", "steroids", "torrent", "torrents", "webcam", "wetten", "apuestas", "x"), 2),
    # Words that need only one more.
    **dict.fromkeys(("erotic", "erotik", "pharmacy", "pills", "strip", "striptease"), 4),
}

_TAIL = re.compile("[?#]")
_HOST_END = re.compile("[/?#]|\\Z")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A to Z in lower case; empty for null or where there is no ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, else null. A rule
    fits its host and all subdomains where the path starts with the rule's."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        of, _, start = rule.partition("/")
        here = ((host == of) | host.endswith("." + of)) & path.startswith("/" + start)
        fits.append(F.when(here, F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _finder(strict: Sequence[str], soft: Mapping[str, float]) -> ahocorasick.Automaton:
    """Automaton whose values are lists of (term, length, goes on before, goes on after, weight);
    strict terms have no weight."""
    terms: dict[str, list] = {}
    for term, weight in [*((t, None) for t in strict), *soft.items()]:
        word = term.lower().strip("*")
        terms.setdefault(word, []).append((word, len(word), term.startswith("*"), term.endswith("*"), weight))
    finder = ahocorasick.Automaton()
    for word, entries in terms.items():
        finder.add_word(word, entries)
    finder.make_automaton()
    return finder


def _hits(finder: ahocorasick.Automaton, url: str) -> tuple[int, int, float]:
    """Strict hits, different soft terms and their weight in a lower-case url."""
    strict, soft = set(), {}
    start = url.find("://") + 3
    end_of_host = _HOST_END.search(url, start).start() if start > 2 else 0
    for last, entries in finder.iter(url):
        for word, length, open_before, open_after, weight in entries:
            first = last - length + 1
            if not open_before and first and url[first - 1].isalnum() or not open_after and url[last + 1:last + 2].isalnum():
                continue
            if weight is None:
                strict.add(first)
            elif length > 1 or not _TAIL.search(url, 0, first):
                soft[word] = max(soft.get(word, 0), weight * 2 if last < end_of_host else weight)
    return len(strict), len(soft), float(sum(soft.values()))


def term_hits(url: Column, strict: Sequence[str], soft: Mapping[str, float]) -> Column:
    """struct(strict_hits, soft_terms, soft_weight): places of strict terms, number
    of different soft terms and their weight in a lower-cased ``url``. Soft terms of one letter
    don't count after the first ``?`` or ``#``, where values like ``ref=x`` are common."""
    names = ["strict_hits", "soft_terms", "soft_weight"]

    def count(texts: pd.Series) -> pd.DataFrame:
        finder = _finder(strict, soft)
        return pd.DataFrame([_hits(finder, text) for text in texts], columns=names)

    if not strict and not soft:
        return F.struct(F.lit(0).alias(names[0]), F.lit(0).alias(names[1]), F.lit(0.0).alias(names[2]))
    return F.pandas_udf(count, "strict_hits int, soft_terms int, soft_weight double")(url)


def judge_urls(df: DataFrame, allow: Sequence[str], block: Sequence[str], url: str = "url", strict: Sequence[str] = STRICT_TERMS,
               soft: Mapping[str, float] = SOFT_TERMS, soft_limit: float = 5) -> DataFrame:
    """``df`` with host, path, rule, verdict, strict_hits, soft_terms and soft_weight.

    The longest fitting rule decides; without one, a url is blocked from one
    strict hit on, or where two or more different soft terms weigh at least
    ``soft_limit``. Null and empty urls are allowed, an empty table gives an
    empty result, and repeated rows are judged alike. Columns of these names in
    ``df`` are replaced.
    """
    host, path = url_host(df[url]), url_path(df[url])
    made = ("host", "path", "rule", "verdict", "strict_hits", "soft_terms", "soft_weight")
    hits = term_hits(F.lower(F.coalesce(df[url], F.lit(""))), strict, soft)
    judged = df.select(*(df[c] for c in df.columns if c not in made), host.alias("host"), path.alias("path"), hits.alias("_hits"))
    bad = (F.col("_hits.strict_hits") > 0) | ((F.col("_hits.soft_terms") > 1) & (F.col("_hits.soft_weight") >= soft_limit))
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allow, *block]))
    by_rule = F.when(F.col("rule").isin(list(allow)), "allow").when(F.col("rule").isNotNull(), "block")
    return (judged.withColumn("verdict", F.coalesce(by_rule, F.when(bad, "block").otherwise("allow")))
            .select("*", "_hits.strict_hits", "_hits.soft_terms", "_hits.soft_weight").drop("_hits"))
