"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule is a regular expression over a URL's host and path, with the literal
tokens (runs of letters and digits) that every match contains as a whole.
Each rule is filed under the one of its tokens that the fewest URLs have.
The tokens of a URL then fetch the few rules that may match it, and only
those run their expression.  Rules without such a token are tried on every
URL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointerflow.functions.shipping import ship_by_value

ALLOW, BLOCK = "allow", "block"
TOKEN = re.compile("[A-Za-z0-9]+")
# Host and path of a URL; a URL without "://" has neither.
URL = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")
RESULT = "struct<host: string, path: string, rule: string, verdict: string, pattern: string>"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Rule:
    """A verdict on the URLs whose host and path match ``pattern`` from the start.

    ``name`` is set for site rules. They take precedence over general
    patterns, and longer names over shorter ones.
    """

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    name: str | None = None

    @property
    def rank(self) -> tuple[int, int]:
        return (len(self.name), 0) if self.name is not None else (-1, len(self.pattern))


def site_rule(verdict: str, site: str) -> Rule:
    """Rule for a site such as ``example.com/en/``: the host, its subdomains, and paths that start so."""
    # A token at the very end may go on in the URL, so it can't be looked up.
    closed = re.sub("[A-Za-z0-9]+$", "", site)
    return Rule(verdict, r"(?:[^/]*\.)?" + re.escape(site), tuple(TOKEN.findall(closed)), site)


def word_rule(verdict: str, word: str) -> Rule:
    """Rule for URLs that have ``word`` as a whole token of their host or path."""
    return Rule(verdict, f"(?s)(?:.*[^A-Za-z0-9])?{re.escape(word)}(?![A-Za-z0-9])", (word,))


def host_word_rule(verdict: str, word: str) -> Rule:
    """Rule for URLs that have ``word`` as a whole token of their host."""
    return Rule(verdict, f"(?:[^/]*[^A-Za-z0-9/])?{re.escape(word)}(?![A-Za-z0-9])", (word,))


# Pages that hold forms, advertisements or private areas instead of text.
PAGE_WORDS = (
    "ads", "adserver", "banner", "cart", "checkout", "doubleclick", "login", "logout", "popup", "redirect",
    "register", "signin", "signup", "tracker", "tracking", "unsubscribe",
)
# Words that tell an unwanted page wherever they stand, by category.
UNWANTED_WORDS = {
    "adult": (
        "bdsm", "blowjob", "camgirl", "camgirls", "camsex", "creampie", "cumshot", "deepthroat", "gangbang", "hardcoresex",
        "hentai", "milf", "milfs", "porn", "porno", "pornos", "pornstar", "pornstars", "sexcam", "sexcams", "sexchat",
        "sexshop", "sextube", "sexvideo", "sexvideos", "xvideos", "xxx",
    ),
    "gambling": (
        "casino", "casinos", "freebets", "freespins", "jackpots", "onlinecasino", "onlinecasinos", "sportsbetting",
        "sportsbook", "sportsbooks", "sportwetten", "tragamonedas",
    ),
    "pharmacy": (
        "cialis", "kamagra", "levitra", "onlinepharmacy", "phentermine", "tadalafil", "tramadol", "vardenafil", "viagra",
    ),
    "spam": (
        "backlinks", "cheapmeds", "clickbait", "getrichquick", "linkfarm", "paydayloan", "paydayloans", "spamfarm",
    ),
}
# Words that name the business of a site in its host, but are also topics of ordinary pages.
UNWANTED_HOST_WORDS = {
    "adult": ("adult", "adults", "erotic", "erotica", "erotik", "escort", "escorts", "naked", "nude", "nudes", "nsfw",
              "sex", "sexe", "sexo", "sexy", "webcams"),
    "gambling": ("apuestas", "baccarat", "bet", "bets", "betting", "bingo", "blackjack", "bookmaker", "bookmakers", "gamble",
                 "gambling", "jackpot", "kasino", "lotto", "poker", "roulette", "slots", "wetten"),
    "pharmacy": ("drugstore", "meds", "pharma", "pharmacies", "pharmacy", "pill", "pills", "steroids"),
    "spam": ("payday", "replica", "replicas", "spam", "spammer", "spammers", "warez"),
}
GENERAL_RULES = (
    *(word_rule(BLOCK, word) for words in (PAGE_WORDS, *UNWANTED_WORDS.values()) for word in words),
    *(host_word_rule(BLOCK, word) for words in UNWANTED_HOST_WORDS.values() for word in words),
)


def token_counts(urls: DataFrame, rules: list[Rule], url: str = "url") -> dict[str, int]:
    """How many URLs of the whole table have each token of the rules."""
    wanted = sorted({token for rule in rules for token in rule.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.col(url), F.lit("([A-Za-z0-9]+)"), F.lit(1)))
    counts = urls.select(F.explode(tokens).alias("token")).where(F.col("token").isin(wanted)).groupBy("token").count()
    return {row["token"]: row["count"] for row in counts.collect()}


def index_rules(rules: list[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token; those without any are filed under the empty text."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge(url: str | None, index: dict[str, list[Rule]], default: str = ALLOW) -> dict[str, str | None]:
    """Host, path and verdict of one URL, with the site rule or general pattern that decided it."""
    parts = URL.match(url or "")
    host, path = (parts[1].translate(LOWER), parts[2]) if parts else ("", "")
    target, best = host + path, None
    for token in {"", *TOKEN.findall(target)}:
        for rule in index.get(token, ()):
            if (best is None or rule.rank > best.rank) and re.match(rule.pattern, target):
                best = rule
    return {
        "host": host, "path": path, "rule": best.name if best else None,
        "verdict": best.verdict if best else default,
        "pattern": best.pattern if best and best.name is None else None,
    }


def verdicts(url: Column, index: dict[str, list[Rule]], default: str = ALLOW) -> Column:
    """``struct<host, path, rule, verdict, pattern>`` for each URL.

    A URL that is null or has no ``://`` has an empty host and path. URLs
    that no rule matches get the ``default`` verdict.
    """

    def judged(urls: pa.Array) -> pa.Array:
        fields = [(name, pa.string()) for name in ("host", "path", "rule", "verdict", "pattern")]
        return pa.array([judge(u.as_py(), index, default) for u in urls], pa.struct(fields))

    return F.arrow_udf(judged, RESULT)(url)


ship_by_value(__name__)
