"""Judge urls by many pattern rules while running few regular expressions.

Each rule is filed under one literal token that every matching url must hold:
the one that is rarest over all urls. The tokens of a url fetch its candidate
rules from this index, and only those run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path, both as split from the url, host in lower case.

    ``literals`` are tokens (lower-case letters and digits) that every match
    holds as whole tokens, in any case; a rule without any runs on every url.
    Of the rules that match, the one with the highest ``weight`` decides, the
    first in the list if equal.
    """

    name: str
    action: str
    pattern: str
    literals: tuple[str, ...] = ()
    weight: int = 0
    compiled: re.Pattern = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "compiled", re.compile(self.pattern, re.S))


def site_rule(action: str, site: str) -> UrlRule:
    """A rule such as ``example.com/en/`` for a host, all its subdomains and paths that start so; longer ones weigh more."""
    host, slash, path = site.partition("/")
    literals = re.findall(TOKEN, host)
    if path.endswith("/"):
        literals += re.findall(TOKEN, path.lower())
    return UrlRule(site, action, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(literals), 1000 + len(site))


def host_rule(topic: str, word: str) -> UrlRule:
    """Block hosts with ``word`` between dots or hyphens, unless it is the top-level domain."""
    return UrlRule(f"{topic}: {word}", "block", rf"\A(?:[^/]*[.-])?{re.escape(word)}[.-]", tuple(re.findall(TOKEN, word)))


def page_rule(topic: str, part: str) -> UrlRule:
    """Block pages with ``part`` as a whole folder or file name of their path, in any case, with or without an ending."""
    return UrlRule(f"{topic}: /{part}", "block", rf"(?i)\A[^/]*/(?:.*/)?{re.escape(part)}(?:\.[a-z]+)?(?:/|\Z)",
                   tuple(re.findall(TOKEN, part)))


# Words in the names of hosts that serve no text worth keeping, by topic.
HOST_WORDS = {
    "gambling": ("casino", "casinos", "poker", "jackpot", "slots", "free-bets", "sportsbook", "roulette"),
    "drug sales": ("pills", "viagra", "cialis", "online-pharmacy", "steroids"),
    "adult": ("porn", "xxx", "escorts", "sexcam", "adult"),
    "link farm": ("spam-farm", "link-farm", "buy-backlinks", "seo-links"),
    "advertising": ("ads", "adserver", "doubleclick", "popunder", "clicktracker"),
    "loans": ("payday-loan", "payday-loans", "fast-cash"),
}
# Parts of a path that lead to forms and lists instead of text.
PAGE_PARTS = {
    "account": ("login", "signin", "signup", "register", "logout", "wp-login", "wp-admin", "reset-password"),
    "shop": ("cart", "checkout", "basket", "wishlist", "add-to-cart"),
    "machine": ("cgi-bin", "xmlrpc", "wp-json", "sitemap", "robots"),
}
SPAM_RULES = (
    *[host_rule(topic, word) for topic, words in HOST_WORDS.items() for word in words],
    *[page_rule(topic, part) for topic, parts in PAGE_PARTS.items() for part in parts],
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path. The host follows the first ``://``, with A-Z in lower case; without one both are empty."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)\A([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)\A[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def index_rules(rules: tuple[UrlRule, ...], counts: dict[str, int]) -> dict[str, list[int]]:
    """Rule numbers by their rarest literal; under an empty key those that have none."""
    index = defaultdict(list)
    for number, rule in enumerate(rules):
        index[min(rule.literals, key=lambda t: (counts.get(t, 0), t), default="")].append(number)
    return dict(index)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], default: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the name of the one that decided, or null) and ``verdict``.

    A null url, or one without ``://``, has an empty host and path and gets
    ``default``. Every row is kept, repeated ones too; old columns with the new
    names are replaced. The rules travel to every task with their index, and
    the token counts that reach the driver are those of their literals only.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumn("_url", F.col(url_col).cast("string"))
    host, path = url_parts(F.col("_url"))
    split = pages.withColumns({"host": host, "path": path})
    literals = sorted({t for rule in rules for t in rule.literals})
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))
    known = F.array_intersect(tokens, F.array(*map(F.lit, literals)).cast("array<string>"))
    counts = {r[0]: r[1] for r in split.select(F.explode(known).alias("t")).groupBy("t").count().collect()}
    index = index_rules(rules, counts)

    @F.pandas_udf("int")
    def decide(host: pd.Series, path: pd.Series) -> pd.Series:
        out = []
        for text in host.str.cat(path):
            best = -1
            for token in {"", *re.findall(TOKEN, text.lower())}:
                for number in index.get(token, ()):
                    rule = rules[number]
                    if (best < 0 or (-rule.weight, number) < (-rules[best].weight, best)) and rule.compiled.search(text):
                        best = number
            out.append(best)
        return pd.Series(out, dtype="int32")

    names, actions = (F.array(*[F.lit(getattr(r, a)) for r in rules]).cast("array<string>") for a in ("name", "action"))
    judged = split.withColumn("_at", decide("host", "path"))
    return judged.select(
        *[c for c in pages.columns if c != "_url"], "host", "path", F.get(names, F.col("_at")).alias("rule"),
        F.coalesce(F.get(actions, F.col("_at")), F.lit(default)).alias("verdict"))
