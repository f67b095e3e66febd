"""URL filter: curated rules first, then an empirical-Bayes reputation of the host.

Every page has an outcome (junk or not). A host's junk rate is shrunk towards that of its
registered domain, the domain's towards that of its public suffix, and the suffix's
towards the overall rate. A member's own pages are left out of its parent's rate, so that no
page counts twice. How strongly is estimated from the data: the less the rates of
a level differ beyond chance, the more its prior counts. A host is blocked only if the
lower bound of its posterior rate exceeds a limit, so hosts with few pages are safe.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketlab.llm.storage import saved

#: Second-level labels under which country registries sell names, as in example.co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
MOST_JUNK = 0.5
DEVIATIONS = 2.0
#: Limits of a prior's weight, in pages.
LEAST_WEIGHT, MOST_WEIGHT = 10.0, 1000.0
#: A page is junk if more than this part of its characters are symbols or exclamation marks in a row,
JUNK_SHARE = 0.03
#: or if more than this part are single words repeated five times or more in a row.
REPEATED_SHARE = 0.2
#: Words of a url that mark its page as junk by themselves.
SPAM_WORDS = ("casino", "casinos", "cialis", "jackpot", "jackpots", "porn", "porno", "viagra", "xxx")
#: Words that do so only along with one from the second group, as they are common elsewhere.
SPAM_PAIRS = (
    (("bet", "bets", "betting", "gambling", "poker", "slots"), ("bonus", "free", "online", "win")),
    (("drugs", "meds", "pharmacy", "pill", "pills"), ("buy", "cheap", "discount")),
    (("adult", "nude", "sex"), ("cam", "cams", "chat", "dating", "hot", "live", "video", "videos", "x")),
    (("ad", "ads", "popup", "popups"), ("click", "clicks", "serve", "server", "track", "tracker", "tracking")),
    (("backlink", "backlinks", "link", "links", "seo", "spam"), ("farm", "farms")),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    A rule is a verdict and a host with the beginning of a path, like ``example.com/en/``.
    It fits its host and all subdomains. Meant for short curated lists.
    """
    rule = verdict = F.lit(None).cast("string")
    for says, pattern in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = pattern.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(pattern)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def spam_url(url: Column) -> Column:
    """Do whole words of a url's host and path advertise gambling, drugs, sex, ad tracking or link farms?"""
    found = F.split(F.lower(F.concat_ws("/", url_host(url), url_path(url))), r"[^\p{L}\p{N}]+")

    def any_of(terms: tuple[str, ...]) -> Column:
        return F.arrays_overlap(found, F.array(*map(F.lit, terms)))

    spam = any_of(SPAM_WORDS)
    for terms, company in SPAM_PAIRS:
        spam = spam | (any_of(terms) & any_of(company))
    return spam


def junk_page(url: Column, html: Column) -> Column:
    """A page's outcome: does its url name spam, or is its markup full of runs of symbols or of one word?"""
    def share(runs: str) -> Column:
        return (F.length(html) - F.length(F.regexp_replace(html, runs, ""))) / F.length(html)

    symbols = share(r"[%$*#|!]{2,}|(?:&amp;){2,}") > JUNK_SHARE
    repeats = share(r"(?<![^\s>])([^\s<>]{1,40}+)(?:\s\1(?![^\s<])){4,}+") > REPEATED_SHARE
    return spam_url(url) | F.coalesce(symbols | repeats, F.lit(False))


def domain_and_suffix(host: Column, suffixes: tuple[str, ...] = ()) -> tuple[Column, Column]:
    """A host's registered domain and its public suffix.

    The suffix is the longest of ``suffixes`` that fits, else a country's second level like
    ``co.uk``, else the last label. User names and ports don't count. A numeric address is a
    domain of its own, with an empty suffix, and a host that is itself a suffix is its own domain.
    """
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.+$", "")
    known = "".join(f"{re.escape(suffix)}|" for suffix in suffixes)
    ending = rf"(?:^|\.)({known}(?:{'|'.join(REGISTRY_LABELS)})\.[a-z][a-z]|[^.]*)$"
    address = name.rlike(r"^\d+(?:\.\d+){3}$|^\[")
    suffix = F.when(address, "").otherwise(F.regexp_extract(name, ending, 1))
    before = F.substring(name, F.lit(1), F.length(name) - F.length(suffix) - 1)
    label = F.substring_index(before, ".", -1)
    return F.when(address | (before == ""), name).otherwise(F.concat_ws(".", label, suffix)), suffix


def _prior_weight(groups: DataFrame) -> float:
    """Pages that a level's prior is worth, by the method of moments.

    ``groups`` has ``n`` and ``junk`` of every member and the ``prior`` rate of its parent.
    """
    p, n = F.col("prior"), F.col("n")
    spread = F.sum(n * (F.col("junk") / n - p) ** 2 - p * (1 - p))
    chance = F.sum(p * (1 - p) * (n - 1))
    row = groups.agg(spread.alias("spread"), chance.alias("chance")).first()
    if not row["chance"] or not row["spread"] or row["spread"] <= 0:
        return MOST_WEIGHT
    return min(MOST_WEIGHT, max(LEAST_WEIGHT, row["chance"] / row["spread"] - 1))


def host_rates(pages: DataFrame, suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Posterior junk rates: ``host``, ``n``, ``junk``, ``rate`` and its lower bound ``at_least``.

    ``pages`` has a ``host`` and a boolean ``junk``. Every host gets a chain of rates: that of all
    pages outside its suffix, shrinking that of its suffix's pages outside its domain, shrinking
    that of its domain's other hosts, shrinking its own. Only sums per host, domain and suffix
    are joined; the total and three weights of priors pass through the driver.
    """
    domain, suffix = domain_and_suffix(F.col("host"), suffixes)
    hosts = saved(pages.groupBy("host").agg(F.count("*").alias("n0"), F.sum(F.col("junk").cast("bigint")).alias("junk0"))
                  .select("*", domain.alias("domain"), suffix.alias("suffix")), "hosts")
    for level, keys in ((1, ["suffix", "domain"]), (2, ["suffix"])):
        sums = hosts.groupBy(*keys).agg(F.sum("n0").alias(f"n{level}"), F.sum("junk0").alias(f"junk{level}"))
        hosts = hosts.join(sums, keys)
    total = hosts.agg(F.sum("n0").alias("n"), F.sum("junk0").alias("junk")).first()
    n, junk = ([F.col(f"{name}{level}") for level in range(3)] + [F.lit(total[name] or 0)] for name in ("n", "junk"))
    overall = (total["junk"] or 0) / (total["n"] or 1)
    # Where nothing lies outside a suffix, one page's worth of the overall rate stands in.
    rate = (junk[3] - junk[2] + overall) / (n[3] - n[2] + 1)
    for level, keys in ((2, ["suffix"]), (1, ["suffix", "domain"]), (0, ["host"])):
        members = hosts.select(*keys, n[level].alias("n"), junk[level].alias("junk"), rate.alias("prior"))
        weight = _prior_weight(members if level == 0 else members.dropDuplicates(keys))
        inner_n, inner_junk = (n[level - 1], junk[level - 1]) if level else (F.lit(0), F.lit(0))
        rate = (junk[level] - inner_junk + rate * weight) / (n[level] - inner_n + weight)
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + weight + 1))
    return hosts.select("host", n[0].alias("n"), junk[0].alias("junk"), rate.alias("rate")).withColumn(
        "at_least", F.greatest(F.lit(0.0), F.col("rate") - DEVIATIONS * deviation))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]], junk: Column | None = None,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                suffixes: tuple[str, ...] = ()) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``junk`` is the labelled outcome of each page, by default read off its url and markup.
    ``suffixes`` are public suffixes of several labels, beyond those of country registries. A url
    that is null or has no ``://`` has an empty host and path and shares the reputation
    of the empty host. An empty table gives an empty result. Null ids and repeated rows are judged each; other columns are ignored.
    """
    outcome = junk_page(F.col(url_col), F.col(html_col)) if junk is None else F.coalesce(junk, F.lit(False))
    rates = host_rates(pages.select(url_host(F.col(url_col)).alias("host"), outcome.alias("junk")), suffixes)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    blocked = rates.where(F.col("at_least") > MOST_JUNK).select("host", F.lit("block").alias("reputation"))
    return parts.join(blocked, "host", "left").select(
        id_col, "host", "path", rule.alias("rule"),
        F.coalesce(verdict, "reputation", F.lit("allow")).alias("verdict"))
