"""Host reputation and Hilbert shards."""

from __future__ import annotations

import itertools
import zlib

from pyspark.sql import functions as F

from bracketlab.llm import hilbert_shards, host_reputation
from bracketlab.llm.runs import URL_RULES

PAGES = "page_id bigint, url string, html string, host string"


def test_rules_hosts_and_paths(spark):
    urls = {
        "https://WWW.Example.com/en/1?x=/de/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/#a": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "x://a.net/es/?u=http://b.com/": ("a.net", "/es/", "net/es/", "block"),
        "http://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://a.net?/es/": ("a.net", "", None, "allow"),
        "a.net/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], PAGES)
    got = {r.page_id: tuple(r)[1:] for r in host_reputation.judge_pages(pages, URL_RULES).collect()}
    assert got == dict(enumerate(urls.values()))
    assert host_reputation.judge_pages(pages.limit(0), URL_RULES).collect() == []


def test_reputation_shrinks_small_hosts_to_their_domain(spark):
    rows = [("bad.spam.org", 400, 390), ("new.spam.org", 2, 2), ("fine.org", 400, 4), ("lone.info", 1, 1),
            *[(f"h{i}.good.org", 50, i % 3) for i in range(20)]]
    pages = spark.createDataFrame([(i, f"http://{h}/", None, h) for i, h in enumerate(
        h for h, n, _ in rows for _ in range(n))], PAGES)
    flags = spark.createDataFrame([(i, j) for i, j in enumerate(k < b for _, n, b in rows for k in range(n))],
                                  "page_id bigint, bad boolean")
    got = host_reputation.judge_pages(pages.join(flags, "page_id"), [], junk=F.col("bad"))
    blocked = {r.host for r in got.where("verdict = 'block'").collect()}
    assert "bad.spam.org" in blocked and not blocked & {"fine.org", "lone.info", "h2.good.org"}
    rates = {r.host: r.rate for r in host_reputation.host_rates(
        pages.join(flags, "page_id").select("host", F.col("bad").alias("junk"))).collect()}
    assert rates["new.spam.org"] > rates["lone.info"] > rates["h1.good.org"]


def test_registered_domains(spark):
    hosts = {"www.shop.example.co.uk": ("example.co.uk", "co.uk"), "a.b.org": ("b.org", "org"), "b.org:8080": ("b.org", "org"),
             "10.2.3.4:8080": ("10.2.3.4", ""), "[::1]:80": ("[::1]", ""), "me.pages.dev": ("me.pages.dev", "pages.dev"),
             "x.me.pages.dev": ("me.pages.dev", "pages.dev"), "org": ("org", "org"), "": ("", ""), "localhost": ("localhost",) * 2,
             "user@b.org.": ("b.org", "org"), "co.uk": ("co.uk", "co.uk")}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = rows.select("host", *host_reputation.domain_and_suffix(F.col("host"), ("pages.dev",))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == hosts


def test_rates_count_every_page_once(spark):
    counts = {("a.one.org", "one.org", "org"): (40, 30), ("b.one.org", "one.org", "org"): (10, 1),
              ("two.org", "two.org", "org"): (200, 4), ("x.far.net", "far.net", "net"): (10, 10),
              **{(f"h{i}.com", f"h{i}.com", "com"): (100, i % 4) for i in range(37)}}
    pages = spark.createDataFrame([(h[0], k < bad) for h, (n, bad) in counts.items() for k in range(n)],
                                  "host string, junk boolean")

    def total(level, member):
        return [sum(c[k] for h, c in counts.items() if level == 3 or h[level:] == member[level:]) for k in (0, 1)]

    everything = total(3, None)
    prior = {}
    for h in counts:
        (n, junk), all_junk = total(2, h), everything[1]
        prior[h] = (all_junk - junk + all_junk / everything[0]) / (everything[0] - n + 1)
    for level in (2, 1, 0):
        spread = chance = 0.0
        for h in {h[level:]: h for h in counts}.values():
            (n, junk), p = total(level, h), prior[h]
            spread += n * (junk / n - p) ** 2 - p * (1 - p)
            chance += p * (1 - p) * (n - 1)
        weight = min(1000.0, max(10.0, chance / spread - 1)) if spread > 0 else 1000.0
        for h in counts:
            (n, junk), (m, bad) = total(level, h), total(level - 1, h) if level else (0, 0)
            prior[h] = (junk - bad + prior[h] * weight) / (n - m + weight)
    got = {r.host: r for r in host_reputation.host_rates(pages).collect()}
    assert {h: round(r.rate, 9) for h, r in got.items()} == {h[0]: round(p, 9) for h, p in prior.items()}
    assert got["x.far.net"].rate < 0.55  # ten pages, alone on their domain and suffix, prove little


def test_hosts_full_of_junk_are_blocked_without_labels(spark):
    # Made-up pages: the hosts and their texts are invented for the test.
    plain, symbols = "<p>" + "some words of a plain page " * 9, "<p>" + "win $$$ now !!! " * 9
    repeated = "<p>" + "offer " * 40 + "</p>" + plain[:60]
    sites = {"www.cheap-pills.example.com": plain, "free-bets.example.org": plain, "a.example.net": symbols,
             "b.example.net": repeated, "farm.example.org": plain, "adult-education.example.org": plain,
             "cheap-flights.example.com": plain, "news.example.com": plain}
    rows = [(f"http://{host}/en/{i}", html, host) for host, html in sites.items() for i in range(60)]
    rows += [("http://news.example.com/en/casino", plain, "news.example.com"), ("http://news.example.com/", None, "")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], PAGES)
    got = host_reputation.judge_pages(pages, []).where("verdict = 'block'").groupBy("host").count().collect()
    assert {tuple(r) for r in got} == {(host, 60) for host in list(sites)[:4]}


def test_hilbert_neighbours_touch(spark):
    points = spark.createDataFrame(list(itertools.product(range(8), repeat=3)), "x int, y int, z int")
    order = points.select("*", hilbert_shards.hilbert_index([F.col(c) for c in "xyz"], 3).alias("h")).collect()
    by_index = {r.h: (r.x, r.y, r.z) for r in order}
    assert sorted(by_index) == list(range(512))
    for h in range(511):
        assert sum(abs(a - b) for a, b in zip(by_index[h], by_index[h + 1], strict=True)) == 1


def test_shards_are_even_and_gapless(spark):
    rows = [(i // 2 if i % 11 else None, None if i % 7 == 0 else "é" * (i % 5), ["en", "de", None][i % 3],
             f"src{i % 4}", i % 50 if i % 9 else None, i) for i in range(203)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, curve int")
    for count in (203, 3, 0):
        got = hilbert_shards.shard_documents(docs.limit(count).repartition(5), 8).collect()
        assert len(got) == count
        slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
        assert all(v == list(range(len(v))) for v in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        if count == 203:
            assert sorted((r.size, r.text_crc32) for r in got) == sorted(
                (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, *_ in rows)
            for r, s in itertools.product(got, got):
                assert r.shard <= s.shard or r.curve >= s.curve
