"""Test URL filtering against a brute-force search of rules and links. All URLs and pages are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from epitally import joins
from epitally.llm import jobs
from epitally.llm.page_links import (
    extract_html_links,
    extract_header_links,
    resolve_reference,
)
from epitally.llm.url_filter import apply_url_rules, build_rule_table
from tests.llm.corpus import with_columns
from tests.support import evaluate, physical_plan, rows, table

LINKS_SCHEMA = "source string, target string"
RULES_SCHEMA = "host string, path string, action string"


def reference_verdicts(
    urls: list[str], rules: list[tuple], links: list[tuple], allow_covers: bool
) -> list[tuple]:
    neighbours = defaultdict(set)
    for source, target in links:
        neighbours[source].add(target)
        neighbours[target].add(source)

    def match_rule(url: str) -> tuple[str | None, str | None]:
        host, path = re.search("://([^/]*)(.*)", url).groups()
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "allow"),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, None)

    def classify_url(url: str) -> tuple:
        if match_rule(url)[0]:
            return url, *match_rule(url), None
        aliases, frontier = set(), {url}
        while frontier:
            aliases |= frontier
            frontier = set().union(*map(neighbours.__getitem__, frontier)) - aliases
        blocked_alias = min(
            (alias for alias in aliases if match_rule(alias)[1] == "block"),
            default=None,
        )
        if allow_covers and any(match_rule(alias)[1] == "allow" for alias in aliases):
            blocked_alias = None
        return url, None, "block" if blocked_alias else "allow", blocked_alias

    return list(map({url: classify_url(url) for url in set(urls)}.get, urls))


@pytest.mark.parametrize(
    ("allow_covers", "broadcast_limit"),
    [(False, joins.BROADCAST_LIMIT_BYTES), (True, 0)],
)
def test_verdicts_match_reference(spark, monkeypatch, allow_covers, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = Random(13)

    def make_host(min_labels: int) -> str:
        return (
            ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 3)))
            + ".test"
        )

    def make_path() -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    urls = [f"http://{make_host(0)}{make_path()}" for _ in range(900)]
    rules = [
        (make_host(2), make_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ] + [("bad.test", "", "block")]
    chain = [f"http://hop.test/{n}" for n in rng.sample(range(40), 40)] + [
        "http://bad.test/"
    ]
    spokes = [f"http://spoke.test/{n}" for n in range(200)]
    links = [tuple(rng.sample(urls, 2)) for _ in range(250)] + list(
        zip(chain, chain[1:], strict=False)
    )
    links += [(spoke, "http://bad.test/hub") for spoke in spokes]
    urls = urls[:700] + chain[:3] + spokes + [spokes[0]] * 300

    result = apply_url_rules(
        table(spark, "url string", urls),
        table(spark, RULES_SCHEMA, rules),
        table(spark, LINKS_SCHEMA, links),
        allow_covers,
    )
    expected = reference_verdicts(urls, rules, links, allow_covers)
    assert Counter(rows(result, "url", "rule", "verdict", "blocked_alias")) == Counter(
        expected
    )
    assert len({(rule is None, verdict) for _, rule, verdict, _ in expected}) == 4


def test_handles_edge_case_urls_rules_and_columns(spark):
    long_host = "a." * 50_000 + "bad.test"
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "bad.test/x": ("", "", None, "allow"),
        "HTTP://É.BAD.Test/X?q=/y#z": ("É.bad.test", "/X", "bad.test/", "block"),
        "http://bad.test": ("bad.test", "", None, "allow"),
        "http://bad.test:80/": ("bad.test:80", "/", None, "allow"),
        "http://notbad.test/?u=http://bad.test/": ("notbad.test", "/", None, "allow"),
        "http://bad.test/fine/1": ("bad.test", "/fine/1", "bad.test/fine", "allow"),
        "http://ALIAS.test/#top": ("alias.test", "/", None, "block"),
        f"http://{long_host}/": (long_host, "/", "bad.test/", "block"),
    }
    rules = build_rule_table(
        spark,
        allow=["bad.test/fine"],
        block=["BAD.test/", "bad.test/", "bad.test/fine"],
    )
    links = [
        (source, "http://bad.test/x")
        for source in (None, "", "http://alias.test/#end", "http://bad.test/fine/1")
    ]
    pages = with_columns(
        table(spark, "url string", list(expected)), "address", "row", "Host", "allows"
    )
    result = apply_url_rules(pages, rules, table(spark, LINKS_SCHEMA, links * 2))
    assert result.columns == [
        "url",
        "address",
        "row",
        "allows",
        "host",
        "path",
        "rule",
        "verdict",
        "blocked_alias",
    ]
    assert {
        row.url: row[4:8] for row in result.filter("address = 'address'").collect()
    } == expected


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    pages = table(spark, "url string", ["http://a.test/"])
    empty_links = table(spark, LINKS_SCHEMA, [])
    assert rows(
        apply_url_rules(pages, build_rule_table(spark), empty_links), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        apply_url_rules(
            pages.limit(0),
            table(spark, RULES_SCHEMA, [("test", None, "block")]),
            empty_links,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 rule"):
        apply_url_rules(
            pages,
            table(spark, RULES_SCHEMA, [(None, "/", "block"), ("test", "/", "deny")]),
            empty_links,
        )


def test_resolve_reference_matches_urljoin(spark):
    references = (
        "g ./g g/ /g //g/h ?y g?y/../x . .. ../g ../../../g a/./b/../c .g".split()
    )
    bases = ["http://a.test/b/c/d;p?q", "https://a.test", "http://a.test/b/"]
    pairs = [
        (base, reference)
        for base in bases
        for reference in [*references, "https://b.test/x"]
    ]
    actual = evaluate(
        spark,
        resolve_reference(F.col("base"), F.col("reference")),
        "base string, reference string",
        pairs,
    )
    assert actual == [urljoin(*pair) for pair in pairs]


def test_extracts_html_links_only_from_valid_tags(spark):
    pages = {
        '<LINK HREF="/c?a=1&amp;b=2" REL="alternate Canonical"/>': [
            ("http://a.test/c?a=1&b=2", "canonical")
        ],
        "<link rel=canonical href=c>": [("http://a.test/d/c", "canonical")],
        "<meta content=\"0; URL='//b.test/'\" http-equiv = 'Refresh'>": [
            ("http://b.test/", "redirect")
        ],
        "x" * 1_000_000
        + '<link\nrel="canonical" href=" /late ">': [
            ("http://a.test/late", "canonical")
        ],
        '<meta http-equiv="refresh" content="30"><link rel="canonical" href=""><link rel="canonical">': [],
        '<!-- <link rel=canonical href=/x> --><script>"<link rel=canonical href=/y>"</script>': [],
        '<link title="rel=canonical" rel="next" href="/canonical"><a rel="canonical" href="/z">': [],
        "<link <!-- <script " * 50_000: [],
        None: [],
    }
    input_rows = [(f"http://a.test/d/{n}", html) for n, html in enumerate(pages)] + [
        (None, next(iter(pages)))
    ]
    expected = [
        (f"http://a.test/d/{n}", *link)
        for n, links in enumerate(pages.values())
        for link in links
    ]
    assert (
        rows(extract_html_links(table(spark, "url string, html string", input_rows)))
        == expected
    )


def test_job_follows_html_links_and_redirects_without_python_udfs(spark, written_plans):
    pages = [
        (1, "http://a.test/", '<link rel="canonical" href="http://b.test/">'),
        (
            2,
            "http://b.test/",
            '<meta http-equiv="refresh" content="0;url=http://c.test/">',
        ),
        (3, "http://d.test/", None),
        (4, "http://example.com/fr/1", '<link rel="canonical" href="../de/1">'),
    ]
    redirects = table(
        spark, LINKS_SCHEMA, [("http://c.test/", "http://example.com/de/1")]
    )
    result = jobs.classify_pages(
        table(spark, "page_id long, url string, html string", pages), redirects
    )
    assert rows(result, "page_id", "verdict") == [
        (1, "block"),
        (2, "block"),
        (3, "allow"),
        (4, "allow"),
    ]
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop",
        "".join([*written_plans, physical_plan(result)]),
    )


def test_resolves_references_against_first_base_tag_with_href(spark):
    multiple_bases = "<base target=x><BASE HREF='//b.test/d/'><base href=/no/>"
    bases = ["", "<!-- <base href=/no/> -->", multiple_bases, "<base href=..>"]
    input_rows = [
        (f"https://a.test/x/{n}", f"<link rel=canonical href=page>{base}")
        for n, base in enumerate(bases)
    ]
    actual = rows(
        extract_html_links(table(spark, "url string, html string", input_rows)),
        "source",
        "target",
    )
    expected_prefixes = ["a.test/x", "a.test/x", "b.test/d", "a.test"]
    assert [target for _, target in actual] == [
        f"https://{prefix}/page" for prefix in expected_prefixes
    ]


def test_extracts_redirects_and_canonical_links_from_headers(spark):
    # Synthetic crawl log.
    url = "https://a.test/x/y"
    crawl_log = [
        (url, 301, " ../moved?a=1", None),
        (
            url,
            201,
            "/created",
            '</s.css>; rel=preload, </a,b>; title="x, y"; REL="alternate canonical"',
        ),
        (url, 308, "//b.test/", "<z>;rel=canonical"),
        (
            url,
            200,
            None,
            '</no>; title="; rel=canonical ", </no>; rel=next; rel=canonical, </no>; rel=canonicals',
        ),
        (url, 302, "", ""),
        (url, None, "/no", None),
        (None, 301, "https://b.test/no", None),
    ]
    responses = table(
        spark, "url string, status int, location string, link string", crawl_log
    )
    assert rows(extract_header_links(responses), "target", "kind") == [
        ("https://a.test/a,b", "canonical"),
        ("https://a.test/moved?a=1", "redirect"),
        ("https://a.test/x/z", "canonical"),
        ("https://b.test/", "redirect"),
    ]
    assert extract_header_links(responses.limit(0)).isEmpty()
