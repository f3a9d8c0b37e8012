import random
import re

from leadlens.llm import url_filter
from leadlens.llm.queries import URL_RULES
from leadlens.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, rows

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
LONG_PATH = "/en/1" + "x" * 200_000
CASES = [
    (
        "https://WWW.Example.ORG/es/a?b=/c",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/15#top",
        "example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/15", "example.org", "/EN/15", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("x://É.com/de/http://b.org/", "É.com", "/de/http://b.org/", "com/de/", "block"),
    (
        f"http://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/en/1",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_assigns_one_verdict_per_row_regardless_of_id_and_extra_columns(capsys):
    expected = [(page_id, *case) for case in CASES for page_id in (1, 1, None)]
    pages = with_conflicting_columns(
        make_df(PAGES, [row[:2] for row in expected]),
        "host",
        "verdict",
        "salt",
        "prefix",
    )
    result = apply_url_rules(pages, make_df(RULES, URL_RULES))
    expected_schema = "page_id bigint, url string, host string, path string, rule string, verdict string"
    assert rows(result, *make_df(expected_schema, []).columns) == rows(
        make_df(expected_schema, expected)
    )
    assert rows(result.select("salt", "`a.b`").distinct()) == [("extra", "extra")]
    result.explain()
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_matches_brute_force_with_hash_prefix_collisions_and_ties(monkeypatch):
    monkeypatch.setattr(url_filter, "PREFIX_HEX_DIGITS", 1)
    rng = random.Random(2)

    def make_url_parts():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randrange(6)]

    rules = [(*make_url_parts(), rng.choice(url_filter.VERDICTS)) for _ in range(150)]
    url_parts = [make_url_parts() for _ in range(300)]

    def brute_force_match(host, path):
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matching_rules, default=(0, 0, None, "block"))[2:]

    pages = make_df(
        PAGES,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    result = apply_url_rules(pages, make_df(RULES, rules), default="block")
    assert rows(result, "page_id", "rule", "verdict") == [
        (page_id, *brute_force_match(*parts)) for page_id, parts in enumerate(url_parts)
    ]


def test_invalid_rules_are_ignored_and_null_path_matches_any_path():
    rules = make_df(
        RULES,
        [
            (None, "/", "block"),
            ("", "", "block"),
            ("net", "/", None),
            ("A.com", None, "block"),
        ],
    )
    pages = make_df(PAGES, [(1, "http://a.com"), (2, "http://a.net/"), (3, None)])
    assert rows(apply_url_rules(pages, rules), "page_id", "rule") == [
        (1, "a.com"),
        (2, None),
        (3, None),
    ]


def test_handles_empty_pages_or_rules():
    assert (
        apply_url_rules(make_df(PAGES, []), make_df(RULES, URL_RULES)).collect() == []
    )
    assert rows(
        apply_url_rules(make_df(PAGES, [(1, "http://a.org/")]), make_df(RULES, [])),
        "verdict",
    ) == [("allow",)]
