import pytest

from tallyhouse.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, rows

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("BAD.test", None, "block"),
    ("tie.test", "/", "block"),
    ("tie.test", "/", "allow"),
]


def judge(pages: list[tuple], rules=RULES, **options):
    page_rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = make_df("page_id bigint, url string, html string", page_rows)
    rules_df = make_df("host string, path string, action string", rules)
    return apply_url_rules(
        with_conflicting_columns(pages_df, "host", "node", "key"), rules_df, **options
    )


def make_canonical_link(target: str) -> str:
    return f"<LINK href='{target}' rel=\"Canonical\">"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "ws://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://É.bad.test#a://b", "É.bad.test", "", "bad.test", "block"),
        ("http://tie.test/\n", "tie.test", "/\n", "tie.test/", "allow"),
        (
            "http://bad.test/" + "a" * 100_000,
            "bad.test",
            "/" + "a" * 100_000,
            "bad.test",
            "block",
        ),
        ("bad.test/", "", "", None, "allow"),
        ("file:///etc", "", "/etc", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    result_df = judge([(url, None) for url, *_ in cases])
    assert rows(result_df) == [
        (page_id, *case, None) for page_id, case in enumerate(cases)
    ]


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh = '<meta content="0; URL=/b?x=1&amp;copy=2" http-equiv=refresh>'
    ignored_links = f"<!-- {make_canonical_link('//bad.test/')} --><script>{make_canonical_link('//bad.test/')}</script>"
    cases = [
        ("http://one.test/a", meta_refresh, "block"),
        (
            "https://one.test/b?x=1&copy=2#top",
            make_canonical_link("//hop.test/1"),
            "block",
        ),
        ("http://bad.test/", make_canonical_link("http://mirror.test/"), "block"),
        ("http://mirror.test/", "", "block"),
        (
            "http://one.test/b",
            ignored_links + make_canonical_link("http://[broken"),
            "allow",
        ),
        ("http://good.com/", make_canonical_link("http://bad.test/copy"), "allow"),
        ("http://bad.test/copy", None, "block"),
        ("http://alias.test/", make_canonical_link("http://good.com/"), "allow"),
        (None, make_canonical_link("http://bad.test/"), "allow"),
    ]
    hops = [
        "http://hop.test/1",
        "http://hop.test/2",
        "http://bad.test/",
        "http://hop.test/1",
        None,
    ]
    redirects_df = make_df("source string, target string", zip(hops, hops[1:]))
    actual = rows(judge([case[:2] for case in cases], redirects=redirects_df))
    assert [row[-2] for row in actual] == [verdict for *_, verdict in cases]
    assert [row[0] for row in actual if row[-1] == "bad.test/"] == [0, 1, 3]


def test_empty_tables_block_nothing(spark):
    assert rows(judge([])) == []
    assert judge([("http://a.test/", None)], rules=[]).first().verdict == "allow"


def test_unknown_rule_action_raises(spark):
    with pytest.raises(Exception, match="needs a host and the action"):
        judge([], rules=[("com", "/", "deny")])
