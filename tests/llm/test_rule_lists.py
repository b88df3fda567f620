"""Tests for parsing published blocklists and allowlists into URL rules. All sites are fictional."""

import gzip
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from chaincrew.llm.rule_lists import parse_rules, read_rule_lists
from chaincrew.llm.url_filter import RuleIndex, drop_blocked
from tests.llm.samples import COLLIDING_COLUMN_NAMES, bag

SITE = [("a.example", "", "block")]
NOT_TAKEN = [(None, None, "block")]
LONG_HOST = "a." * 200_000 + "example"
RULES_BY_LINE = {
    **dict.fromkeys(
        ["a.example", " .a.example. ", "*.a.example", "a.example # why"], SITE
    ),
    **dict.fromkeys(["||a.example^", "http://a.example/", "::1\ta.example"], SITE),
    "a.example/Ads/é": [("a.example", "/Ads/é", "block")],
    "@@||bü.example/docs": [("bü.example", "/docs", "allow")],
    "0.0.0.0 a.example  b.example": [*SITE, ("b.example", "", "block")],
    "192.0.2.7": [("192.0.2.7", "", "block")],
    LONG_HOST: [(LONG_HOST, "", "block")],
    **dict.fromkeys(
        [None, "", " \t", "# a.example", "! Title: x", "[Filter list 2.0]"], []
    ),
    "127.0.0.1 localhost local": [],
    **dict.fromkeys(
        ["a.example##.banner", "||a.example^$image", "a.example/?id=1"], NOT_TAKEN
    ),
    **dict.fromkeys(
        ["a.example/*/ads", "/ads/", "404 page not.found", "a.example:81"], NOT_TAKEN
    ),
}


def test_parses_each_line_format(spark):
    lines = spark.createDataFrame(
        [(line,) for line in RULES_BY_LINE] * 2, "line string"
    )
    lines = lines.withColumns(
        dict.fromkeys({*COLLIDING_COLUMN_NAMES, "entry", "a.b"} - {"line"}, lit("mine"))
    )
    expected = [
        (line, *rule) for line, rules in RULES_BY_LINE.items() for rule in rules
    ]
    rules = parse_rules(lines)
    assert bag(rules, "line", "host", "path", "verdict") == Counter(expected * 2)
    assert {*bag(rules, "entry")} == {("mine",)}
    assert parse_rules(lines.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="verdict of a list"):
        parse_rules(lines, "maybe")


def test_filters_pages_with_rules_read_from_directories(spark, tmp_path):
    (tmp_path / "block/ads").mkdir(parents=True)
    (tmp_path / "block/ads/domains").write_bytes(
        "\ufeffA.example\r\nno rule\r\n".encode()
    )
    (tmp_path / "block/hosts.gz").write_bytes(gzip.compress(b"0.0.0.0 b.example\n"))
    (tmp_path / "allowed.txt").write_text("a.example/docs/\n")
    block_rules = read_rule_lists(spark, tmp_path / "block")
    rules = block_rules.union(read_rule_lists(spark, tmp_path / "allowed.txt", "allow"))
    urls = [
        "x://www.a.example",
        "x://b.example/docs/",
        "x://a.example/docs/1",
        "x://c.example",
    ]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    assert bag(drop_blocked(pages, RuleIndex.build(rules))) == Counter(
        (url,) for url in urls[2:]
    )
    ((file, line),) = bag(block_rules.filter("host IS NULL"), "file", "line")
    assert file.endswith("ads/domains") and line == "no rule"
