import itertools
import random
import re

import pytest

from tagtide.llm import url_filter
from tagtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    PruningConfig,
    filter_urls,
    mine_block_rules,
)
from tests.llm.corpora import SYLLABLES, table

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def extract_reference_tokens(url: str) -> set[str]:
    host, path = re.match("http://([^/]*)(.*)", url).groups()
    parts = {"host": host, "path": path}
    return {
        f"{name}:{token}"
        for name, part in parts.items()
        for token in re.findall("[a-z]+", part)
    }


@pytest.fixture(scope="module")
def examples():
    """Synthetic URLs, labeled as blocked if they contain "casino", or both "free" and "pills"."""
    rng = random.Random(3)
    urls = [
        f"http://{rng.choice(['casino', 'free', 'news', 'shop'])}.{rng.choice(['com', 'org'])}"
        f"/{rng.choice(['pills', 'books', 'games'])}/{i}"
        for i in range(300)
    ]
    return [
        (url, "casino" in url or ("free" in url and "pills" in url)) for url in urls
    ]


@pytest.fixture(scope="module")
def rules(spark, examples):
    duplicate_rows = [("http://lonely.com/page", True)] * 200
    return mine_block_rules(
        table(
            spark,
            LABELLED_URLS_SCHEMA,
            [*examples, *duplicate_rows, (None, True), ("http://a/", None)],
        )
    )


def test_mines_minimal_itemsets_meeting_support_and_confidence(rules, examples):
    baskets = [(extract_reference_tokens(url), blocked) for url, blocked in examples]
    vocabulary = sorted(set().union(*(tokens for tokens, _ in baskets)))
    expected = {}
    for size in (1, 2, 3):
        for itemset in itertools.combinations(vocabulary, size):
            labels = [
                blocked for tokens, blocked in baskets if tokens.issuperset(itemset)
            ]
            is_minimal = not any(
                set(itemset).issuperset(existing) for existing in expected
            )
            if is_minimal and sum(labels) >= max(5, 0.9 * len(labels)):
                expected[itemset] = (sum(labels), sum(labels) / len(labels))
    assert set(expected) == {("host:casino",), ("host:free", "path:pills")}
    assert {
        tuple(r.tokens): (r.support, r.confidence) for r in rules.collect()
    } == expected


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_listed_rules_take_precedence_over_mined_rules(
    spark, rules, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(url_filter, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    expected = [
        (1, "http://casino.museum/", ALLOW, None),
        (2, "http://big-CASINO.io/", BLOCK, "host:casino"),
        (2, "http://big-CASINO.io/", BLOCK, "host:casino"),
        (3, "http://free.io/x/pills", BLOCK, "host:free path:pills"),
        (4, "http://pills.io/free", ALLOW, None),
        (5, "http://free.casino.io/pills", BLOCK, "host:casino"),
        (None, None, ALLOW, None),
    ]
    pages = table(
        spark, "page_id long, url string, verdict string, salt string", expected
    )
    result = filter_urls(pages, [ListedRule(ALLOW, "museum")], rules)
    actual = result.select("page_id", "url", "verdict", "mined_rule").collect()
    assert sorted(map(tuple, actual), key=str) == expected
    assert result.columns[:4] == pages.columns


def test_path_block_rule_does_not_generalize_to_entire_domain(spark):
    listed_rules = [ListedRule(BLOCK, "net", "/es/")]
    sites = {
        "news.net/es": BLOCK,
        "shop.net/es": BLOCK,
        "news.net/en": ALLOW,
        "alphabet.net/poker": ALLOW,
        "lucky-poker.net/en": BLOCK,
    }
    expected = {
        f"http://{site}/{n}": verdict
        for site, verdict in sites.items()
        for n in range(8)
    }
    expected[None] = ALLOW
    pages = table(spark, "page_id long, url string", enumerate(expected))
    result = filter_urls(
        pages,
        listed_rules,
        mine_block_rules(url_filter.generate_weak_labels(pages, listed_rules)),
    )
    assert dict(result.select("url", "verdict").collect()) == expected
    assert url_filter.generate_weak_labels(pages, [], []).filter("blocked").isEmpty()


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    path = "/".join(a + b for a, b in itertools.product(SYLLABLES[:7], repeat=2))
    rows = [(f"http://spam/{path}/{i}", True) for i in range(6)]
    mined_rules = mine_block_rules(
        table(spark, LABELLED_URLS_SCHEMA, rows), PruningConfig(max_tokens=2)
    )
    assert {
        token for rule in mined_rules.collect() for token in rule.tokens
    } == extract_reference_tokens(rows[0][0])


def test_listed_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        ListedRule("maybe", "com")
