"""URL filtering with a curated allow/block list and association rules mined from labelled URLs.

Everything runs in the JVM, using DataFrame functions and Spark's built-in FP-growth.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.columns import expand_struct, join_results
from tagtide.llm.groups import replicate_per_salt, salt_bucket, salt_bitmask
from tagtide.operators.joins import BROADCAST_LIMIT_BYTES
from tagtide.storage.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "tokens array<string>, anchor string, support long, confidence double"

# FP-growth enumerates every subset of a frequent basket, so one common URL with 30 tokens would
# produce a billion itemsets. Longer URLs are split into overlapping baskets of this size.
BASKET_TOKENS = 10
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Hostname keywords that suggest sexual content, gambling, drug spam, piracy or fraud.
SUSPECT_WORDS = """
    adult bet bets betting casino escort gambling malware phishing pills poker porn spam torrent
    viagra warez xxx
""".split()


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for ``host`` and all its subdomains, under the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds for keeping a mined rule.

    A rule must match at least a ``min_support`` fraction of the blocked URLs, and no fewer than
    ``min_urls`` of them. At least a ``min_confidence`` fraction of the labelled URLs it matches
    must be blocked. It can have at most ``max_tokens`` tokens.
    """

    min_support: float = 0.005
    min_urls: int = 5
    min_confidence: float = 0.9
    max_tokens: int = 3


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Extract the distinct alphabetic host and path tokens in order, e.g. ``host:casino``."""

    def extract_tokens(component: Column, prefix: str) -> Column:
        tokens = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))

    return F.array_distinct(
        F.concat(
            extract_tokens(url_host(url), "host:"),
            extract_tokens(url_path(url), "path:"),
        )
    )


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    Host and path are empty if ``url`` is null or has no ``://``. Rule and verdict are null if no
    rule matches. Ties are broken by longest host, then by list order.
    """
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            listed_rules,
            key=lambda rule: (-len(rule.host + rule.path), -len(rule.host)),
        )
    ]
    no_match = F.lit(None).cast("struct<rule string, verdict string>")
    return expand_struct(parsed, F.coalesce(*rule_matches, no_match))


def generate_weak_labels(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Return each page's ``url`` with a heuristic ``blocked`` label, for unlabelled crawls.

    A listed URL takes its rule's verdict. Any other URL, including null, is allowed unless its host
    contains one of ``suspect_words`` as a whole token. Without these negative examples, a list that
    only blocks parts of a domain would produce mined rules that block the entire domain.
    """
    suspect_tokens = F.array(*(F.lit(f"host:{word.lower()}") for word in suspect_words))
    is_suspect = F.arrays_overlap(url_tokens(F.col("url")), suspect_tokens)
    is_blocked = F.coalesce(F.col("verdict") == BLOCK, is_suspect)
    return apply_listed_rules(pages.select("url"), listed_rules).select(
        "url", is_blocked.alias("blocked")
    )


def mine_block_rules(
    labelled: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Mine the token itemsets that predict ``blocked`` for a ``url``, as rows of RULE_SCHEMA.

    FP-growth generates candidate itemsets from the blocked URLs. Support and confidence are then
    computed over the full token sets of all labelled URLs. A rule is pruned if a proper subset of
    its tokens is also a rule. Rows are deduplicated by URL and label, so duplicates of one page
    cannot create a rule. Rows with a null in either column are ignored. The result is empty if
    there are no blocked URLs.
    """
    deduplicated = (
        labelled.select("url", F.col("blocked").cast("boolean")).dropna().distinct()
    )
    with Workspace() as workspace:
        examples, (blocked_count, basket_count) = workspace.save_measured(
            deduplicated.select(
                url_tokens(F.col("url")).alias("url_tokens"), "blocked"
            ),
            F.struct(
                F.count_if("blocked"),
                F.sum(F.when(F.col("blocked"), F.size(_token_baskets()))),
            ),
        )
        min_count = max(1, pruning.min_urls, pruning.min_support * blocked_count)
        if blocked_count < min_count:
            no_rules = F.lit(None).cast(f"array<struct<{RULE_SCHEMA}>>")
            return labelled.sparkSession.range(0).select(F.inline(no_rules))
        baskets = examples.filter("blocked").select(
            F.explode(_token_baskets()).alias("items")
        )
        freq_itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
        itemsets = workspace.save(
            freq_itemsets.filter(F.size("items") <= pruning.max_tokens)
        )
        token_sets = examples.groupBy("url_tokens").agg(
            F.count("*").alias("urls"), F.count_if("blocked").alias("hits")
        )
        support = F.sum("hits")
        strong_rules = (
            _match_rules(token_sets, workspace.save(_with_anchor_token(itemsets)))
            .groupBy("tokens", "anchor")
            .agg(
                support.alias("support"), (support / F.sum("urls")).alias("confidence")
            )
            .filter(
                (F.col("support") >= min_count)
                & (F.col("confidence") >= pruning.min_confidence)
            )
        )
        return materialize(_prune_redundant_rules(workspace.save(strong_rules)))


def filter_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Assign each page the ``verdict`` of its listed rule, or else block if a mined rule matches.

    ``pages`` must have ``page_id`` and ``url``. Adds the ``apply_listed_rules`` columns, the
    matching ``mined_rule`` with the highest confidence and support (ties broken by tokens), and its
    ``confidence``. The last two are null for listed or unmatched pages. A null or unparsable URL
    matches nothing and is allowed. Duplicate rows are preserved and get identical results.
    """
    annotated = apply_listed_rules(pages, listed_rules)
    is_unlisted = F.col("rule").isNull()
    tokens = (
        F.when(is_unlisted, url_tokens(F.col("url")))
        .otherwise(F.array())
        .alias("url_tokens")
    )
    page_key = F.struct("page_id", "url")
    salt = (
        F.when(is_unlisted, salt_bucket(page_key))
        .otherwise(F.hash(page_key))
        .alias("salt")
    )
    token_sets = (
        annotated.filter(is_unlisted).select(tokens, salt).groupBy("url_tokens")
    )
    best_rule = F.min_by(
        F.struct(F.array_join("tokens", " ").alias("mined_rule"), "confidence"),
        F.struct(-F.col("confidence"), -F.col("support"), "tokens"),
    )
    matches = _match_rules(token_sets.agg(salt_bitmask()), mined_rules)
    best_matches = replicate_per_salt(
        matches.groupBy("url_tokens", "salts").agg(best_rule.alias("best"))
    )
    results = best_matches.select(F.struct("url_tokens", "salt").alias("key"), "best.*")
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return join_results(
        annotated, F.struct(tokens, salt), materialize(results)
    ).withColumn("verdict", F.coalesce("verdict", mined_verdict))


def _token_baskets() -> Column:
    stride = F.lit(BASKET_TOKENS // 2)
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("url_tokens") - stride), stride
    )
    return F.transform(
        starts, lambda start: F.slice("url_tokens", start, BASKET_TOKENS)
    )


def _with_anchor_token(itemsets: DataFrame) -> DataFrame:
    """Return each itemset with its rarest token as ``anchor``, its key in the inverted index."""
    token_freqs = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("token"), "freq"
    )
    return (
        itemsets.select(
            F.sort_array("items").alias("tokens"), F.explode("items").alias("token")
        )
        .join(token_freqs, "token")
        .groupBy("tokens")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("anchor"))
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to rules on the anchor token, keeping rules fully contained in ``url_tokens``.

    The rule index is broadcast if its estimated size allows. Otherwise it is replicated for a
    salted join to handle skew, since tokens such as ``host:com`` appear in most URLs.
    """
    exploded = urls.withColumn("anchor", F.explode("url_tokens"))
    (index_bytes,) = rules.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    if 2 * index_bytes <= BROADCAST_LIMIT_BYTES:
        candidates = exploded.join(F.broadcast(rules), "anchor")
    else:
        replicated_rules = replicate_per_salt(
            rules.withColumn("salts", F.lit(-1).cast("long"))
        )
        salted = exploded.withColumn("salt", salt_bucket(F.col("url_tokens")))
        candidates = salted.join(replicated_rules, ["anchor", "salt"]).drop("salt")
    return candidates.filter(F.size(F.array_except("tokens", "url_tokens")) == 0)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    subset_matches = _match_rules(
        rules.select(F.col("tokens").alias("url_tokens")), rules
    )
    redundant = subset_matches.filter(F.size("url_tokens") > F.size("tokens"))
    return rules.join(
        redundant.select(F.col("url_tokens").alias("tokens")), "tokens", "left_anti"
    )
