"""Classify URLs using site rules, falling back to mined association rules.

Both kinds of rule are tables matched to URLs with an equi-join: site rules on host suffixes, and
association rules through an inverted index of tokens. Matches are aggregated per page, so a heavily
skewed host is never a shuffle key as long as the rules can be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    forall,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from reviewmill.llm.documents import broadcast_if_small
from reviewmill.workspace import materialize, create_local_dataframe

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_HAS_MIXED_VERDICTS = "support < uses"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _parse_urls(df: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host``, ``path`` and a ``basket`` of tokens tagged by URL component."""
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )

    def tokenize(tag: str, component: Column) -> Column:
        words = regexp_extract_all(_ascii_lower(component), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{tag}:"), word))

    basket = concat(
        tokenize("host", host), tokenize("path", path), tokenize("query", query)
    )
    columns = {
        "host": _ascii_lower(host),
        "path": path,
        "basket": array_distinct(basket),
    }
    return df.withColumns(columns)


def site_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a table of ``rule`` and ``verdict`` from a mapping like ``{"example.org/ads/": BLOCK}``."""
    return create_local_dataframe(
        spark, verdicts.items(), "rule string, verdict string"
    )


def _match_site_rules(urls: DataFrame, sites: DataFrame) -> DataFrame:
    """Join parsed URLs to each matching ``site`` rule; the greatest struct takes precedence."""
    host = substring_index("rule", "/", 1)
    rules = sites.dropna(subset=["rule", "verdict"]).select(
        _ascii_lower(host).alias("suffix"),
        substr("rule", length(host) + 1).alias("prefix"),
        struct(length("rule").alias("length"), "verdict", "rule").alias("site"),
    )
    depth = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = array(
        *(substring_index("host", ".", -count) for count in range(1, depth + 1))
    )
    exploded = urls.withColumn("suffix", explode(array_distinct(suffixes)))
    return exploded.join(broadcast_if_small(rules), "suffix").filter(
        startswith("path", "prefix")
    )


def _match_token_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are all in its ``basket``.

    Each rule is indexed by its rarest ``token`` only, so common tokens produce few candidates.
    """
    exploded = baskets.withColumn("token", explode("basket"))
    candidates = exploded.join(broadcast_if_small(rules), "token")
    return candidates.filter(
        forall("tokens", lambda token: array_contains("basket", token))
    )


def label_by_sites(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each distinct ``url`` matching a site rule, with the longest match's ``verdict``."""
    matches = _match_site_rules(_parse_urls(pages.select("url")), sites)
    return matches.groupBy("url").agg(F.max("site")["verdict"].alias("verdict"))


def _filter_by_support(
    matches: DataFrame, itemset_cols: Sequence[str], min_count: int
) -> DataFrame:
    """Return each itemset's ``uses`` and most common ``verdict``, if ``support >= min_count``."""
    by_label = matches.groupBy(*itemset_cols, "label").agg(F.sum("urls").alias("urls"))
    counts = by_label.groupBy(*itemset_cols).agg(
        F.max(struct("urls", "label"))["label"].alias("verdict"),
        F.max("urls").alias("support"),
        F.sum("urls").alias("uses"),
    )
    return counts.filter(col("support") >= min_count)


def _mine_short_baskets(
    baskets: DataFrame,
    basket_counts: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
    max_length: int,
) -> Iterator[DataFrame]:
    """Mine itemsets from short ``baskets`` with FP-growth, counting support over all baskets."""
    if (total := baskets.count()) < min_count:
        return
    itemsets = (
        FPGrowth(itemsCol="basket", minSupport=(min_count - 0.5) / total)
        .fit(baskets)
        .freqItemsets
    )
    items = itemsets.filter(size("items").between(2, max_length)).select(
        col("items").alias("tokens"), explode("items").alias("token")
    )
    items = items.join(
        broadcast_if_small(frequent_tokens.select("token", "uses")), "token"
    )
    rarest_token = F.min(struct("uses", "token"))["token"].alias("token")
    candidates = materialize(items.groupBy("tokens").agg(rarest_token))
    yield _filter_by_support(
        _match_token_rules(basket_counts, candidates), candidates.columns, min_count
    )


def _mine_long_baskets(
    baskets: DataFrame,
    basket_counts: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
    max_length: int,
) -> Iterator[DataFrame]:
    """Mine itemsets from long ``baskets`` level by level, counting support over all baskets.

    Extensions that exclude no URLs are pruned: the token adds nothing to the itemset or its supersets.
    """
    if baskets.isEmpty():
        return
    last_position = array_position("basket", element_at("tokens", -1)).cast("int")
    next_token = explode(F.slice("basket", last_position + 1, size("basket")))
    extended_tokens = array_append("tokens", col("next")).alias("tokens")
    itemsets = frequent_tokens
    for _ in range(1, max_length):
        candidates = _match_token_rules(
            baskets, itemsets.filter(_HAS_MIXED_VERDICTS)
        ).withColumn("next", next_token)
        candidates = materialize(
            candidates.select(
                "token", extended_tokens, col("uses").alias("before")
            ).distinct()
        )
        frequent = _filter_by_support(
            _match_token_rules(basket_counts, candidates), candidates.columns, min_count
        )
        itemsets = materialize(frequent.filter("uses < before"))
        yield itemsets


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_length: int, basket_size: int
) -> DataFrame:
    """Return the frequent itemsets (``tokens``) that can form a rule, with their rarest ``token``.

    A token whose URLs all share a verdict already has confidence 1, so larger itemsets exclude it.
    """
    items = baskets.select("example", "label", explode("basket").alias("token"))
    frequent_tokens = _filter_by_support(
        items.withColumn("urls", lit(1)), ["token"], min_count
    )
    frequent_tokens = materialize(frequent_tokens.withColumn("tokens", array("token")))

    sorted_tokens = sort_array(collect_list(struct("uses", "token")))["token"]
    ambiguous = items.join(
        broadcast_if_small(frequent_tokens.filter(_HAS_MIXED_VERDICTS)), "token"
    )
    ambiguous = materialize(
        ambiguous.groupBy("example", "label").agg(sorted_tokens.alias("basket"))
    )
    basket_counts = materialize(
        ambiguous.groupBy("label", "basket").agg(F.count("*").alias("urls"))
    )
    is_short = size("basket") <= basket_size
    itemset_dfs = [
        frequent_tokens,
        *_mine_short_baskets(
            ambiguous.filter(is_short),
            basket_counts,
            frequent_tokens,
            min_count,
            max_length,
        ),
        *_mine_long_baskets(
            basket_counts.filter(~is_short),
            basket_counts,
            frequent_tokens,
            min_count,
            max_length,
        ),
    ]
    confidence = (col("support") / col("uses")).alias("confidence")
    columns = [
        "token",
        sort_array("tokens").alias("tokens"),
        "verdict",
        "support",
        confidence,
    ]
    return reduce(
        DataFrame.union, (df.select(*columns) for df in itemset_dfs)
    ).distinct()


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    min_urls: int = 3,
    max_length: int = 3,
    basket_size: int = 12,
) -> DataFrame:
    """Mine association rules (``tokens`` => ``verdict``) from rows of ``url`` and ``verdict``.

    A rule has up to ``max_length`` tokens. Its ``support`` is the number of distinct URLs with its
    tokens and verdict, and must reach both ``min_urls`` and the fraction ``min_support`` of all
    URLs. Its ``confidence`` is its support divided by the number of URLs with its tokens. A rule is
    pruned as redundant if a subset of its tokens implies the verdict with at least equal confidence.

    FP-growth enumerates all subsets of a frequent basket, so it only handles URLs with up to
    ``basket_size`` frequent tokens. Longer baskets are mined level by level, and ``basket_size``
    does not affect the result. Rows with nulls are dropped; too few rows produce no rules.
    """
    examples = _parse_urls(
        labelled.select("url", col("verdict").alias("label")).dropna().distinct()
    )
    example_id = monotonically_increasing_id().alias("example")
    baskets = materialize(examples.select(example_id, "label", "basket"))
    min_count = max(1, min_urls, math.ceil(round(min_support * baskets.count(), 6)))
    itemsets = _mine_frequent_itemsets(baskets, min_count, max_length, basket_size)
    rules = materialize(itemsets.filter(col("confidence") >= min_confidence))

    supersets = rules.select(col("tokens").alias("basket"), struct("*").alias("whole"))
    redundant_rules = _match_token_rules(supersets, rules).filter(
        "tokens != basket AND verdict = whole.verdict AND confidence >= whole.confidence"
    )
    minimal_rules = rules.join(
        redundant_rules.select("whole.tokens"), "tokens", "left_anti"
    )
    return materialize(minimal_rules.select(*rules.columns))


def classify_urls(
    pages: DataFrame, sites: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``host``, ``path``, ``verdict`` and matched rule per distinct ``page_id`` and ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty for a URL that is null or has no ``://``.

    A site rule matches its host and all subdomains if the path starts with the rule's path. The
    longest match sets the verdict and is returned as ``rule``. Otherwise the most confident match
    in the mined ``rules`` applies, and its ``rule_tokens`` and ``confidence`` are returned. If
    nothing matches, the verdict is ``default``. Ties resolve to block.
    Duplicate rows produce one row, and a null id is treated like any other id. URLs are never
    truncated, empty input returns no rows, and other columns are ignored.
    """
    urls = _parse_urls(pages.select("page_id", "url"))
    page_cols = ["page_id", "url", "host", "path"]
    mined_rule = struct("confidence", "verdict", "support", "tokens").alias("mined")
    candidates = urls.select(*page_cols)
    for matches in (
        _match_site_rules(urls, sites).select(*page_cols, "site"),
        _match_token_rules(urls, rules).select(*page_cols, mined_rule),
    ):
        candidates = candidates.unionByName(matches, allowMissingColumns=True)
    best_matches = candidates.groupBy(*page_cols).agg(
        F.max("site").alias("site"),
        when(F.count("site") == 0, F.max("mined")).alias("mined"),
    )
    return best_matches.select(
        *page_cols,
        "site.rule",
        coalesce("site.verdict", "mined.verdict", lit(default)).alias("verdict"),
        col("mined.tokens").alias("rule_tokens"),
        "mined.confidence",
    )
