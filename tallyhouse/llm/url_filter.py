"""Allow and block rules for URLs, with blocks propagated to every alias of a blocked URL.

Redirects and canonical links mark two URLs as the same page. Each connected component of this
link graph is a set of aliases, so a block propagates in both directions through chains and cycles
of any length.
"""

import html
import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from tallyhouse.llm.columns import lower_ascii, sanitize_text
from tallyhouse.llm.components import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# Group 1 captures a link or meta tag. Comments and scripts are matched only to skip them.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_ATTRIBUTE = re.compile(
    r"""(?<![\w-])([\w-]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+))"""
)
_REFRESH_TARGET = re.compile(
    r"""[;,]\s*+(?:url\s*+=\s*+)?+['"]?+([^'"]++)""", re.IGNORECASE
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    key: str = "page_id",
) -> DataFrame:
    """Evaluate each page's ``url`` against ``rules`` (``host``, ``path``, ``action``).

    A rule matches its host and all subdomains by path prefix. The longest matching rule wins, and
    ``allow`` takes precedence over ``block`` on ties. An unmatched URL is blocked if one of its
    aliases is blocked and none is explicitly allowed; otherwise it is allowed. Aliases come from
    canonical links and meta refresh tags in ``html``, and from ``redirects`` (``source``,
    ``target``). They need not appear in ``pages``, and their scheme and fragment are ignored.

    Returns, for each input row: ``key``, ``url``, ``host``, ``path``, ``rule`` (null if unmatched),
    ``verdict`` and ``blocked_alias``, the URL that a block was inherited from. A URL that is null
    or lacks ``://`` has an empty host and path and no aliases. Duplicate rows are preserved, and
    other columns are not read. A rule with a missing host or an unknown action raises an error. A
    rule with a null path matches all paths.
    """
    page_targets_df = materialize_to_parquet(
        pages.select(
            col(key).alias("key"), "url", _extract_alias_targets().alias("targets")
        )
    )
    edges_df = page_targets_df.select("url", explode("targets"))
    if redirects is not None:
        edges_df = edges_df.union(redirects.select("source", "target"))
    aliases_df = connected_components(
        edges_df.select([_normalize_url(col(name)) for name in edges_df.columns])
    )
    rules = _checked(rules)

    page_nodes_df = page_targets_df.select(
        "key", "url", _normalize_url(col("url")).alias("node")
    )
    nodes_df = page_nodes_df.select("node").union(aliases_df.select("node")).distinct()
    matches_df = materialize_to_parquet(_match_best_rules(nodes_df, rules))
    inherited_blocks_df = join_lookup(
        aliases_df,
        _find_blocked_components(aliases_df, matches_df),
        "component",
        "inner",
    )
    decisions_df = matches_df.join(
        inherited_blocks_df.drop("component"), "node", "full"
    )

    is_unmatched = isnull("rule")
    fallback = when(isnotnull("blocked_alias"), BLOCK).otherwise(ALLOW)
    return join_lookup(page_nodes_df, decisions_df, "node").select(
        col("key").alias(key),
        "url",
        _host(col("url")).alias("host"),
        _part(col("url"), 2).alias("path"),
        "rule",
        coalesce("action", fallback).alias("verdict"),
        when(is_unmatched, col("blocked_alias")).alias("blocked_alias"),
    )


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group_index)


def _host(url: Column) -> Column:
    return lower_ascii(_part(url, 1))


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment and lowercase the host. Return null if there is no host."""
    normalized_url = concat(lit("://"), _host(url), _part(url, 2), _part(url, 3))
    return when(_part(url, 1) != "", normalized_url)


def _checked(rules_df: DataFrame) -> DataFrame:
    is_valid = (col("host") != "") & col("action").isin(ALLOW, BLOCK)
    validation_error = raise_error(
        f"a URL rule needs a host and the action {ALLOW} or {BLOCK}"
    )
    return rules_df.select(
        lower_ascii(when(is_valid, col("host")).otherwise(validation_error)).alias(
            "domain"
        ),
        coalesce("path", lit("")).alias("prefix"),
        "action",
    )


def _match_best_rules(nodes_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``action`` for each URL that has a match."""
    rules_df = materialize_to_parquet(rules_df.distinct())
    max_labels = rules_df.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    hosts_df = nodes_df.select("node", _host(col("node")).alias("host"))
    host_suffixes = array(
        [
            substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        ]
    )
    candidates_df = hosts_df.select(
        "node", explode(array_distinct(host_suffixes)).alias("domain")
    )

    rule = concat("domain", "prefix").alias("rule")
    priority = struct(
        length(rule), col("action") == ALLOW, length("domain"), rule, "action"
    )
    return (
        join_lookup(candidates_df, rules_df, "domain", "inner", stored=True)
        .filter(_part(col("node"), 2).startswith(col("prefix")))
        .groupBy("node")
        .agg(F.max(priority).alias("best"))
        .select("node", "best.rule", "best.action")
    )


def _find_blocked_components(aliases_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return alias components with at least one blocked URL and no explicitly allowed URL."""
    return (
        aliases_df.join(matches_df, "node")
        .groupBy("component")
        .agg(
            bool_and(col("action") == BLOCK).alias("blocked"),
            F.min("node").alias("node"),
        )
        .filter("blocked")
        .select("component", substr("node", lit(len("://") + 1)).alias("blocked_alias"))
    )


def _extract_alias_targets() -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""

    @arrow_udf("array<string>")
    def resolve_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
        pages = zip(urls.to_pylist(), tags.to_pylist())
        targets = [
            [_resolve_tag_target(url, tag) for tag in page_tags]
            for url, page_tags in pages
        ]
        return pa.array(targets, pa.list_(pa.string()))

    tags = regexp_extract_all(sanitize_text("html"), lit(_HEAD_TAGS), 1)
    candidate_tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    return array_compact(resolve_targets(sanitize_text("url"), candidate_tags))


def _resolve_tag_target(url: str, tag: str) -> str | None:
    attributes = {
        name.lower(): _unescape_attribute("".join(values)).strip()
        for name, *values in reversed(_ATTRIBUTE.findall(tag))
    }
    target = None
    if "canonical" in attributes.get("rel", "").lower().split():
        target = attributes.get("href")
    elif attributes.get("http-equiv", "").lower() == "refresh":
        match = _REFRESH_TARGET.search(attributes.get("content", ""))
        target = match and match[1]
    try:
        return urljoin(url, target) if target else None
    except ValueError:
        return None


def _unescape_attribute(value: str) -> str:
    """Decode only HTML entities that end in a semicolon, preserving parameters like ``&copy=``."""
    return re.sub(r"&#?\w{1,32};", lambda match: html.unescape(match[0]), value)
