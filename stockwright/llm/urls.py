"""Classify URLs by rules, falling back to a per-host tree of path templates.

The tree is built one path segment at a time from aggregate counts, never from individual URLs:

1. Numbers and ids in a segment are normalized to ``{n}`` and ``{id}``.
2. If a node has many rare children, they are collapsed into the wildcard ``*``.
3. Sibling branches with statistically indistinguishable block rates are merged, as in ``{casino+2}``.

A template is blocked if the smoothed block rate of its labeled URLs is high.
Only Spark SQL expressions are used, and no step collects an entire host into one task.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    format_string,
    get,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
)

from stockwright.llm.rows import unwrap_rows, wrap_rows
from stockwright.operators.joins import join_lookup
from stockwright.sources.storage import store

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ID_PATTERN = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?=[0-9]*+[a-f])[0-9a-f]{12,}+)\b"
_URL_KEYS = ["host", "path"]
_NODE_KEYS = ["host", "template"]
_COUNT_COLUMNS = ("paths", "labelled", "blocked")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for inferring and classifying path templates.

    Attributes:
        depth: maximum branching depth; deeper segments collapse into a single ``**`` wildcard.
        min_support: a segment with fewer distinct paths than this is considered rare.
        min_variants: minimum number of rare siblings needed to form a wildcard.
        max_z: maximum difference between a branch's block rate and its pool's, in standard errors.
        smoothing: pseudo-count of labels added to every template, half of them blocked.
        min_purity: smoothed block rate at or above which a template is blocked.
    """

    depth: int = 8
    min_support: int = 3
    min_variants: int = 5
    max_z: float = 2.0
    smoothing: float = 2.0
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

    A rule (see ``RULE_SCHEMA``; ``allow`` or ``block``) matches its host and all subdomains by path
    prefix. The longest rule takes precedence, then the longer host, then ``block``. The tree is
    trained on the rule verdicts and on ``is_bad``, a nullable boolean label that overrides them in
    training. Duplicate paths count once, and as bad if any of their rows is. A template without
    labels has purity 0.5 and is allowed.

    A null URL, or one without ``://``, has an empty host and path. Every row is returned exactly
    once, and input columns with the same names as the added ones are replaced.
    """
    label = lit(None).cast("boolean") if is_bad is None else is_bad
    parsed_df = wrap_rows(
        pages, host=_lower_ascii(_url_part(1)), path=_url_part(2), is_bad=label
    )
    distinct_urls = store(
        parsed_df.groupBy(*_URL_KEYS).agg(F.max("is_bad").alias("is_bad"))
    )
    distinct_urls = distinct_urls.join(
        _match_best_rules(distinct_urls, rules), _URL_KEYS, "left"
    )
    is_blocked = coalesce("is_bad", col("ruling") == "block")
    distinct_urls = store(
        distinct_urls.withColumns(
            {"is_bad": is_blocked, "segments": _path_segments(settings)}
        )
    )

    classified_df = join_lookup(
        distinct_urls, _infer_templates(distinct_urls, settings), ["host", "segments"]
    )
    template_verdict = when(col("purity") >= settings.min_purity, "block").otherwise(
        "allow"
    )
    classified_df = classified_df.withColumn(
        "verdict", coalesce("ruling", template_verdict)
    )
    added_columns = [*_URL_KEYS, "rule", "verdict", "template", "purity"]
    return unwrap_rows(
        join_lookup(parsed_df, store(classified_df.select(*added_columns)), _URL_KEYS),
        *added_columns,
    )


def _match_best_rules(distinct_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its verdict (``ruling``) for each host and path.

    Each URL is joined on its domain suffixes, then on its path prefixes at the lengths used by
    those domains' rules. Both are equi-joins, so a domain may have any number of rules.
    """
    domain = _lower_ascii(col("host")).alias("domain")
    rules = rules.dropna(subset=["host", "path", "verdict"])
    rules = rules.groupBy(domain, col("path").alias("prefix"))
    rules = store(rules.agg(F.max("verdict").alias("ruling")))
    prefix_lengths = store(
        rules.groupBy("domain").agg(collect_set(F.length("prefix")).alias("lengths"))
    )
    max_domain_labels = (
        prefix_lengths.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    domains = (
        substring_index("host", ".", -count)
        for count in range(1, max_domain_labels + 1)
    )
    candidates = distinct_urls.select(
        *_URL_KEYS, explode(array_distinct(array(*domains))).alias("domain")
    )
    prefixes = array_distinct(transform("lengths", lambda length: left("path", length)))
    candidates = join_lookup(candidates, prefix_lengths, ["domain"]).withColumn(
        "prefix", explode(prefixes)
    )
    matches = join_lookup(candidates.drop("lengths"), rules, ["domain", "prefix"])
    rule = concat("domain", "prefix")
    precedence = struct(
        F.length(rule), F.length("domain"), "ruling", rule.alias("rule")
    )
    best_matches = matches.groupBy(*_URL_KEYS).agg(F.max(precedence).alias("best"))
    return best_matches.select(*_URL_KEYS, "best.rule", "best.ruling")


def _infer_templates(distinct_urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Infer the ``template`` and its ``purity`` for each ``host`` and list of ``segments``."""
    patterns = distinct_urls.groupBy("host", "segments").agg(
        F.count("*").alias("paths"),
        F.count("is_bad").alias("labelled"),
        count_if("is_bad").alias("blocked"),
    )
    patterns = store(patterns.withColumn("template", lit("")))
    for level in range(patterns.agg(F.max(size("segments"))).first()[0] or 0):
        patterns = patterns.withColumn("segment", get("segments", level))
        branches = _assign_branch_names(
            patterns.filter(col("segment").isNotNull()), settings
        )
        extended_df = join_lookup(patterns, branches, [*_NODE_KEYS, "segment"], "left")
        extended_df = extended_df.withColumn(
            "template", concat_ws("/", "template", "name")
        )
        patterns = store(extended_df.drop("segment", "name"))
    purity = (col("blocked") + settings.smoothing / 2) / (
        col("labelled") + settings.smoothing
    )
    purities = store(
        _sum_counts(patterns, *_NODE_KEYS).select(*_NODE_KEYS, purity.alias("purity"))
    )
    return store(
        join_lookup(patterns, purities, _NODE_KEYS).select(
            *_NODE_KEYS, "segments", "purity"
        )
    )


def _assign_branch_names(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each ``segment`` under a node to its branch name: itself, ``*`` or its pool's name."""
    # Rare branches share one pool; the rest are pooled by majority label, or as unlabeled.
    pool = (
        when(col("paths") < settings.min_support, "rare")
        .when(col("labelled") == 0, "unlabelled")
        .when(2 * col("blocked") > col("labelled"), "blocked")
        .otherwise("allowed")
    )
    branches = store(
        _sum_counts(patterns, *_NODE_KEYS, "segment").withColumn("pool", pool)
    )
    pool_stats = branches.groupBy(*_NODE_KEYS, "pool").agg(
        F.count("*").alias("members"),
        F.min("segment").alias("first"),
        try_divide(F.sum("blocked"), F.sum("labelled")).alias("rate"),
    )
    expected_blocked = col("labelled") * col("rate")
    margin = settings.max_z * sqrt(expected_blocked * (1 - col("rate")))
    is_mergeable = (col("members") > 1) & (
        F.abs(col("blocked") - expected_blocked) <= margin
    )
    is_rare = col("pool") == "rare"
    branch_name = (
        when(is_rare & (col("members") >= settings.min_variants), "*")
        .when(
            ~is_rare & is_mergeable,
            format_string("{%s+%d}", "first", col("members") - 1),
        )
        .otherwise(col("segment"))
    )
    joined_df = join_lookup(branches, store(pool_stats), [*_NODE_KEYS, "pool"])
    return store(joined_df.select(*_NODE_KEYS, "segment", branch_name.alias("name")))


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _path_segments(settings: TreeSettings) -> Column:
    normalized_path = regexp_replace(
        regexp_replace("path", _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = array_remove(split(normalized_path, "/"), "")
    truncated_segments = array_append(F.slice(segments, 1, settings.depth), "**")
    return when(size(segments) > settings.depth, truncated_segments).otherwise(segments)


def _url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
