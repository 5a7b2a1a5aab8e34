"""Allow or block pages by URL, and propagate blocks to each URL's aliases.

URLs connected by redirects or canonical links refer to the same page, so a block on one must not be
bypassed through another. These links are the edges of a graph in which each connected component is
a group of aliases. A page's verdict is, in order of precedence:

1. that of the longest rule that matches its own URL;
2. `allow`, if a rule allows any of its aliases;
3. `block`, if a rule blocks any of its aliases, crawled or not;
4. `allow`.

Rows are processed with built-in DataFrame functions only, without UDFs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import urls
from linemill.llm.corpus import join_on_row_id, materialize, materialize_with_metrics
from linemill.operators.graph import build_graph, connected_components
from linemill.operators.skew import lookup_join
from linemill.plans.materialize import MaterializedFrame

ALLOW = "allow"
BLOCK = "block"


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def build_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Build a DataFrame from a few rules. Read large blocklists into the same schema instead."""
    rules_json = F.lit(json.dumps([rule._asdict() for rule in rules]))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(rules_json, schema))
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `(page_id, url, host, path, rule, verdict, alias_rule)` for every row of `pages`.

    `pages` is `(page_id, url, html)`; canonical links and meta refresh redirects are extracted from
    the HTML. `redirects` is `(url, location)` and adds the HTTP redirects logged by a crawler.
    `rule` is the host and path of the longest rule matching the page's own URL, with allow rules
    winning ties. If none matches, `alias_rule` is the rule inherited from an alias, if any.

    A URL that is null or lacks `://` has an empty host and path, no rule and no aliases, and is
    allowed. Null HTML has no links. Ids are passed through, so they may be null or duplicated. Long
    pages are not truncated, other columns are ignored, and empty input gives empty output.
    """
    validated_rules = _materialize_rules(rules)
    url = F.col("url").cast("string")
    parsed = materialize(
        pages.select(
            F.monotonically_increasing_id().alias("number"),
            "page_id",
            url,
            urls.host(url).alias("host"),
            urls.path(url).alias("path"),
            urls.normalise_url(url).alias("name"),
            urls.extract_alias_urls(F.col("html").cast("string")).alias("references"),
        )
    )
    links = parsed.select("url", F.explode("references").alias("location"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "location"))

    with_best_rule = join_on_row_id(
        parsed,
        materialize_with_metrics(_match_best_rules(parsed, "number", validated_rules)),
        "left",
    )
    alias_rules = _resolve_alias_rules(links, validated_rules)
    with_alias_rule = lookup_join(
        with_best_rule.drop("references"),
        alias_rules,
        ["name"],
        "left",
        skewed_like=parsed,
    )
    is_allowed = F.coalesce("best.allows", "inherited.allows", F.lit(True))
    return with_alias_rule.select(
        "page_id",
        "url",
        "host",
        "path",
        "best.rule",
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        F.when(F.col("best").isNull(), F.col("inherited.rule")).alias("alias_rule"),
    )


def _materialize_rules(rules: DataFrame) -> MaterializedFrame:
    """Validate and materialize the rules as `(domain, prefix, allows)`.

    The `labels` metric is the maximum number of DNS labels in any domain.
    """
    verdict = F.col("verdict")
    materialized = materialize_with_metrics(
        rules.select(
            urls.host(F.concat(F.lit("://"), "host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
            F.when(verdict.isin(ALLOW, BLOCK), verdict == ALLOW).alias("allows"),
        ),
        labels=F.max(_label_count(F.col("domain"))),
        invalid=F.count_if(F.col("allows").isNull() | (F.col("domain") == "")),
    )
    if materialized.figures["invalid"]:
        raise ValueError(
            f"every rule needs a host, and {ALLOW} or {BLOCK} as its verdict"
        )
    return materialized


def _match_best_rules(
    parsed_urls: DataFrame, key_col: str, rules: MaterializedFrame
) -> DataFrame:
    """Return `(key_col, best)` with the longest rule matching each `host` and `path`, if any."""
    num_labels = F.least(
        _label_count(F.col("host")), F.lit(rules.figures["labels"] or 1)
    )
    domains = parsed_urls.select(
        key_col, "host", "path", F.explode(F.sequence(F.lit(1), num_labels))
    ).select(
        key_col, "path", F.expr("substring_index(host, '.', -col)").alias("domain")
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(F.length(rule).alias("length"), "allows", rule.alias("rule"))
    matches = lookup_join(domains, rules, ["domain"]).where(
        F.startswith("path", "prefix")
    )
    return matches.groupBy(key_col).agg(F.max(precedence).alias("best"))


def _resolve_alias_rules(
    links: DataFrame, rules: MaterializedFrame
) -> MaterializedFrame:
    """Return `(name, inherited)` with the rule of each linked URL's component, preferring allow."""
    resolved_links = links.select(
        "url", urls.resolve_url(F.col("url"), F.col("location")).alias("target")
    )
    normalised_links = resolved_links.select(
        *(
            urls.normalise_url(F.col(column)).alias(column)
            for column in resolved_links.columns
        )
    )
    edges = materialize_with_metrics(
        normalised_links.where(F.col("url") != F.col("target")).distinct()
    )
    vertices = edges.frame.select(F.explode(F.array("url", "target")).alias("name"))
    if not edges.rows:
        null_rule = F.lit(None).cast("struct<allows: boolean, rule: string>")
        return edges.updated(vertices.withColumn("inherited", null_rule))

    components = materialize(
        connected_components(build_graph(vertices, edges.frame)).drop("size")
    )
    normalised_url = F.col("name")
    parsed_urls = components.select(
        F.struct("name", "component").alias("member"),
        urls.host(normalised_url).alias("host"),
        urls.path(normalised_url).alias("path"),
    )
    component_rules = (
        _match_best_rules(parsed_urls, "member", rules)
        .groupBy("member.component")
        .agg(F.max(F.struct("best.allows", "best.rule")).alias("inherited"))
    )
    return materialize_with_metrics(
        lookup_join(components, component_rules, ["component"]).drop("component")
    )


def _label_count(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1
