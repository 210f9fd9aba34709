"""Filter URLs by allow and block rules, propagating blocks to aliases. Uses only built-in DataFrame functions.

A blocked page is often served under several URLs. Redirects and canonical links group these URLs into connected
components, and a block on one member propagates to every member without a matching rule. Rules and links are
DataFrames and may be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.columns import column, parse_expressions, require_columns
from epitally.joins import join_lookup
from epitally.llm.components import connected_components
from epitally.llm.page_links import (
    normalise_address,
    ascii_lower,
    extract_host,
    extract_path,
)
from epitally.llm.workspace import Workspace, workspace
from epitally.sources.tables import cross_join_values

ALLOW = "allow"
BLOCK = "block"


def build_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """Parse rules such as ``example.org/news/`` into a DataFrame of ``host, path, action``."""
    allow_rules = cross_join_values(spark, rule=allow, action=[ALLOW])
    block_rules = cross_join_values(spark, rule=block, action=[BLOCK])
    host, path = (
        F.regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    return allow_rules.union(block_rules).select(
        host.alias("host"), path.alias("path"), "action"
    )


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    allow_covers_aliases: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` columns based on each row's ``url``.

    A rule matches URLs on its ``host`` or any subdomain whose path starts with the rule's ``path``. The longest rule
    wins, with ties broken by the longer host and then in favour of allow. A matching rule is final, so an explicit
    allow takes precedence over any alias. A URL with no matching rule is blocked if ``links`` (undirected edges between
    ``source`` and ``target``) connect it to a blocked URL; ``blocked_alias`` is the smallest such URL. With
    ``allow_covers_aliases``, this applies only if no connected URL is explicitly allowed. All other URLs are allowed.

    A null or malformed ``url`` gets an empty host and path, and is allowed. Links with such an endpoint are ignored.
    Self-loops and duplicate links have no effect, and endpoints need not appear in ``df``. A null rule path is treated
    as empty, and a rule with no host or an unknown action raises ``ValueError``. Duplicate rows are preserved, other
    columns pass through unless an output column has the same name, and any of the inputs may be empty.
    """
    require_columns(df, ["url"], "the table of addresses")
    require_columns(links, ["source", "target"], "the table of links")
    url = F.col("url")
    normalised = df.select(
        "url",
        normalise_address(url).alias("address"),
        F.struct(*map(column, df.columns)).alias("row"),
    )
    with workspace(df.sparkSession) as work:
        members = _find_alias_groups(links, work)
        addresses = (
            normalised.select("address").union(members.select("address")).dropna()
        )
        rule_matches = work.store(_find_best_matching_rules(addresses, rules, work))
        propagated_blocks = _propagate_blocks(
            work.store(members.join(rule_matches, "address", "left")),
            allow_covers_aliases,
            work,
        )
        verdicts = work.keep(
            rule_matches.unionByName(propagated_blocks, allowMissingColumns=True)
        )
    output_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": F.col("rule"),
        "verdict": F.when(F.coalesce("allows", F.lit(True)), ALLOW).otherwise(BLOCK),
        "blocked_alias": F.col("blocked_alias"),
    }
    passthrough_columns = (
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in output_columns
    )
    joined = join_lookup(normalised, verdicts, ["address"])
    return joined.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in output_columns.items()),
    )


def _find_alias_groups(links: DataFrame, work: Workspace) -> DataFrame:
    """Map each linked ``address`` to its connected ``component``, identified by the component's smallest address."""
    endpoints = links.select(
        *(normalise_address(F.col(name)).alias(name) for name in ("source", "target"))
    ).filter("source != target")
    edges = endpoints.selectExpr(
        "least(source, target) AS low", "greatest(source, target) AS high"
    ).distinct()
    components = connected_components(work.store(edges), work)
    roots = components.selectExpr("low AS address", "low AS component").distinct()
    return roots.union(components.select("high", "low"))


def _find_best_matching_rules(
    addresses: DataFrame, rules: DataFrame, work: Workspace
) -> DataFrame:
    """Return ``address, rule, allows`` for each URL that matches a rule.

    Each path is truncated to the prefix lengths used by its domains' rules, and the prefixes are equi-joined to the
    rules. This keeps the cost per URL from growing with the number of rules on its host.
    """
    require_columns(rules, ["host", "path", "action"], "the table of rules")
    is_valid = f"coalesce(host != '' AND action IN ('{ALLOW}', '{BLOCK}'), false)"
    distinct_rules = work.store(
        rules.groupBy(
            ascii_lower(F.col("host")).alias("domain"),
            F.expr("coalesce(path, '') AS prefix"),
        ).agg(
            *parse_expressions(
                f"bool_or(action = '{ALLOW}') AS allows",
                f"bool_and({is_valid}) AS is_valid",
            )
        )
    )
    max_labels, n_invalid = distinct_rules.selectExpr(
        "max(size(split(domain, '[.]')))", "count_if(NOT is_valid)"
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rule(s) lack a host, or have another action than {ALLOW} or {BLOCK}"
        )
    prefix_lengths = work.store(
        distinct_rules.selectExpr("domain", "length(prefix) AS length").distinct()
    )

    address = F.col("address")
    domains = (
        addresses.select(
            "address",
            extract_host(address).alias("host"),
            extract_path(address).alias("path"),
        )
        .withColumn(
            "labels",
            F.expr(
                f"explode(sequence(1, least(size(split(host, '[.]')), {max_labels or 1})))"
            ),
        )
        .selectExpr("address", "path", "substring_index(host, '.', -labels) AS domain")
    )
    candidate_prefixes = (
        join_lookup(domains, prefix_lengths, ["domain"], "inner")
        .filter("length <= length(path)")
        .selectExpr("address", "domain", "left(path, length) AS prefix")
    )
    return (
        join_lookup(candidate_prefixes, distinct_rules, ["domain", "prefix"], "inner")
        .groupBy("address")
        .agg(
            F.expr(
                "max(struct(length(domain || prefix), length(domain), domain || prefix AS rule, allows)) AS best"
            )
        )
        .select("address", "best.rule", "best.allows")
    )


def _propagate_blocks(
    members: DataFrame, allow_covers_aliases: bool, work: Workspace
) -> DataFrame:
    """Return the members of blocked components that match no rule. The join is salted for large components."""
    components = members.groupBy("component").agg(
        F.expr("min(IF(NOT allows, address, NULL)) AS blocked_alias"),
        F.expr("count_if(allows) > 0 AS has_allowed"),
        F.expr("count(*) AS n_members"),
    )
    is_exempt = F.col("has_allowed") & F.lit(allow_covers_aliases)
    blocked_components = work.store(
        components.filter(F.col("blocked_alias").isNotNull() & ~is_exempt)
    )
    aliases = join_lookup(
        members.filter("rule IS NULL"),
        blocked_components,
        ["component"],
        "inner",
        counted_in="n_members",
    )
    return aliases.selectExpr("address", "false AS allows", "blocked_alias")
