"""URL blocklist and allowlist filtering that propagates blocks to a page's aliases.

Alias groups are the connected components of the graph of redirects and canonical links. A block on
one URL propagates to its whole group, except for URLs that a rule explicitly allows. Allow rules do
not propagate; otherwise any page could bypass the filter by declaring an allowed URL as its canonical.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.llm.components import star_components
from samewise.llm.urls import (
    normalise_url,
    extract_declared_aliases,
    extract_host,
    extract_path,
)
from samewise.operators.skew import lookup_join, skew_join
from samewise.storage import checkpoint, checkpoint_sized


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored, and ids may be null or
    duplicated. ``redirects`` supplies extra URL pairs in its first two columns, e.g. from a crawler log.
    Redirect chains may contain cycles and uncrawled URLs. See ``match_rules`` for the ``rules`` format.
    A URL that matches no rule is allowed unless it has a blocked alias; the smallest such alias is
    reported as ``blocked_alias``. A URL that is null or has no host gets no rule and no alias.
    """
    url = F.col("url")
    crawled = checkpoint(
        pages.select(
            "page_id",
            "url",
            extract_declared_aliases(url, F.col("html")).alias("targets"),
        )
    )
    edges = crawled.selectExpr("url", "explode(targets) AS target")
    if redirects is not None:
        edges = edges.union(redirects.select(redirects[0], redirects[1]))
    roots = star_components(
        edges.select(
            normalise_url(url).alias("a"), normalise_url(F.col("target")).alias("b")
        )
    )

    pages = crawled.selectExpr("page_id", "coalesce(url, '') AS url")
    urls = checkpoint(
        pages.select("url")
        .union(edges.selectExpr("explode(array(url, target))").dropna())
        .distinct()
    )
    urls_with_rules = urls.join(match_rules(urls, rules), "url", "left").withColumn(
        "node", normalise_url(url)
    )
    grouped = checkpoint(
        lookup_join(
            urls_with_rules.where("node IS NOT NULL"), roots, ["node"], "left"
        ).selectExpr("url", "rule", "verdict", "coalesce(root, node) AS alias_group")
    )
    blocked = (
        grouped.where("verdict = 'block'")
        .groupBy("alias_group")
        .agg(F.min("url").alias("blocked_alias"))
    )
    blocked_by_alias = skew_join(
        grouped.where("rule IS NULL"), blocked, ["alias_group"]
    ).withColumn("verdict", F.lit("block"))
    verdicts = grouped.where("rule IS NOT NULL").unionByName(
        blocked_by_alias, allowMissingColumns=True
    )
    return skew_join(pages, verdicts, ["url"], "left").select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.expr("coalesce(verdict, 'allow') AS verdict"),
        "blocked_alias",
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``url``, breaking ties in favour of allow.

    A ``rule`` such as ``example.org/en/`` matches that host and its subdomains by path prefix. Its
    ``verdict`` must be ``allow`` or ``block``; other rows and nulls are ignored. Hosts and path prefixes
    are matched with equi-joins, so there is no limit on the number of rules, even for a single host.
    """
    rule_url = F.concat(F.lit("://"), "rule")
    parsed_rules = checkpoint_sized(
        rules.select(
            extract_host(rule_url).alias("domain"),
            extract_path(rule_url).alias("prefix"),
            "verdict",
        )
        .where("domain != '' AND verdict IN ('allow', 'block')")
        .distinct(),
        labels=r"coalesce(max(size(split(domain, '[.]'))), 1)",
    )
    prefix_lengths = parsed_rules.frame.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    suffixes_sql = f"transform(sequence(1, {parsed_rules.measures['labels']}), n -> substring_index(host, '.', -n))"
    url_domains = urls.select(
        "url", extract_host(F.col("url")).alias("host")
    ).selectExpr("url", f"explode({suffixes_sql}) AS domain")
    prefixes = (
        lookup_join(url_domains, checkpoint_sized(prefix_lengths), ["domain"])
        .select("url", "domain", F.explode("lengths").alias("length"))
        .select(
            "url",
            "domain",
            F.left(extract_path(F.col("url")), "length").alias("prefix"),
        )
    )
    matches = lookup_join(prefixes, parsed_rules, ["domain", "prefix"]).withColumn(
        "rule", F.concat("domain", "prefix")
    )
    best_match = F.expr(
        "max(struct(length(rule), verdict = 'allow', rule, verdict)) AS best"
    )
    return (
        matches.groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.verdict")
    )
