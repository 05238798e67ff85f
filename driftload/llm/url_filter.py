"""URL filter: host and path rules, and for URLs without a rule the standing of their host in the link graph.

Trust starts at hosts with pages that a rule allows and follows links.
Distrust starts at hosts with pages that a rule blocks and goes against the
links: who links to a blocked host shares in its distrust.  Both are
personalised PageRank over host edges.  A host whose distrust outweighs its
trust is blocked.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .work import stored

DAMPING = 0.85
#: Share of an average seed's trust or distrust that a host must receive at once for it to count; about 45 links in a chain.
SMALLEST = 1e-4
#: Rounds whose ranks are added up together; bounds the plan's size.
ROUNDS_PER_SUM = 8
#: A host is blocked when its distrust is more than this many times its trust.
MAX_DISTRUST = 1.0

_HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://`` and for null."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    A rule is ``host/path``; it fits its host and all subdomains where the path
    begins with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda text: (len(text), text)):
        rule_host, slash, rest = text.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts; ``pages`` has host and html.

    Besides the links in the pages, each host that is a subdomain of other known
    hosts links once to the closest of them.
    """
    targets = F.filter(F.regexp_extract_all("html", F.lit(_HREF), F.lit(1)), lambda link: link.contains("//"))
    links = pages.select("host", F.explode(targets).alias("link"))
    full = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    links = links.select(F.col("host").alias("source"), url_host(full).alias("target"))
    hosts = pages.select(F.col("host").alias("source")).distinct()
    dots = F.length("source") - F.length(F.replace("source", F.lit(".")))
    above = hosts.where(dots > 0).select("source", F.explode(F.sequence(F.lit(1), dots)).alias("labels"))
    above = above.select("source", "labels", F.call_function("substring_index", "source", F.lit("."), -F.col("labels")).alias("target"))
    known = above.join(hosts.select(F.col("source").alias("target")), "target", "left_semi")
    parents = known.groupBy("source").agg(F.max_by("target", "labels").alias("target"))
    edges = links.unionByName(parents).where("source <> target and source <> '' and target <> ''")
    return edges.groupBy("source", "target").agg(F.count("*").alias("links"))


def host_ranks(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """(host, trust, distrust) for every host of ``seeds`` and ``edges``.

    ``seeds`` has the weight of each host as a start of trust and of distrust;
    each kind is scaled to a sum of one.
    """
    share = lambda end: F.col("links") / F.col(f"{end}_links")
    out = edges.groupBy("source").agg(F.sum("links").alias("source_links"))
    into = edges.groupBy("target").agg(F.sum("links").alias("target_links"))
    edges = edges.join(out, "source").join(into, "target")
    none = F.lit(0.0)
    flows = edges.select(F.col("source").alias("host"), F.col("target").alias("to"), share("source").alias("t"), none.alias("d"))
    flows = flows.unionByName(
        edges.select(F.col("target").alias("host"), F.col("source").alias("to"), none.alias("t"), share("target").alias("d"))
    )
    flows = stored(flows.groupBy("host", "to").agg(F.sum("t").alias("t"), F.sum("d").alias("d")), "flows")

    trusted, blocked = (float(x or 1) or 1.0 for x in seeds.agg(F.sum("trust"), F.sum("distrust")).first())
    hosts = flows.select(F.col("to").alias("host")).distinct().join(seeds, "host", "full")
    start = hosts.select(
        "host", (F.coalesce("trust", none) / trusted).alias("trust"), (F.coalesce("distrust", none) / blocked).alias("distrust")
    )
    # What each host starts with moves on, weaker with every link, until too little is left anywhere.
    seeded = seeds.agg(F.count(F.when(F.col("trust") > 0, 1)), F.count(F.when(F.col("distrust") > 0, 1))).first()
    least_trust, least_distrust = (SMALLEST / max(n, 1) for n in seeded)
    moving = stored(start.select("host", *(((1 - DAMPING) * F.col(kind)).alias(kind) for kind in ("trust", "distrust"))), "ranks")
    gathered = [moving]
    while not moving.isEmpty() and not flows.isEmpty():
        passed = moving.join(flows, "host").groupBy(F.col("to").alias("host")).agg(
            (DAMPING * F.sum(F.col("trust") * F.col("t"))).alias("trust"), (DAMPING * F.sum(F.col("distrust") * F.col("d"))).alias("distrust")
        )
        kept = lambda kind, least: F.when(F.col(kind) >= least, F.col(kind)).otherwise(0.0).alias(kind)
        passed = passed.select("host", kept("trust", least_trust), kept("distrust", least_distrust))
        moving = stored(passed.where("trust > 0 or distrust > 0"), "ranks")
        gathered.append(moving)
        if len(gathered) == ROUNDS_PER_SUM:
            gathered = [stored(_summed(gathered), "ranks")]
    return _summed(gathered)


def _summed(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    max_distrust: float = MAX_DISTRUST,
) -> DataFrame:
    """Each page's host, path, the rule that fits, and the verdict ``allow`` or ``block``.

    Every row gives one row.  A URL that is null or has no ``://`` has an empty
    host and path; such pages are allowed, like those of hosts the graph says
    nothing against.
    """
    judged = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "by_rule": verdict})
    is_rule = lambda verdict: F.sum(F.when(F.col("by_rule") == verdict, 1.0).otherwise(0.0))
    seeds = judged.where("host <> ''").groupBy("host").agg(is_rule("allow").alias("trust"), is_rule("block").alias("distrust"))
    ranks = host_ranks(seeds, host_edges(pages.select(url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))))
    by_host = F.when(F.col("distrust") > max_distrust * F.col("trust"), "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        id_col, "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict"), "trust", "distrust"
    )
