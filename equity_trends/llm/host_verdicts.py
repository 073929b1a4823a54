"""Allowing or blocking web pages by rules and, where none fits, by the company their host keeps.

1. Rules name a host and the start of a path.  Of those that fit a page, the
   longest decides.
2. Hosts are the vertices of a graph.  Its edges are the links in the pages, and
   one each way between a host and the domain directly above it.  Each edge of
   a host carries an equal share of its rank.
3. Trust starts at the hosts of allowed pages, each weighing the share of its
   pages that the rules allow, and follows the links: what a good host links to
   is likely good.  Distrust starts at the hosts of blocked pages and follows
   them backwards: what links to bad hosts is likely bad.  Both are personalised
   PageRank with ``DAMPING``; ``STEPS`` steps leave an error below 1 in 10,000.
4. Pages without a rule are blocked where distrust makes up more than
   ``BLOCK_ABOVE`` of the host's rank, and allowed otherwise, also where
   nothing is known.

Everything after the first reading works on one row per host or edge.

Edge cases: a null url, or one without ``://``, has an empty host and path, fits
no rule and is allowed.  Null html has no links.  Rows that repeat a page are
judged each.  Without pages the result is empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.session import stored
from equity_trends.sources.tables import table_path

DAMPING = 0.6
STEPS = 18
STORED_EVERY = 6
BLOCK_ABOVE = 0.5
ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"://([^/?#]*)([^?#]*)"
# A link to another host: http://..., https://... or //...
LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict on the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def host_and_path(url: str = "url") -> list[Column]:
    """The host, in lower case, and the path of a URL; empty where there is none."""
    part = lambda n: F.coalesce(F.regexp_extract(url, URL, n), F.lit(""))
    return [F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path")]


def longest_fit(rules: tuple[Rule, ...], value: str) -> Column:
    """Text or verdict (``value``) of the longest rule that fits host and path, else null."""
    longest = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    fits = [(r.fits(F.col("host"), F.col("path")), F.lit(str(r) if value == "rule" else r.verdict)) for r in longest]
    return F.coalesce(F.lit(None).cast("string"), *[F.when(fit, found) for fit, found in fits]).alias(value)


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links (source, target) between the hosts of ``pages`` (host, html) and to the domains above."""
    linked = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    links = linked.select(F.col("host").alias("source"), F.translate("target", UPPER, LOWER).alias("target"))
    hosts = links.select(F.explode(F.array("source", "target")).alias("host")).unionByName(pages.select("host")).distinct()
    above = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("above")
    owned = hosts.select("host", above).where("above != ''")
    up, down = owned.toDF("source", "target"), owned.toDF("target", "source")
    edges = reduce(DataFrame.unionByName, [links, up, down])
    return edges.where("source != '' AND target != '' AND source != target").distinct()


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """Personalised PageRank of trust and distrust.

    ``edges`` has source and target, ``seeds`` host, trust and distrust.
    Returns host, trust and distrust for every host that either reaches.
    """
    ways = [("trust", "source", "target"), ("distrust", "target", "source")]
    moves = []
    for kind, start, end in ways:
        degree = edges.groupBy(start).agg(F.count("*").alias("degree"))
        move = edges.join(degree, start)
        moves.append(move.select(F.lit(kind).alias("kind"), F.col(start).alias("host"), F.col(end).alias("to"), "degree"))
    moves = stored(moves[0].unionByName(moves[1]), "host-moves")
    start = reduce(
        DataFrame.unionByName,
        [seeds.where(F.col(k) > 0).select(F.lit(k).alias("kind"), "host", F.col(k).alias("rank")) for k, _, _ in ways],
    )
    start = stored(start, "host-seeds")
    given = start.withColumn("rank", F.col("rank") * (1 - damping))
    ranks = given
    for step in range(1, steps + 1):
        sent = moves.join(ranks, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("rank") * damping / F.col("degree")).alias("rank")
        )
        ranks = given.unionByName(sent).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % STORED_EVERY == 0:
            ranks = stored(ranks, "host-ranks")
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, block_above: float = BLOCK_ABOVE) -> DataFrame:
    """A verdict on each of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule (the one that decided, else null),
    verdict, and the trust and distrust of the host.
    """
    parsed = pages.select("page_id", *host_and_path(), "html")
    judged = parsed.select("*", longest_fit(rules, "rule"), longest_fit(rules, "verdict"))
    share = lambda verdict: F.avg((F.coalesce("verdict", F.lit("")) == verdict).cast("double"))
    seeds = judged.groupBy("host").agg(share(ALLOW).alias("trust"), share(BLOCK).alias("distrust"))
    ranks = spread(stored(host_edges(parsed), "host-edges"), seeds)
    found = judged.drop("html").join(ranks, "host", "left").fillna(0.0, ["trust", "distrust"])
    share_of_bad = F.col("distrust") / F.nullif(F.col("trust") + F.col("distrust"), F.lit(0.0))
    bad = F.round(share_of_bad, 6) > block_above  # rounded, as sums differ in their last digits with the order of rows
    verdict = F.coalesce("verdict", F.when(bad, BLOCK).otherwise(ALLOW)).alias("verdict")
    return found.select("page_id", "host", "path", "rule", verdict, "trust", "distrust")


def run_host_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all pages; columns as ``judge_pages``."""
    return judge_pages(spark.read.parquet(table_path(root, "pages")))
