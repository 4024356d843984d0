"""Judge web pages by URL rules and by their hosts' place in the link graph.

Hosts are trusted where rules allow most of their pages, and distrusted where
rules block most of them; a few blocked pages say nothing about a large host.  Trust flows along links, since good hosts link to good hosts;
distrust flows against them, since hosts that link to bad ones are suspect.
Both are personalised PageRanks over the same host edges.  A page without a
rule gets the verdict of its host: block if the host's distrust outweighs its
trust, else allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import stored
from loadgate.sources.tables import read_table

#: (host, path, verdict): a rule fits the host and its subdomains where the
#: url's path starts with the rule's.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DAMPING = 0.85
#: The ranks, which sum to one, stop when a round moves less than this.
TOLERANCE = 0.001
#: The share of distrust in a host's rank beyond which its pages are blocked.
THRESHOLD = 0.5
#: The share of a host's pages beyond which their verdict makes it a seed.
SEED_SHARE = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def with_rules(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add host, path, and the rule and its verdict; the longest rule wins, and
    of equally long ones the first.  Where none fits, both are null."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    located = pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER),
            "path": F.regexp_extract(url, parts, 2),
        }
    )
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        of_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        answer = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(of_host & F.col("path").startswith(path), answer).otherwise(found)
    return located.withColumn("found", found).select("*", "found.rule", "found.verdict").drop("found")


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts: ``source`` and ``target``."""
    links = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))
    return (
        pages.select(F.col("host").alias("source"), F.explode(links).alias("target"))
        .withColumn("target", F.translate("target", _UPPER, _LOWER))
        .where("source <> target and source <> ''")
        .distinct()
    )


def seed_hosts(pages: DataFrame) -> DataFrame:
    """The hosts that start with trust or distrust, as ``host_ranks`` takes them:
    those with the same verdict by rules on most of their pages."""
    judged = pages.groupBy("host").agg(
        F.count("*").alias("n_pages"),
        F.count_if(F.col("verdict") == "allow").alias("trust"),
        F.count_if(F.col("verdict") == "block").alias("distrust"),
    )
    weighed = judged.unpivot(["host", "n_pages"], ["trust", "distrust"], "flow", "weight")
    return weighed.where(F.col("weight") > SEED_SHARE * F.col("n_pages")).select("flow", "host", "weight")


def host_ranks(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRanks: ``flow`` (trust or distrust), host and rank.

    ``seeds`` has flow, host and weight.  Rank that reaches a host without
    further links returns to nobody, so it fades rather than favouring anyone.
    """
    total = seeds.groupBy("flow").agg(F.sum("weight").alias("total"))
    start = stored(seeds.join(total, "flow").select("flow", "host", (F.col("weight") / F.col("total")).alias("rank")))
    directed = edges.select(F.lit("trust").alias("flow"), F.col("source").alias("host"), F.col("target").alias("to")).unionByName(
        edges.select(F.lit("distrust").alias("flow"), F.col("target").alias("host"), F.col("source").alias("to"))
    )
    degrees = directed.groupBy("flow", "host").agg(F.count("*").alias("degree"))
    steps = stored(directed.join(degrees, ["flow", "host"]))
    ranks = start
    if steps.isEmpty():
        return ranks
    while True:
        moved = ranks.join(steps, ["flow", "host"]).select(
            "flow", F.col("to").alias("host"), (F.col("rank") * DAMPING / F.col("degree")).alias("rank")
        )
        seeded = start.withColumn("rank", F.col("rank") * (1 - DAMPING))
        new = moved.unionByName(seeded).groupBy("flow", "host").agg(F.sum("rank").alias("rank"))
        old = ranks.withColumnRenamed("rank", "old")
        compared = stored(new.join(old, ["flow", "host"], "full").na.fill(0.0, ["rank", "old"]))
        change = compared.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0] or 0.0
        ranks = compared.drop("old")
        if change < TOLERANCE:
            return ranks


def judge(pages: DataFrame, rules=RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, and the host's trust
    and distrust.  Without a url, or in a host that no link or rule reaches,
    a page is allowed.  Other columns are ignored, repeated rows judged alike."""
    ruled = with_rules(pages.select("page_id", "url", "html"), rules)
    narrow = stored(ruled.drop("url", "html"))

    def part(name: str):
        return F.sum(F.when(F.col("flow") == name, F.col("rank")).otherwise(0.0)).alias(name)

    hosts = host_ranks(seed_hosts(narrow), host_edges(ruled)).groupBy("host").agg(part("trust"), part("distrust"))
    suspect = F.col("distrust") > THRESHOLD * (F.col("trust") + F.col("distrust"))
    return (
        narrow.join(hosts, "host", "left")
        .na.fill(0.0, ["trust", "distrust"])
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
            "trust",
            "distrust",
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the whole ``pages`` table; see ``judge``."""
    return judge(read_table(spark, tables_dir, "pages"))
