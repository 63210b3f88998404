"""URL filtering by explicit rules and by the reputation of hosts.

Reputation is an empirical-Bayes estimate: labelled page outcomes of a host are
shrunk towards its registered domain, those of the domain towards its public
suffix, and those of the suffix towards the whole crawl. Each level's beta prior
has the mean of the level above and a strength fitted to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.common import ascii_lower, store

# Address prefixes with their verdicts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Suffixes of two parts under which domains are registered.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.in", "co.nz", "co.za")
# A host is blocked when its share of bad pages is above MOST_BAD with this many standard deviations to spare.
MOST_BAD, DEVIATIONS = 0.5, 1.645
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a parent of it and whose path starts this path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _parents(host: Column) -> dict[str, Column]:
    parts = F.split(host, r"\.")
    last_two = F.array_join(F.slice(parts, -2, 2), ".")
    deep = last_two.isin(*TWO_PART_SUFFIXES)
    many = F.size(parts)
    return {
        "suffix": F.when(deep & (many >= 2), last_two).otherwise(F.element_at(parts, -1)),
        "domain": F.when(deep & (many >= 3), F.array_join(F.slice(parts, -3, 3), "."))
        .when(many >= 2, last_two).otherwise(host),
    }


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host from rows of ``host`` and ``bad`` (0 or 1; null: no label).

    Returns host, domain, suffix, pages, bad_pages, mean and low, the lower posterior
    bound. Hosts without labels get their domain's estimate. An empty table gives an empty one.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("bad_pages"))
    hosts = store(hosts.withColumns(_parents(F.col("host"))), "host-outcomes")
    total = hosts.agg(F.sum("pages"), F.sum("bad_pages")).first()
    # One bad and one good page are added, so that no prior mean is 0 or 1.
    above, key = F.lit(((total[1] or 0) + 1) / ((total[0] or 0) + 2)), None
    known = hosts
    for level in LEVELS:
        sums = known.groupBy(level, *([key] if key else [])).agg(
            F.sum("pages").alias("n"), F.sum("bad_pages").alias("k"), F.first(above).alias("prior"))
        strength = _prior_strength(sums)
        post_a = F.col("k") + F.col("prior") * strength
        post_n = F.col("n") + F.lit(strength)
        sums = sums.select(
            level, (post_a / post_n).alias(f"{level}_mean"), post_n.alias(f"{level}_weight"))
        known = known.join(sums, level)
        above, key = F.col(f"{level}_mean"), level
    mean, weight = F.col("host_mean"), F.col("host_weight")
    low = mean - DEVIATIONS * F.sqrt(mean * (1 - mean) / (weight + 1))
    return known.select("host", "domain", "suffix", "pages", "bad_pages", mean.alias("mean"), low.alias("low"))


def _prior_strength(sums: DataFrame, least: float = 1.0, most: float = 1000.0) -> float:
    """Pseudo-pages of the beta prior, by the method of moments over groups with at least two labels.

    The spread between groups beyond what chance gives is what the prior must allow for.
    """
    p, n = F.col("prior"), F.col("n")
    seen = sums.where(n >= 2)
    row = seen.agg(
        F.sum((F.col("k") - n * p) * (F.col("k") - n * p)).alias("spread"),
        F.sum(n * p * (1 - p)).alias("chance"),
        F.sum(n * (n - 1) * p * (1 - p)).alias("room"),
    ).first()
    if not row["room"]:
        return most
    correlation = (row["spread"] - row["chance"]) / row["room"]
    return min(most, max(least, 1 / correlation - 1)) if correlation > 0 else most


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Per page: host, path, the rule that fits and a verdict, ``allow`` or ``block``.

    ``outcomes`` has ``page_id`` and ``bad`` (0 or 1, or null); of several for one page, any bad one
    counts. A page that no rule fits is judged by its host's reputation. Pages without a host
    (a null url, or none with ``://``) share the empty host. Repeated rows stay.
    """
    rules = RULES if rules is None else rules
    seen = pages.select("page_id", "url").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    labels = outcomes.where(F.col("page_id").isNotNull()).groupBy("page_id").agg(F.max("bad").alias("bad"))
    reputation = host_reputation(seen.select("page_id", "host").join(labels, "page_id", "left"))
    reputation = store(reputation.select("host", F.col("mean").alias("bad_share"), "low"), "host-reputation")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*[F.lit(x) for r in rules.items() for x in r])[F.col("rule")] if rules else F.lit(None)
    by_host = F.when(F.col("low") > MOST_BAD, "block").otherwise("allow")
    return (
        seen.withColumn("rule", rule)
        .join(reputation, "host", "left")
        .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "bad_share")
    )


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge every crawled page's address; a labelled page is bad when its quality is low or it is toxic."""
    root = root.rstrip("/")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))
