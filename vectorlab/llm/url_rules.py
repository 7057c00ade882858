"""Judge urls by allow and block rules with a sort-merge range join.

A rule names a host, with all its subdomains, and the start of a path. With the host's
labels reversed, everything that a rule fits has keys that start with the rule's key, so
each rule is an interval of the sorted keys and intervals nest or lie apart. One sorted
sweep over rules and urls hands every url the stack of nested rules that opened last; the
longest that still holds the url decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Between the labels of a reversed host, and between host and path.
_LABEL, _PATH = "\x01", "\x02"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: str | Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_labels(host: str | Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each distinct rule's key with all rules that hold it, itself included, shortest first."""
    keyed = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    keyed = keyed.withColumn("rule", F.concat("host", "path"))
    inner = keyed.select(
        "host", F.col("path").alias("inner"),
        F.explode(F.sequence(F.lit(0), F.length("path"))).alias("size"),
    ).withColumn("path", F.expr("left(inner, size)"))
    host_key = F.array_join(_reversed_labels("host"), _LABEL).alias("host_key")
    holds = F.struct(F.length("path").alias("size"), "path", host_key, "rule", "verdict")
    stacks = inner.join(keyed, ["host", "path"]).groupBy("host", "inner")
    key = F.concat(host_key, F.lit(_PATH), "inner")
    return stacks.agg(F.sort_array(F.collect_list(holds)).alias("stack")).select(key.alias("key"), "stack")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the url's path starts with the rule's; the longest rule wins, of equally
    long ones that with the longer host. Of contradicting copies of a rule the
    alphabetically last verdict holds, so ``block`` wins over ``allow``. Returns ``page_id,
    host, path, rule, verdict``, one row per input row; a url that no rule fits, a null and
    a text without ``://`` have a null rule and the ``default`` verdict.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id",
        url_host("url").alias("host"), url_path("url").alias("path"),
    )
    # A host takes part once for each parent domain that a rule can name.
    labels = urls.withColumn("labels", _reversed_labels("host"))
    depth = F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(deepest))))
    parents = labels.withColumn("depth", depth)
    own = F.concat(F.array_join(F.slice("labels", 1, F.col("depth")), _LABEL), F.lit(_PATH), "path")
    events = parents.select("row", "page_id", "host", "path", own.alias("key")).unionByName(
        _rule_stacks(rules), allowMissingColumns=True
    )

    # Ties of one busy url are spread by their row; a rule's null row sorts before them.
    # The checkpoint fixes which part of the order each row is in.
    dealt = events.repartitionByRange("key", "row").withColumn("part", F.spark_partition_id()).checkpoint()
    opened = dealt.where("stack is not null").groupBy("part").agg(F.max_by("stack", "key").alias("last"))
    parts = dealt.select("part").distinct().join(opened, "part", "left")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    carried = parts.select("part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    swept = dealt.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("row is not null")
    active = swept.join(F.broadcast(carried), "part").withColumn("stack", F.coalesce("stack", "carried"))

    # The stack may have opened for another host: its rule's key must start this one.
    host = F.substring_index("key", _PATH, 1)
    fits = lambda r: (r["host_key"] == host) & F.startswith("path", r["path"])
    longest = F.try_element_at(F.filter("stack", fits), F.lit(-1))
    found = active.withColumn("found", longest).groupBy("row").agg(
        F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"),
        F.max(
            F.when(
                F.col("found").isNotNull(),
                F.struct(F.length("found.rule"), -F.col("found.size"), "found.rule", "found.verdict"),
            )
        ).alias("best"),
    )
    return found.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the standing rules on the url of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
