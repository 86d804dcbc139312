"""Judge urls by host and path rules with a sort-merge range join.

A rule's canonical key is its host with the labels reversed, then its path; the
urls it fits are those whose key, taken at the rule's host level, starts with
it: an interval in sort order.  Rules and urls are sorted together and swept
once.  The sweep keeps the stack of nested rules that the last rule opened, and
a url pops those whose interval has ended.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.common import let, type_of

RULE_COLUMNS = "host string, path string, verdict string"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), AFTER_SCHEME, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), AFTER_SCHEME, 2)


def _key(labels: Column, path: Column) -> Column:
    # Neither a host nor a path holds a "#", so only rules of the very host level can be a key's prefix.
    return F.concat(F.array_join(labels, "."), F.lit("#"), path)


def nested_rules(rules: DataFrame) -> DataFrame:
    """``(key, stack)`` per rule: itself and all rules around it, the widest first.

    Of rules with the same host and path the one with the greater verdict counts.
    """
    keyed = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        _key(F.reverse(F.split("host", r"\.")), F.col("path")).alias("key"), F.length("path").alias("depth"),
        F.concat("host", "path").alias("rule"), "verdict")
    around = keyed.select("key", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("depth")), lambda n: F.left("key", F.length("key") - n))).alias("prefix"))
    wider = keyed.select(F.col("key").alias("prefix"), F.struct(
        F.length("rule").alias("length"), F.col("key").alias("opened"), "rule", "verdict").alias("entry"))
    return around.join(wider, "prefix").groupBy("key").agg(F.sort_array(F.collect_list("entry")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: ``host, path, rule, verdict``; the longest fitting rule wins.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all
    subdomains where the path starts with its own; of equally long ones the
    one for the narrower host wins.  A page that no rule fits has a null rule
    and the ``default`` verdict.

    Pages are dealt by a hash over many sweeps, each with a copy of the rules,
    so a host with any share of the pages is spread over all tasks.
    """
    sweeps = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1))).first()[0]
    opened = nested_rules(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("sweep"), "key", F.lit(0).alias("is_url"), "stack")

    urls = pages.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                        host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    labels = F.reverse(F.split("host", r"\."))
    keys = let(labels, lambda x: F.transform(F.sequence(F.lit(1), F.least(F.size(x), F.lit(levels))),
                                             lambda n: _key(F.slice(x, F.lit(1), n), F.col("path"))))
    probes = urls.select(F.pmod(F.xxhash64("id", "host", "path"), F.lit(sweeps)).cast("int").alias("sweep"),
                         F.explode(keys).alias("key"), F.lit(1).alias("is_url"), "id", "row", "host", "path")

    order = Window.partitionBy("sweep").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = probes.unionByName(opened, allowMissingColumns=True).withColumn(
        "stack", F.last("stack", ignorenulls=True).over(order)).where("is_url = 1")
    active = F.filter("stack", lambda entry: F.startswith(F.col("key"), entry["opened"]))
    best = swept.withColumn("top", F.try_element_at(active, F.lit(-1))).groupBy("sweep", "row", "id", "host", "path").agg(
        F.max(F.struct("top.length", F.length("top.opened").alias("narrow"), "top.rule", "top.verdict")).alias("top"))
    return best.select(F.col("id").cast(type_of(pages, id_column)).alias(id_column), "host", "path",
                       F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict"))
