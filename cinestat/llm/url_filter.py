"""Allow and block rules for URLs: Bloom filter first, exact join after.

A rule is a host and the beginning of a path.  A URL's candidate rules are
its host's suffixes joined with its path's beginnings, in the shapes (number
of host labels, path length) that the rule list has.  A Bloom filter drops
almost all candidates; an exact hash join removes its false hits.  All of it
is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.llm.bloom import bloom_filter, might_contain
from cinestat.llm.common import lower_ascii

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    ``rules`` has host, path and verdict.  A rule fits its host and all its
    subdomains where the URL's path starts with the rule's path; the longest
    fitting rule wins (of equal rules the one whose verdict sorts last, so
    ``block``).  Without a fitting rule the verdict is ``default`` and the
    rule NULL, which is also the result for NULL URLs and URLs without
    ``://``.  Rules with a NULL field or an empty host fit nothing.
    """
    keyed = (
        rules.where((F.col("host") != "") & F.col("path").isNotNull() & F.col("verdict").isNotNull())
        .select(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
        .groupBy("rule_host", "rule_path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
    )
    words = bloom_filter(keyed, "rule")
    labels, length = F.size(F.split("rule_host", r"\.")), F.length("rule_path")
    shapes = keyed.select(F.struct(labels.alias("labels"), length.alias("length")).alias("shape")).agg(F.collect_set("shape").alias("shapes")).scalar()

    judged = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    n_labels = F.size(F.split("host", r"\."))
    key = F.concat(F.call_function("substring_index", "host", F.lit("."), -F.col("shape.labels")), F.substring("path", F.lit(1), F.col("shape.length")))
    hits = (
        judged.where(F.col("host") != "")
        .select("host", "path", F.explode(shapes).alias("shape"))
        .where((F.col("shape.labels") <= n_labels) & (F.col("shape.length") <= F.length("path")))
        .select("host", "path", key.alias("rule"))
        .where(might_contain(words, F.col("rule")))
        .distinct()
        .join(keyed.select("rule", "verdict"), "rule")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best"))
    )
    return judged.join(hits, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
