"""Judge URLs by host and path rules.

Every URL is expanded into the host-suffix and path-prefix expressions that a
rule could name, the expressions meet the rules in an equi-join on a short
hash prefix, and full digests settle which rules really match.  Everything
runs on built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH_PREFIX_HEX_DIGITS = 8


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def judge_urls(
    urls: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    default_verdict: str = "allow",
) -> DataFrame:
    """Give each URL the verdict of the longest rule that fits it.

    ``rules`` has the columns host, path and verdict.  A rule fits its host and
    every subdomain, for paths that start with the rule's path.  The longest
    rule text (host and path together) wins; among equally long ones the one
    naming more host labels, and ``block`` before ``allow``.

    Returns one row per input row: the id column, host, path, rule (null where
    none fits) and verdict.  A null URL or one without ``://`` has an empty
    host and path and gets ``default_verdict``.  Null ids, repeated rows and an
    empty rule table are fine; rules with a null field are ignored, and other
    input columns are not passed on.
    """
    rule_list = (
        rules.select(ascii_lower(F.col("host")).alias("host"), "path", "verdict")
        .dropna()
        .distinct()
        .withColumns(
            {
                "labels": F.size(F.split("host", r"\.")),
                "rule": F.concat("host", "path"),
                "digest": F.sha2(F.concat("host", "path"), 256),
            }
        )
    )
    # A URL needs only the expressions whose shape some rule has; no rule list
    # has more shapes than rules, and a URL has no shape longer than itself.
    shapes = [
        (r.labels, r.size)
        for r in rule_list.select("labels", F.length("path").alias("size")).distinct().collect()
    ]
    shape_array = F.from_json(
        F.lit(str([{"labels": a, "size": b} for a, b in sorted(shapes)]).replace("'", '"')),
        "array<struct<labels:int,size:int>>",
    )
    parts = urls.select(
        F.col(id_column).alias("_id"),
        url_host(F.col(url_column)).alias("host"),
        url_path(F.col(url_column)).alias("path"),
    ).fillna("", ["host", "path"])
    own_shapes = F.filter(
        shape_array,
        lambda s: (s["labels"] <= F.size(F.split("host", r"\."))) & (s["size"] <= F.length("path")),
    )
    expression = F.concat(
        F.expr("substring_index(host, '.', -shape.labels)"), F.expr("substring(path, 1, shape.size)")
    )
    expressions = parts.select("*", F.posexplode_outer(own_shapes).alias("at", "shape")).select(
        "_id", "host", "path", "at", F.sha2(expression, 256).alias("digest")
    )
    by_prefix = rule_list.groupBy(_short(F.col("digest")).alias("prefix")).agg(
        F.collect_list(
            F.struct(
                F.length("rule").alias("length"),
                "labels",
                (F.col("verdict") == "block").alias("blocks"),
                "rule",
                "verdict",
                "digest",
            )
        ).alias("candidates")
    )
    confirmed = F.array_max(F.filter("candidates", lambda c: c["digest"] == F.col("digest")))
    return (
        expressions.withColumn("prefix", _short(F.col("digest")))
        .join(by_prefix, "prefix", "left")
        # Equal rows share a result, so they are counted and written out again.
        .groupBy("_id", "host", "path")
        .agg(
            F.max(confirmed).alias("best"),
            F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, 1).otherwise(0)).alias("copies"),
        )
        .select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(
            F.col("_id").alias(id_column),
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default_verdict)).alias("verdict"),
        )
    )


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, HASH_PREFIX_HEX_DIGITS)
