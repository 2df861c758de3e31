"""URL filters by dated lists: each capture is judged by the entries in force when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


SALTS = 16


def host_of(url: Column) -> Column:
    """Host of an absolute URL in lower case, without user, port and final dot; NULL if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.regexp_replace(F.lower(host), r"\.+$", "")
    return F.when(F.length(host) > 0, host)


def path_of(url: Column) -> Column:
    """Path of an absolute URL without query, fragment and final slashes, as written."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.regexp_replace(path, "/+$", "")


def spread_join(many: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key`` in which the rows of ``many`` that share a key go to several tasks."""
    salted = many.withColumn("_salt", F.pmod(F.xxhash64(*many.columns), F.lit(SALTS)))
    copies = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<bigint>")))
    return salted.join(copies, [key, "_salt"]).drop("_salt")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``value``, ``since`` and ``until`` (NULL: still in force) from dated entries.

    ``entries``: ``list``, ``value``, ``dated`` and ``listed`` (true: added, false: removed). An
    entry holds from its date to the next change of the same value in the same list. Of entries
    with the same date a removal wins. Entries with a NULL field are left out. A value is a host,
    or a host with a path; upper and lower case are equal in the host only.
    """
    host, path = F.substring_index("value", "/", 1), F.regexp_extract("value", "^[^/]*(/.*?)/*$", 1)
    value = F.concat(F.lower(host), path)
    clean = entries.select("list", value.alias("value"), "dated", "listed").dropna()
    days = clean.groupBy("list", "value", "dated").agg(F.min("listed").alias("listed"))
    order = W.partitionBy("list", "value").orderBy("dated")
    changes = (days.withColumn("before", F.lag("listed").over(order))
               .where(~F.col("listed").eqNullSafe(F.col("before"))))
    return (changes.withColumn("until", F.lead("dated").over(order)).where("listed")
            .select("list", "value", F.col("dated").alias("since"), "until"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """``id_col``, ``host``, ``lists`` (sorted; empty if none) and ``blocked`` per capture.

    An entry covers its host and the hosts below it; with a path, there only that page and what
    lies below it. Intervals of a value do not overlap, so a capture meets at most one for each list
    and value: an as-of join. Captures without a host or time match nothing. Captures that repeat an
    id share their lists. Addresses and times are joined once each, however many captures have them,
    and only those whose host, or one above it, has an entry.
    """
    rows = captures.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                           path_of(F.col(url_col)).alias("path"), F.col(time_col).alias("at"))
    intervals = validity_intervals(entries)
    sites = intervals.select(F.substring_index("value", "/", 1).alias("site")).distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = rows.select("host").dropna().distinct().select("host", F.explode(parents).alias("site"))
    listed = spread_join(hosts, sites, "site").groupBy("host").agg(F.collect_set("site").alias("sites"))
    steps = F.split("path", "/")  # the first is empty: the host alone
    prefixes = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    asked = (spread_join(rows.select("host", "path", "at").dropna().distinct(), listed, "host")
             .select("host", "path", "at", F.explode("sites").alias("site"), prefixes.alias("prefixes"))
             .select("host", "path", "at", F.explode(F.transform("prefixes", lambda p: F.concat("site", p))).alias("value")))
    found = (spread_join(asked, intervals, "value")
             .where((F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
             .groupBy("host", "path", "at").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return (rows.join(found, ["host", "path", "at"], "left")
            .select(F.col("id").alias(id_col), "host", lists.alias("lists"), (F.size(lists) > 0).alias("blocked")))
