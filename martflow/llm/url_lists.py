"""Captures judged by the URL lists in force when they were fetched.

List changes become intervals in which an entry was valid. An entry names a
domain with all below it (`example.com`) or a folder of a site
(`example.com/ads/`). Each capture looks up its own domains and folders as of
its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Intervals are cut into periods of this many days, so a site's captures spread over many join keys.
PERIOD_DAYS = 30
_DAY = 86400


def host(url: Column) -> Column:
    """Lower-case host without user, port or final dot; empty where there is none."""
    found = F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1)
    return F.regexp_replace(found, r"\.+$", "")


def lookup_keys(url: Column) -> Column:
    """Entries that would match: the host, each domain above it, and each folder on the way to the page."""
    site = host(url)
    labels = F.split(site, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"//[^/?#]*(/[^?#]*)/", 1)
    folders = F.split(path, "/")
    below = F.transform(F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat(site, F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")))
    return F.when(site == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, below)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, entry, valid_from, valid_to) from changes (list, entry, listed, changed_at).

    valid_to is null while the entry stands. Where one moment has both an
    addition and a removal, the removal holds. Changes with a null are skipped.
    """
    # Sites are the same in any case, folders are not.
    entry = F.concat(F.lower(F.regexp_extract("entry", "^[^/]*", 0)), F.regexp_extract("entry", "(?s)/.*", 0))
    dated = (changes.select("list", entry.alias("entry"), "listed", "changed_at").dropna()
             .groupBy("list", "entry", "changed_at").agg(F.min("listed").alias("listed")))
    history = Window.partitionBy("list", "entry").orderBy("changed_at")
    turned = (dated.withColumn("before", F.lag("listed", 1, False).over(history)).filter("listed <> before"))
    return (turned.withColumn("valid_to", F.lead("changed_at").over(history)).filter("listed")
            .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def _period(moment: Column) -> Column:
    return F.floor(F.unix_seconds(moment) / (_DAY * PERIOD_DAYS))


def listed_captures(captures: DataFrame, changes: DataFrame, page_id: str = "page_id", url: str = "url",
                    fetched_at: str = "fetched_at") -> DataFrame:
    """(page_id, fetched_at, host, blocked, lists) for every capture.

    `lists` names, in order, the lists with an entry for the capture at its
    fetch time: from the moment it was added until just before its removal.
    Captures without a URL or a fetch time match nothing. Repeated rows of one id, URL and time
    count once.
    """
    pages = captures.select(F.col(page_id).alias("page"), F.col(url).alias("url"), F.col(fetched_at).alias("at")).distinct()
    first, last = pages.agg(F.min(_period(F.col("at"))), F.max(_period(F.col("at")))).first()
    first, last = (0, -1) if first is None else (first, last)
    begin = F.greatest(_period(F.col("valid_from")), F.lit(first))
    end = F.least(F.coalesce(_period(F.col("valid_to")), F.lit(last)), F.lit(last))
    entries = (validity_intervals(changes).withColumns({"begin": begin, "end": end}).filter("begin <= end")
               .select("list", F.col("entry").alias("key"), "valid_from", "valid_to", F.explode(F.sequence("begin", "end")).alias("period")))
    asked = pages.select("page", "url", "at", _period(F.col("at")).alias("asked"), F.explode_outer(lookup_keys(F.col("url"))).alias("asked_key"))
    matches = ((F.col("asked_key") == F.col("key")) & (F.col("asked") == F.col("period")) & (F.col("valid_from") <= F.col("at"))
               & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    return (asked.join(entries, matches, "left").groupBy("page", "url", "at").agg(F.sort_array(F.collect_set("list")).alias("lists"))
            .select(F.col("page").alias(page_id), F.col("at").alias(fetched_at), host(F.col("url")).alias("host"),
                    (F.size("lists") > 0).alias("blocked"), "lists"))
