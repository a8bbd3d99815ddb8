"""Filtering web captures by dated lists of hosts and addresses.

A list changes over time: an entry is added on one day and may be removed on
another.  Its dated changes become intervals in which it is valid, and each
capture is judged by the entries that were valid when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliokit.llm.storage import free_name, join_small, saved


def validity(changes: DataFrame) -> DataFrame:
    """Intervals in which each entry is listed, from its dated changes.

    `changes` has `entry` (a host, or a host with the start of a path), `listed`
    (true: added, false: removed) and `changed_at`.  Of changes at the same time
    an addition counts.  Rows with a null are left out.  An entry has one row
    with an array of `since` and `until` (null: still listed).
    """
    clean = changes.where("entry IS NOT NULL AND listed IS NOT NULL AND changed_at IS NOT NULL").groupBy(
        F.regexp_replace(F.lower(F.trim("entry")), "/+$", "").alias("entry"), "changed_at").agg(
            F.max("listed").alias("listed"))
    by_time = Window.partitionBy("entry").orderBy("changed_at")
    return clean.where("entry != ''").withColumn("until", F.lead("changed_at").over(by_time)).where("listed").groupBy(
        "entry").agg(F.collect_list(F.struct(F.col("changed_at").alias("since"), "until")).alias("valid"))


def covering_entries(url: Column) -> Column:
    """All entries that would cover an address: its host, the domains above that,
    and the host with each start of the path.  Empty for what is no web address."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"[?#].*$", "")
    rest = F.regexp_extract(plain, r"^https?://(?:[^/@]*@)?(.+)$", 1)
    host = F.regexp_replace(F.substring_index(rest, "/", 1), r":\d*$", "")
    labels, folders = F.split(host, r"\."), F.filter(F.split(rest, "/+"), lambda x, i: (i > 0) & (x != ""))
    starts = lambda parts: F.sequence(F.lit(1), F.size(parts))
    domains = F.transform(starts(labels), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    paths = F.when(F.size(folders) > 0, F.transform(starts(folders), lambda n: F.concat_ws(
        "/", host, F.array_join(F.slice(folders, 1, n), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_union(domains, paths))


def judge(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `blocked` and `blocked_by`, the longest entry valid at fetch time, to captures.

    `captures` has `url` and `fetched_at`.  An entry is valid from its addition
    on and up to, but not at, its removal.  Captures without a time are judged
    by what is still listed.  All rows and columns stay.
    """
    entries = saved(validity(changes), "url-entries")
    row, key, hit = (free_name(captures, x) for x in ("capture", "entry_key", "hit"))
    asked = captures.withColumn(row, F.struct("url", "fetched_at"))
    keys = asked.select(row).distinct().withColumn(key, F.explode(covering_entries(F.col(row).url)))
    known = entries.select(F.col("entry").alias(key), "valid")
    time = F.col(row).fetched_at
    listed = F.exists("valid", lambda x: F.when(time.isNull(), x.until.isNull()).otherwise(
        (x.since <= time) & F.coalesce(time < x.until, F.lit(True))))
    hits = saved(join_small(keys, known, key).where(listed).groupBy(row).agg(
        F.max(F.struct(F.length(key).alias("n"), F.col(key).alias("entry"))).alias(hit)).select(
            F.struct(F.col(row).url.alias("url"), F.col(row).fetched_at.alias("at"), F.col(hit).entry.alias("entry")).alias(hit)),
        "url-hits")
    found = join_small(captures, hits, captures["url"].eqNullSafe(F.col(hit).url)
                       & captures["fetched_at"].eqNullSafe(F.col(hit)["at"]), "left")
    return found.select(*(captures[x] for x in captures.columns), F.col(hit).isNotNull().alias("blocked"),
                        F.col(hit).entry.alias("blocked_by"))
