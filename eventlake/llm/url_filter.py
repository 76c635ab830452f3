"""Decide for every crawled page whether its address was on a block list when it was fetched.

Method: temporal list join.  The dated entries of the lists become validity
intervals, and an as-of join looks up what was listed on the day of each fetch.
Lookups are reduced to distinct sites and days first, so a site that holds a
third of all pages costs no more than any other.  All of it is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)"
_PATH = r"^[^:/?#]+://[^/?#]*/([^?#]+)"


def site_of(url: Column, depth: int = 1) -> Column:
    """Host (lower case, no final dot) and the first ``depth`` path steps of an address; both empty where it has none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _HOST, 1)), r"\.+$", "")
    steps = F.slice(F.split(F.lower(F.regexp_extract(url, _PATH, 1)), "/"), 1, depth)
    return F.struct(host.alias("host"), F.regexp_replace(F.array_join(steps, "/"), "/+$", "").alias("path"))


def site_patterns(site: Column) -> Column:
    """List patterns that cover a site: its host and all parent domains, each also with every leading part of the path."""
    labels = F.split(site["host"], r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    steps = F.split(site["path"], "/")
    paths = F.transform(steps, lambda _, i: F.array_join(F.slice(steps, 1, i + 1), "/"))
    with_path = F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda path: F.concat_ws("/", host, path))))
    return F.when(site["path"] == "", hosts).otherwise(F.concat(hosts, with_path))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``category``, ``pattern``, ``since`` and ``until`` (exclusive, null while it lasts) for dated list entries.

    Entries have a category, a pattern, a day and ``listed``: true adds the pattern,
    false takes it off.  Each holds until the pattern's next entry; if a day has
    both, the pattern is listed.  Entries without a pattern, day or action are void.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), r"/+$", "")
    known = entries.select("category", pattern.alias("pattern"), F.col("day").cast("date").alias("since"), "listed")
    daily = known.where("pattern <> '' AND since IS NOT NULL AND listed IS NOT NULL").groupBy("category", "pattern", "since").agg(F.max("listed").alias("listed"))
    following = Window.partitionBy("category", "pattern").orderBy("since")
    return daily.withColumn("until", F.lead("since").over(following)).where("listed").drop("listed")


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Every capture with ``blocked`` and, if so, the ``rule``: the longest pattern in force, its category and first day.

    A pattern is a host, which covers its subdomains, or a host and the first steps of a path.
    Captures without a usable address or fetch time are not blocked; repeated
    captures stay.  The two new columns replace any of the same name.
    """
    intervals = validity_intervals(entries)
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    # Days are those of UTC, whatever the session's time zone.
    timed = captures.schema[fetched].dataType.typeName() == "timestamp"
    day = F.date_from_unix_date(F.floor(F.unix_seconds(fetched) / 86400).cast("int")) if timed else F.to_date(fetched)
    site = F.when(F.col(url).isNotNull(), site_of(F.col(url), depth))
    kept = F.struct(*[F.col(name) for name in captures.columns if name not in ("blocked", "rule")])
    keyed = captures.select(kept.alias("capture"), site.alias("_site"), day.alias("_day"))
    sites = keyed.where("_site.host <> '' AND _day IS NOT NULL").select("_site", "_day").distinct()
    covered = sites.select("_site", "_day", F.explode(site_patterns(F.col("_site"))).alias("pattern"))

    lists = intervals.select("category", "pattern").distinct()
    lookups = covered.select("pattern", F.col("_day").alias("day")).distinct().join(lists, "pattern")
    starts = intervals.select("pattern", "category", F.col("since").alias("day"), F.struct("since", "until").alias("interval"))
    both = starts.unionByName(lookups.withColumn("interval", F.lit(None)), allowMissingColumns=True)
    # Rows of a pattern: its intervals and the days on which it is looked up, one each.
    upto = Window.partitionBy("category", "pattern").orderBy("day", F.col("interval").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = both.withColumn("latest", F.last("interval", ignorenulls=True).over(upto)).where("interval IS NULL")
    active = latest.where("latest IS NOT NULL AND (latest.until IS NULL OR day < latest.until)")

    rule = F.struct("pattern", "category", F.col("latest.since").alias("since"))
    matched = covered.join(active.withColumnRenamed("day", "_day"), ["pattern", "_day"])
    verdicts = matched.groupBy("_site", "_day").agg(F.max_by(rule, F.struct(F.length("pattern"), "pattern", "category")).alias("rule"))
    return keyed.join(verdicts, ["_site", "_day"], "left").select("capture.*", "rule", F.col("rule").isNotNull().alias("blocked"))
