"""Filtering captured URLs by domain lists as they were when the page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.llm.tables import written


# What precedes a URL's user, host and port, and these.
AUTHORITY = r"^(?i:https?:[/\\]*|(?:[a-z][a-z0-9+.-]*:)?//)([^/\\?#]*)"


def _domain(name: Column) -> Column:
    """A host or domain in lower case, without outer dots and spaces, and with international names in their ASCII form."""
    name = F.lower(F.btrim(name, F.lit(". ")))
    ascii_form = F.lower(F.try_reflect(F.lit("java.net.IDN"), F.lit("toASCII"), name))
    return F.when(name.rlike(r"[^\x00-\x7f]"), F.coalesce(ascii_form, name)).otherwise(name)


def url_host(url: Column) -> Column:
    """The host of a URL as browsers read it, whatever characters the rest holds; NULL if there is none."""
    authority = F.regexp_extract(F.btrim(F.translate(url, "\t\r\n", "")), AUTHORITY, 1)
    host = F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), ":[0-9]*$", "")
    decoded = F.coalesce(F.try_url_decode(F.replace(host, F.lit("+"), F.lit("%2B"))), host)
    return F.nullif(_domain(F.when(host.contains("%"), decoded).otherwise(host)), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each domain was on each list: list_name, domain, starts_at, ends_at (NULL: still on it).

    ``entries`` has list_name, domain, action (``add`` or ``remove``) and
    dated_at.  An entry holds until the next one for its list and domain; at
    the same time, ``remove`` comes last.  Rows with a NULL or another action don't count.
    """
    rows = entries.select(
        "list_name", _domain(F.col("domain")).alias("domain"), "action", F.col("dated_at").cast("timestamp").alias("starts_at")
    ).dropna().filter("action IN ('add', 'remove') AND domain != ''").distinct()
    later = Window.partitionBy("list_name", "domain").orderBy("starts_at", "action")
    rows = rows.withColumn("ends_at", F.lead("starts_at").over(later))
    return rows.filter("action = 'add' AND (ends_at IS NULL OR ends_at > starts_at)").drop("action")


def _host_timelines(hosts: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each host, spans of time without overlap and the lists that hold it or a domain above it."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = hosts.select("host", F.explode(above).alias("domain")).join(intervals, "domain")
    times = listed.select("host", F.explode(F.array("starts_at", "ends_at")).alias("from_at")).dropna().distinct()
    times = times.withColumn("until_at", F.lead("from_at").over(Window.partitionBy("host").orderBy("from_at")))
    holds = "starts_at <= from_at AND (ends_at IS NULL OR ends_at > from_at)"
    return times.join(listed, "host").filter(holds).groupBy("host", "from_at", "until_at").agg(
        F.array_sort(F.collect_set("list_name")).alias("lists")
    )


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``lists`` (those that held a capture's host when it was fetched) and ``blocked`` to ``captures``.

    A listed domain covers its subdomains.  Each distinct host gets a timeline
    of the lists that hold it, so a capture meets one span at most and no row
    is multiplied.  A NULL time, or a URL that is NULL or has no host, is on no
    list.  Columns already named ``lists`` or ``blocked`` are replaced.
    """
    rows = captures.drop("lists", "blocked").withColumns(
        {"__host": url_host(captures[url]), "__at": captures[fetched_at].cast("timestamp")}
    )
    hosts = rows.select(F.col("__host").alias("host")).dropna().distinct()
    # Read back from a table, so that the join can split a host with very many captures.
    spans = written(_host_timelines(hosts, validity_intervals(entries)), "host-timelines").select(
        F.col("host").alias("__listed"), F.col("from_at").alias("__from"), F.col("until_at").alias("__until"), "lists"
    )
    # Captures without a host are spread out, so that they don't meet in one task.
    key = F.coalesce("__host", F.concat(F.lit(" "), F.monotonically_increasing_id().cast("string")))
    active = (F.col("__key") == F.col("__listed")) & (F.col("__at") >= F.col("__from")) & (
        F.col("__until").isNull() | (F.col("__at") < F.col("__until"))
    )
    found = rows.withColumn("__key", key).join(spans, active, "left")
    none = F.array().cast("array<string>")
    return found.withColumns({"lists": F.coalesce("lists", none), "blocked": F.col("lists").isNotNull()}).drop(
        "__host", "__at", "__key", "__listed", "__from", "__until"
    )
