"""Filtering web captures by block lists as they stood when a page was fetched.

List entries come as dated changes. They become validity intervals, and an as-of join
finds for every capture the entries that were active at its fetch time. A later entry
thus never rejects a page that was fine when it was fetched, and a withdrawn entry still
applies to its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Captures of one domain meet its list entries in this many groups. Every host is looked up
# under its top-level domain too, which may hold most of all captures.
SPREAD = 8

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def host(url: Column | str) -> Column:
    """The lower-case host of ``url`` without user, port and final dot; empty if it has none."""
    return F.lower(F.rtrim(F.regexp_extract(url, _HOST, 1), F.lit(".")))


def path(url: Column | str) -> Column:
    """What follows the host and port of ``url``, from the slash on."""
    return F.regexp_extract(url, _HOST + r"(?::\d*)?(/[^?#]*)", 2)


def parent_domains(name: Column) -> Column:
    """``name`` and every domain above it: a.b.org, b.org, org."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals ``valid_from`` to before ``valid_to`` (null: still valid) in which an entry
    stands on a list.

    ``changes`` has list_name, domain, path_prefix (null or empty: the whole domain), listed
    (true: added, false: withdrawn) and changed_at. A change holds until the entry's next one.
    Of changes at the same time, a withdrawal counts. Changes without domain or time are ignored.
    """
    entry = ["list_name", "domain", "path_prefix"]
    clean = changes.where("domain IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL").select(
        "list_name", F.lower("domain").alias("domain"), F.coalesce("path_prefix", F.lit("")).alias("path_prefix"),
        "listed", "changed_at")
    clean = clean.groupBy(*entry, "changed_at").agg(F.every("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy(*entry).orderBy("changed_at"))
    return (
        clean.withColumn("valid_to", until).where("listed")
        .select(*entry, F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``captures`` (columns url, fetched_at and any others) with ``blocked_by``,
    the sorted names of the lists that had the URL when it was fetched, and ``blocked``.

    An entry covers its domain and all below it, from its path prefix on. A capture without
    URL or fetch time is on no list. Repeated captures are looked up once. Columns named
    like the two added here are replaced.
    """
    captures = captures.drop("blocked_by", "blocked")
    looked_up = captures.where("url IS NOT NULL AND fetched_at IS NOT NULL").select("url", "fetched_at").distinct()
    keyed = looked_up.select(
        "url", "fetched_at", path("url").alias("path"), F.pmod(F.xxhash64("url", "fetched_at"), F.lit(SPREAD)).alias("part"),
        F.explode(parent_domains(host("url"))).alias("domain"))
    entries = validity_intervals(changes).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    active = (
        (F.col("fetched_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
        & F.startswith("path", "path_prefix"))
    found = (
        keyed.join(entries, ["domain", "part"]).where(active)
        .groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("list_name")).alias("blocked_by")))
    return captures.join(found, ["url", "fetched_at"], "left").select(
        *captures.columns, F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"),
        F.col("blocked_by").isNotNull().alias("blocked"))
