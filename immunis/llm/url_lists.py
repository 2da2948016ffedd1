"""Filtering page captures by dated domain lists, as the lists stood when a page was fetched.

List providers publish changes: from a date on, a domain is listed, or is no longer.
Each change holds until the next one for the same list and domain, which gives
validity intervals. A capture is judged by the intervals that its fetch time falls
into, for its host and for every parent domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def host(url: str) -> F.Column:
    """The lower-cased host of a URL column, without user, port or trailing dot; null if there is none."""
    found = F.regexp_extract(F.lower(F.trim(F.col(url))), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(found, r"\.+$", ""), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Periods in which a domain was listed: ``list_name``, ``domain``, ``valid_from``, ``valid_to``.

    ``changes`` has ``list_name``, ``domain``, ``listed`` and ``changed_at``.
    ``valid_to`` is exclusive, and null while the entry is active. Of changes at the
    same moment, listing wins. Changes without a domain or a date are ignored.
    """
    once = (
        changes.where("domain IS NOT NULL AND changed_at IS NOT NULL")
        .groupBy("list_name", F.lower("domain").alias("domain"), "changed_at")
        .agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    until = "LEAD(changed_at) OVER (PARTITION BY list_name, domain ORDER BY changed_at) AS valid_to"
    periods = once.selectExpr("list_name", "domain", "listed", "changed_at AS valid_from", until)
    return periods.where("listed").drop("listed")


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether each capture was listed at fetch time, and by which lists.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Returns one row for each
    capture: ``page_id``, ``host``, ``fetched_at``, ``blocked`` and ``lists`` (sorted,
    empty if none). A capture without a host or a fetch time matches nothing. Rows
    that repeat a page and fetch time are judged each for itself.

    Only captures that match an entry are shuffled by key after the join; a host with
    very many captures is split by adaptive execution, since entries join on equality.
    """
    judged = captures.select("page_id", host("url").alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), ".")
    )
    asked = (
        judged.where("host IS NOT NULL AND fetched_at IS NOT NULL")
        .select("host", "fetched_at")
        .distinct()
        .withColumn("domain", F.explode(domains))
    )
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    matches = (
        asked.join(validity_intervals(changes), "domain")
        .where(active)
        .groupBy("host", "fetched_at")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    )
    return (
        judged.join(matches, ["host", "fetched_at"], "left")
        .withColumn("blocked", F.col("lists").isNotNull())
        .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
        .select("page_id", "host", "fetched_at", "blocked", "lists")
    )
