"""Distinct patients of any sites and days, from small stored summaries.

Distinct counts of single days cannot be added up: a patient may come twice. So each
site and day keeps a sketch of its patients, the smallest hashes of their numbers.
Sketches can be merged in any order and as often as wanted. Up to ``2 ** PRECISION``
patients the count is exact; beyond, its standard error is about 0.8 percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the hashes that a sketch keeps.
PRECISION = 14


def site_day_patients(deduped: DataFrame) -> DataFrame:
    """Events and a sketch of the patients, per site and vaccination date."""
    return deduped.groupBy("site_code", F.to_date("vaccination_datetime").alias("vaccination_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.theta_sketch_agg("nhs_number", PRECISION).alias("patients"),
    )


def patients_by_site_and_month(summaries: DataFrame) -> DataFrame:
    """Distinct patients per site and month, per site, per month, and of all.

    Reads the summaries only. ``site_code`` is NULL for all sites, ``month`` for all time.
    """
    return (
        summaries.withColumn("month", F.trunc("vaccination_date", "month"))
        .groupingSets([["site_code", "month"], ["site_code"], ["month"], []], "site_code", "month")
        .agg(F.sum("event_count").alias("event_count"),
             F.theta_sketch_estimate(F.theta_union_agg("patients", PRECISION)).cast("double").alias("approx_patients"))
        .filter("event_count > 0")
    )
