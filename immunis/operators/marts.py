"""Marts built from resolved events: dimensions and the daily summary.

All of them read the deduplicated events alone; there are no joins between
marts. Aggregations use Spark's partial (map-side) aggregation, so a hot site
or a shared placeholder NHS number is pre-combined before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunis.functions.time import stamp
from immunis.operators.keys import with_dense_id
from immunis.operators.records import load_order_desc

PATIENT_DETAILS = (
    "person_forename", "person_surname", "person_dob", "person_gender_code", "person_postcode",
)
SITE_TUPLE = ("site_code", "site_code_type_uri", "location_code", "location_code_type_uri")
VACCINE_TUPLE = (
    "vaccine_product_code", "vaccine_product_term", "vaccine_manufacturer",
    "dose_unit_code", "dose_unit_term",
)


def _current(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    return df.withColumn("_valid_from", stamp(as_of)).withColumn("_is_current", F.lit(True))


def latest_details(deduped: DataFrame) -> DataFrame:
    """One row per NHS number, details from its most recently loaded event.

    "Most recent" is load order, not vaccination time. The top-1 per number is
    a group-limited window, pre-limited on the map side, so a placeholder
    number shared by many patients does not pile up in one task.
    """
    w = Window.partitionBy("nhs_number").orderBy(*load_order_desc())
    return (
        deduped.select("nhs_number", *PATIENT_DETAILS, "_loaded_at", "_source_file", "_line_no")
        .withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .select("nhs_number", *PATIENT_DETAILS)
    )


def dim_patient(deduped: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The latest details of each NHS number. A snapshot: every row is current and ids are renumbered on every build."""
    return _current(
        with_dense_id(latest_details(deduped), [F.col("nhs_number").asc_nulls_last()], "patient_id"), as_of
    )


def sites(deduped: DataFrame) -> DataFrame:
    """Each distinct site and location tuple."""
    return deduped.select(*SITE_TUPLE).distinct()


def vaccines(deduped: DataFrame) -> DataFrame:
    """Each distinct product, term, maker and unit tuple with a non-NULL code."""
    return deduped.filter(F.col("vaccine_product_code").isNotNull()).select(*VACCINE_TUPLE).distinct()


def dim_site(deduped: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each distinct site and location tuple, ``site_id`` by the whole tuple.

    One site code at two locations gives two rows.
    """
    order = [F.col(c).asc_nulls_last() for c in SITE_TUPLE]
    return _current(with_dense_id(sites(deduped), order, "site_id"), as_of)


def dim_vaccine(deduped: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each distinct product, term, maker and unit tuple with a non-NULL code."""
    order = [F.col(c).asc_nulls_last() for c in VACCINE_TUPLE]
    return _current(with_dense_id(vaccines(deduped), order, "vaccine_id"), as_of)


SITE_DATE_GRAIN = (
    "site_code", "site_code_type_uri", "location_code", "location_code_type_uri",
    "vaccination_date", "vaccination_procedure_code", "dose_sequence",
)
VACCINE_GRAIN = (
    "vaccination_procedure_code", "vaccination_procedure_term", "vaccine_product_code",
    "vaccine_product_term", "vaccine_manufacturer", "dose_sequence", "vaccination_date",
)
SUMMARY_COLUMNS = (
    "summary_type", "site_code", "site_code_type_uri", "location_code", "location_code_type_uri",
    "vaccination_date", "vaccination_procedure_code", "vaccine_product_code",
    "vaccine_manufacturer", "dose_sequence", "event_count", "unique_patients", "unique_sites",
)


#: What the summary reads of the resolved events.
SUMMARY_INPUTS = tuple(dict.fromkeys(
    c for c in (*SITE_DATE_GRAIN, *VACCINE_GRAIN, "vaccination_datetime", "nhs_number") if c != "vaccination_date"))


def with_vaccination_date(deduped: DataFrame) -> DataFrame:
    return deduped.withColumn("vaccination_date", F.to_date("vaccination_datetime"))


def summary_by_site_date(deduped: DataFrame) -> DataFrame:
    """Events and distinct patients per site, location, day, procedure and dose."""
    return (
        with_vaccination_date(deduped)
        .groupBy(*SITE_DATE_GRAIN)
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("nhs_number").alias("unique_patients"),
        )
    )


def summary_by_vaccine(deduped: DataFrame) -> DataFrame:
    """Events, distinct patients and distinct sites per product and day.

    The two term columns are grouping keys but are not published, so rows may
    look duplicated; distinct counts cannot be summed across them.

    Two distinct counts in one aggregation would shuffle every event twice. Sites are
    few, so they are gathered by group before the shuffle.
    """
    events = with_vaccination_date(deduped)
    patients = events.groupBy(*VACCINE_GRAIN, "nhs_number").agg(F.count(F.lit(1)).alias("_events"))
    return (
        patients.unionByName(events.select(*VACCINE_GRAIN, "site_code"), allowMissingColumns=True)
        .groupBy(*VACCINE_GRAIN)
        .agg(
            F.sum("_events").alias("event_count"),
            F.count("nhs_number").alias("unique_patients"),
            F.size(F.collect_set("site_code")).cast("bigint").alias("unique_sites"),
        )
    )


def vaccination_summary(deduped: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Both summary grains stacked, told apart by ``summary_type``."""
    site_date = summary_by_site_date(deduped).select(
        F.lit("site_date").alias("summary_type"),
        *SITE_DATE_GRAIN[:4],
        "vaccination_date",
        "vaccination_procedure_code",
        F.lit(None).cast("string").alias("vaccine_product_code"),
        F.lit(None).cast("string").alias("vaccine_manufacturer"),
        "dose_sequence",
        "event_count",
        "unique_patients",
        F.lit(None).cast("bigint").alias("unique_sites"),
    )
    by_vaccine = summary_by_vaccine(deduped).select(
        F.lit("vaccine_type").alias("summary_type"),
        *[F.lit(None).cast("string").alias(c) for c in SITE_DATE_GRAIN[:4]],
        "vaccination_date",
        "vaccination_procedure_code",
        "vaccine_product_code",
        "vaccine_manufacturer",
        "dose_sequence",
        "event_count",
        "unique_patients",
        "unique_sites",
    )
    return _current(site_date.unionByName(by_vaccine), as_of)


def events_by_product(fact: DataFrame) -> DataFrame:
    """Fact rows per vaccine product term; NULL is its own group."""
    return fact.groupBy("vaccine_product_term").agg(F.count(F.lit(1)).alias("event_count"))
