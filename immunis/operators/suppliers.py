"""Feedback to the organisations that supply feed files: rejected records and delete requests.

A record is a line of a file, as it was first loaded; loading the file again
adds no record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunis.functions.parsing import is_blank
from immunis.operators.records import VALID, failed_rules, first_loads, live

#: The organisation code stands between this mark in a feed file's name and the next underscore.
_ORGANISATION = "_Vaccinations_v5_([^_]*)_"


def rejection_report(validated: DataFrame) -> DataFrame:
    """Rejected records, every rule each one fails, and when a valid version arrived since.

    A valid version is a later load of the same event id. Ids and load times
    are reduced to one row per pair before they are compared, and records
    without an id are spread over the join by their line.
    """
    rejected = first_loads(
        validated, "unique_id", "validation_status", failed_rules().alias("failed_rules")
    ).filter(F.col("validation_status") != VALID)
    later = Window.partitionBy("unique_id").orderBy(F.col("_loaded_at").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    corrections = (
        validated.filter(~is_blank(F.col("unique_id")))
        .groupBy("unique_id", "_loaded_at")
        .agg(F.max(F.when(F.col("validation_status") == VALID, F.col("_loaded_at"))).alias("_valid_at"))
        .withColumn("corrected_at", F.min("_valid_at").over(later))
        .filter("corrected_at IS NOT NULL")
        .select(F.lit(True).alias("_has_id"), F.col("unique_id").alias("_id"), "_loaded_at", "corrected_at")
    )
    has_id = ~is_blank(F.col("unique_id"))
    spread = F.concat_ws(":", "_source_file", "_line_no")
    return (
        rejected.withColumn("_has_id", has_id).withColumn("_id", F.when(has_id, F.col("unique_id")).otherwise(spread))
        .join(corrections, ["_has_id", "_id", "_loaded_at"], "left")
        .select("_source_file", "_line_no", F.col("_loaded_at").alias("loaded_at"), "unique_id",
                "validation_status", "failed_rules", "corrected_at")
    )


def delete_requests_by_supplier(validated: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Valid deletes per supplier and month, split by whether the event is still published.

    Deletes retract nothing, so an event stays published while any live version
    of it is held. Organisations of one supplier are counted together; files
    whose organisation is unknown come under NULL.
    """
    is_request = (F.col("validation_status") == VALID) & (F.col("action_flag") == "delete")
    organisation = F.get(F.regexp_extract_all("_source_file", F.lit(_ORGANISATION), F.lit(1)), F.lit(0))
    requests = (
        first_loads(validated, "unique_id", is_request.alias("_is_request")).filter("_is_request")
        .groupBy("unique_id", organisation.alias("org_code"),
                 F.trunc(F.to_date("_loaded_at"), "month").alias("request_month"))
        .agg(F.count(F.lit(1)).alias("_requests"))
    )
    published = live(validated).select("unique_id").distinct().withColumn("_published", F.lit(True))
    is_published = F.col("_published").isNotNull()
    return (
        requests.join(published, "unique_id", "left")
        .groupBy("org_code", "request_month")
        .agg(F.sum(F.when(is_published, F.col("_requests")).otherwise(0)).alias("still_published"),
             F.sum(F.when(is_published, 0).otherwise(F.col("_requests"))).alias("not_published"))
        .join(suppliers.select("org_code", "supplier_name"), "org_code", "left")
        .groupBy("supplier_name", "request_month")
        .agg(F.sum("still_published").alias("still_published"), F.sum("not_published").alias("not_published"))
    )
