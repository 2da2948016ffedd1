"""Scorecards: counts of failing rows per check, from one aggregate per table.

Each scorecard is a single ``agg`` of ``count_if`` expressions (one scan and
one tiny final exchange whatever the number of checks), turned into one row
per check. Only failing checks are listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunis.functions import patterns as PT
from immunis.functions.parsing import is_blank


def scorecard(df: DataFrame, checks: list[tuple[str, Column]],
              name_col: str = "check_name", keep_passing: bool = False) -> DataFrame:
    """One row per check: ``name_col`` and ``failure_count`` (rows where the test is true)."""
    counts = df.agg(
        *[F.count_if(F.coalesce(test, F.lit(False))).alias(f"_c{i}") for i, (_, test) in enumerate(checks)]
    )
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias(name_col), F.col(f"_c{i}").cast("bigint").alias("failure_count"))
            for i, (name, _) in enumerate(checks)
        ])
    )
    out = counts.select(rows.alias("_r")).select(f"_r.{name_col}", "_r.failure_count")
    return out if keep_passing else out.filter(F.col("failure_count") > 0)


STAGING_MANDATORY = (
    "nhs_number", "person_forename", "person_surname", "person_dob_raw", "date_and_time_raw",
    "site_code", "unique_id", "action_flag",
)


def staging_checks() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("NHS number length",
         (F.length(c("nhs_number")) != 10) | ~PT.matches(c("nhs_number"), PT.NHS)),
        ("Gender code values", ~c("person_gender_code").isin("0", "1", "2", "9")),
        ("Action flag values", ~F.lower(c("action_flag")).isin("new", "update", "delete")),
        ("Primary source values", ~F.upper(c("primary_source_raw")).isin("TRUE", "FALSE")),
        ("Missing mandatory fields",
         reduce(lambda a, b: a | b, [is_blank(c(f)) for f in STAGING_MANDATORY])),
    ]


def staging_scorecard(staged: DataFrame) -> DataFrame:
    """Staged rows failing each of five feed-level checks, failing checks only."""
    return scorecard(staged, staging_checks())


def parsed_checks() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("NHS number not 10 digits", F.length(c("nhs_number")) != 10),
        ("DOB not YYYYMMDD (parse failed)", c("person_dob").isNull()),
        ("Invalid vaccine procedure code (not numeric)",
         ~PT.matches(c("vaccination_procedure_code"), PT.DIGITS)),
        ("Dose sequence out of range (1-9)", ~c("dose_sequence").between(1, 9)),
        ("Site code empty for primary source", c("primary_source") & is_blank(c("site_code"))),
    ]


def parsed_scorecard(parsed: DataFrame) -> DataFrame:
    """Parsed rows failing each of five typed rules, failing rules only."""
    return scorecard(parsed, parsed_checks(), name_col="validation_rule")


def uniqueness_scorecard(deduped: DataFrame, fact: DataFrame) -> DataFrame:
    """Duplicated keys in a deduplicated table and multi-current rows in a fact.

    'Duplicate unique_id' counts keys (NULL is one key) seen more than once;
    'Multiple active records for same unique_id' counts fact rows whose event
    id has more than one current row.
    """
    dup_keys = (
        deduped.groupBy("unique_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("failure_count"))
        .select(F.lit("Duplicate unique_id").alias("check_name"), "failure_count")
    )
    active_rows = (
        fact.filter(F.col("vaccination_event_id").isNotNull())
        .groupBy("vaccination_event_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("_is_current")).alias("_current"),
        )
        .agg(F.sum(F.when(F.col("_current") > 1, F.col("_rows")).otherwise(0)).cast("bigint").alias("failure_count"))
        .select(F.lit("Multiple active records for same unique_id").alias("check_name"),
                F.coalesce("failure_count", F.lit(0).cast("bigint")).alias("failure_count"))
    )
    return dup_keys.unionByName(active_rows).filter(F.col("failure_count") > 0)
