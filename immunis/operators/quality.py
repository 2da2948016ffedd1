"""Data-quality checks over staged, parsed and published records.

A check returns its violating rows; an empty result passes. Format checks on
staged records share one rule table (``format_rules``) so that the
per-record reports and the fused one-pass counts of the quality suite cannot
drift apart. NULL passes every format check: a comparison with NULL is unknown, and
Spark's ``filter`` drops unknown rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunis import schema as S
from immunis.functions import patterns as PT
from immunis.operators.scorecards import scorecard


@dataclass(frozen=True)
class FormatRule:
    """A shape rule on one staged column, with its fixed violation message."""

    column: str
    fails: Callable[[Column], Column]
    message: str


def _shape(pattern: str) -> Callable[[Column], Column]:
    return lambda c: ~PT.matches(c, pattern)


def _present_and(test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Only a value that is non-empty after trimming can fail."""
    return lambda c: (F.trim(c) != F.lit("")) & test(c)


def _not_in(*values: str) -> Callable[[Column], Column]:
    return lambda c: ~c.isin(*values)


def format_rules(loose: bool = False, any_space: bool = False,
                 ignore_case: bool = False) -> dict[str, FormatRule]:
    """The per-record format checks, keyed by check name.

    ``loose`` relaxes the birth date and date-time shapes, ``any_space`` lets
    any single white-space character split a postcode, and ``ignore_case``
    upper-cases the primary source before comparing.
    """
    primary = (
        (lambda c: ~F.upper(c).isin("TRUE", "FALSE")) if ignore_case else _not_in("TRUE", "FALSE")
    )
    return {
        "check_nhs_number": FormatRule(
            "nhs_number",
            lambda c: (F.length(F.trim(c)) != 10) | ~PT.matches(c, PT.NHS),
            "NHS number must be 10 digits",
        ),
        "check_dob": FormatRule(
            "person_dob_raw", _shape(PT.DATE_LOOSE if loose else PT.DATE),
            "PERSON_DOB must be YYYYMMDD format",
        ),
        "check_recorded_date": FormatRule(
            "recorded_date_raw", _shape(PT.DATE), "RECORDED_DATE must be YYYYMMDD format",
        ),
        "check_expiry_date": FormatRule(
            "expiry_date_raw", _present_and(_shape(PT.DATE)),
            "EXPIRY_DATE must be YYYYMMDD format",
        ),
        "check_datetime": FormatRule(
            "date_and_time_raw", _shape(PT.DATETIME_LOOSE if loose else PT.DATETIME),
            "DATE_AND_TIME must be YYYYMMDDThhmmsszz format",
        ),
        "check_postcode": FormatRule(
            "person_postcode", _shape(PT.POSTCODE_ANY_SPACE if any_space else PT.POSTCODE),
            "PERSON_POSTCODE must match UK postcode format",
        ),
        "check_snomed_code": FormatRule(
            "vaccination_procedure_code", _shape(PT.DIGITS),
            "VACCINATION_PROCEDURE_CODE must be numeric SNOMED code",
        ),
        "check_gender_code": FormatRule(
            "person_gender_code", _not_in("0", "1", "2", "9"),
            "PERSON_GENDER_CODE must be 0, 1, 2, or 9",
        ),
        "check_action_flag": FormatRule(
            "action_flag", lambda c: ~F.lower(F.trim(c)).isin("new", "update", "delete"),
            "ACTION_FLAG must be new, update, or delete",
        ),
        "check_primary_source": FormatRule(
            "primary_source_raw", primary,
            "PRIMARY_SOURCE must be TRUE or FALSE (case-sensitive)",
        ),
        "check_dose_sequence": FormatRule(
            "dose_sequence_raw", _not_in(*[str(i) for i in range(1, 10)]),
            "DOSE_SEQUENCE must be 1-9",
        ),
        "check_dose_amount": FormatRule(
            "dose_amount_raw", _present_and(_shape(PT.DECIMAL)),
            "DOSE_AMOUNT must be a valid decimal number",
        ),
        "check_site_uri": FormatRule(
            "site_code_type_uri", lambda c: ~c.startswith(S.ODS_URI),
            "SITE_CODE_TYPE_URI should be NHS ODS URI",
        ),
    }


def format_violations(staged: DataFrame, rule: FormatRule) -> DataFrame:
    """Staged rows failing one format rule: ``_source_file``, value, violation."""
    c = F.col(rule.column)
    return staged.filter(c.isNotNull() & rule.fails(c)).select(
        "_source_file", c.alias("value"), F.lit(rule.message).alias("violation")
    )


def check(staged: DataFrame, name: str, **options: bool) -> DataFrame:
    """Run the named format check (``check_dob``, ``check_postcode``, ...)."""
    return format_violations(staged, format_rules(**options)[name])


def action_flag_untrimmed(staged: DataFrame) -> DataFrame:
    """Whole staged rows whose lower-cased, untrimmed action is not accepted."""
    a = F.col("action_flag")
    return staged.filter(a.isNotNull() & ~F.lower(a).isin("new", "update", "delete"))


# Fields that must be non-empty after trimming in a staged record.
NOT_BLANK_FIELDS = (
    "nhs_number", "person_forename", "person_surname", "person_dob_raw", "person_gender_code",
    "person_postcode", "date_and_time_raw", "site_code", "unique_id", "unique_id_uri",
    "action_flag", "recorded_date_raw", "primary_source_raw", "vaccination_procedure_code",
    "location_code", "location_code_type_uri",
)

# Raw fields that must be present (not NULL, not blank) in a raw record.
PRESENT_FIELDS = (
    "NHS_NUMBER", "PERSON_FORENAME", "PERSON_SURNAME", "PERSON_DOB", "PERSON_GENDER_CODE",
    "PERSON_POSTCODE", "DATE_AND_TIME", "SITE_CODE", "UNIQUE_ID", "ACTION_FLAG",
    "RECORDED_DATE", "PRIMARY_SOURCE", "VACCINATION_PROCEDURE_CODE", "LOCATION_CODE",
)


def _any(tests: list[Column]) -> Column:
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def mandatory_not_blank(staged: DataFrame) -> DataFrame:
    """Staged rows with any of sixteen fields empty after trimming; NULL is not empty."""
    blank = _any([F.coalesce(F.trim(F.col(c)) == "", F.lit(False)) for c in NOT_BLANK_FIELDS])
    return staged.filter(blank).select("_source_file", *NOT_BLANK_FIELDS)


def mandatory_present(raw: DataFrame) -> DataFrame:
    """Raw rows with any of fourteen fields NULL or blank, all columns kept."""
    missing = _any([F.col(c).isNull() | (F.trim(F.col(c)) == "") for c in PRESENT_FIELDS])
    return raw.filter(missing)


def no_delimiter(df: DataFrame, delimiter: str = "|") -> DataFrame:
    """Rows where any string column contains the delimiter; NULL never matches."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    hit = _any([F.coalesce(F.col(c).contains(delimiter), F.lit(False)) for c in text_cols])
    return df.filter(hit)


def duplicate_keys(df: DataFrame, keys: tuple[str, ...] = ("unique_id", "unique_id_uri")) -> DataFrame:
    """Non-NULL key tuples seen on more than one row, with ``record_count``."""
    present = _all([F.col(k).isNotNull() for k in keys])
    return (
        df.filter(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("record_count"))
        .filter(F.col("record_count") > 1)
    )


def _all(tests: list[Column]) -> Column:
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def multiple_active(fact: DataFrame, key: str = "vaccination_event_id") -> DataFrame:
    """Every fact row whose key has more than one current row.

    The keys are found with a partial aggregation and matched back with a
    semi join, which adaptive execution splits if one key is hot.
    """
    dup_keys = (
        fact.filter(F.col("_is_current"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_current_rows"))
        .filter(F.col("_current_rows") > 1)
        .select(key)
    )
    return fact.join(dup_keys, key, "left_semi").select(*fact.columns)


# Column tests registered on the published models, as (model, column).
NOT_NULL_USES: tuple[tuple[str, str], ...] = tuple(
    [("stg_vaccinations", c) for c in (
        "nhs_number", "person_forename", "person_surname", "person_dob_raw",
        "person_gender_code", "person_postcode", "date_and_time_raw", "site_code",
        "unique_id", "action_flag", "primary_source_raw", "vaccination_procedure_code",
        "location_code")]
    + [("int_vaccinations_parsed", c) for c in (
        "nhs_number", "person_dob", "vaccination_datetime", "recorded_date", "primary_source")]
    + [("int_vaccinations_validated", c) for c in ("validation_status", "nhs_number", "unique_id")]
    + [("int_vaccinations_deduplicated", "unique_id")]
    + [("fct_vaccination_events", c) for c in (
        "vaccination_event_id", "nhs_number", "vaccination_datetime", "site_code", "primary_source")]
    + [("dim_patient", "patient_id"), ("dim_patient", "nhs_number"),
       ("dim_site", "site_id"), ("dim_site", "site_code"),
       ("dim_vaccine", "vaccine_id"), ("dim_vaccine", "vaccine_product_code")]
    + [("mart_vaccination_summary", c) for c in ("summary_type", "event_count", "unique_patients")]
)

UNIQUE_USES: tuple[tuple[str, str], ...] = (
    ("int_vaccinations_deduplicated", "unique_id"),
    ("fct_vaccination_events", "vaccination_event_id"),
    ("dim_patient", "patient_id"),
    ("dim_patient", "nhs_number"),
    ("dim_site", "site_id"),
    ("dim_site", "site_code"),
    ("dim_vaccine", "vaccine_id"),
    ("dim_vaccine", "vaccine_product_code"),
)

# Accepted values per (model, column); matching is exact and NULL passes.
ACCEPTED_USES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_vaccinations", "person_gender_code", ("0", "1", "2", "9")),
    ("stg_vaccinations", "action_flag", ("new", "update", "delete")),
    ("stg_vaccinations", "primary_source_raw", ("TRUE", "FALSE")),
    ("int_vaccinations_parsed", "action_flag", ("new", "update", "delete")),
    ("int_vaccinations_deduplicated", "validation_status", ("valid",)),
    ("int_vaccinations_deduplicated", "action_flag", ("new", "update")),
    ("fct_vaccination_events", "action_flag", ("new", "update")),
    ("mart_vaccination_summary", "summary_type", ("site_date", "vaccine_type")),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_report(models: dict[str, DataFrame],
                    uses: tuple[tuple[str, str], ...] = NOT_NULL_USES) -> DataFrame:
    """NULL count per registered (model, column), zero included.

    One aggregate per model counts all of its registered columns in one scan.
    """
    frames = []
    for model in dict.fromkeys(m for m, _ in uses):
        cols = [c for m, c in uses if m == model]
        frames.append(
            scorecard(models[model], [(c, F.col(c).isNull()) for c in cols],
                      name_col="column_name", keep_passing=True)
            .select(F.lit(model).alias("model"), "column_name", "failure_count")
        )
    return _union_all(frames)


def unique_report(models: dict[str, DataFrame],
                  uses: tuple[tuple[str, str], ...] = UNIQUE_USES) -> DataFrame:
    """Non-NULL values occurring on more than one row, per registered use."""
    frames = [
        models[model]
        .filter(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "occurrences")
        for model, col in uses
    ]
    return _union_all(frames)


def accepted_values_report(
    models: dict[str, DataFrame],
    uses: tuple[tuple[str, str, tuple[str, ...]], ...] = ACCEPTED_USES,
) -> DataFrame:
    """Values outside each registered list, one row per value with its count."""
    frames = [
        models[model]
        .filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "occurrences")
        for model, col, values in uses
    ]
    return _union_all(frames)


def raw_checks(raw: DataFrame, delimiter: str = "|") -> list[tuple[str, Column]]:
    """The raw-table checks as row tests, for counting in one aggregate."""
    text_cols = [f.name for f in raw.schema.fields if f.dataType.typeName() == "string"]
    return [
        ("check_mandatory_present",
         _any([F.col(c).isNull() | (F.trim(F.col(c)) == "") for c in PRESENT_FIELDS])),
        ("check_no_delimiter",
         _any([F.coalesce(F.col(c).contains(delimiter), F.lit(False)) for c in text_cols])),
    ]


def _named(df: DataFrame, check: str, model: str, column: str | None) -> DataFrame:
    return df.select(
        F.lit(check).alias("check_name"), F.lit(model).alias("model"),
        F.lit(column).cast("string").alias("column_name"), "failure_count")


def _with_passing(report: DataFrame, uses: tuple) -> DataFrame:
    """Failures per registered column, with 0 for those that the report does not mention."""
    registered = report.sparkSession.createDataFrame([(x[0], x[1], 0) for x in uses], "model string, column_name string, n bigint")
    return (
        report.select("model", "column_name", F.col("n").cast("bigint").alias("n")).unionByName(registered)
        .groupBy("model", "column_name").agg(F.sum("n").alias("failure_count"))
    )


def quality_suite(models: dict[str, DataFrame], raw: DataFrame) -> DataFrame:
    """Every registered check with its failure count and pass or fail.

    Format and blank-field checks on the staged table, and the not-null
    tests of each model, are fused into one aggregate per table; key checks
    (unique, accepted values, duplicate ids, multiple current rows) are one
    grouped aggregate each. Columns: check_name, model, column_name,
    failure_count (rows, or repeated values for unique), passed.
    """
    from immunis.operators.scorecards import parsed_checks, staging_checks

    staged = models["stg_vaccinations"]
    rules = format_rules()
    staged_checks = [
        (name, F.col(rule.column).isNotNull() & rule.fails(F.col(rule.column)))
        for name, rule in rules.items()
    ]
    a = F.col("action_flag")
    staged_checks += [
        ("check_action_flag_untrimmed", a.isNotNull() & ~F.lower(a).isin("new", "update", "delete")),
        ("check_mandatory_not_blank",
         _any([F.coalesce(F.trim(F.col(c)) == "", F.lit(False)) for c in NOT_BLANK_FIELDS])),
    ]
    staged_checks += [(f"staging_scorecard: {n}", t) for n, t in staging_checks()]
    frames = [
        scorecard(staged, staged_checks, keep_passing=True)
        .select("check_name", F.lit("stg_vaccinations").alias("model"),
                F.lit(None).cast("string").alias("column_name"), "failure_count"),
        scorecard(models["int_vaccinations_parsed"],
                  [(f"parsed_scorecard: {n}", t) for n, t in parsed_checks()], keep_passing=True)
        .select("check_name", F.lit("int_vaccinations_parsed").alias("model"),
                F.lit(None).cast("string").alias("column_name"), "failure_count"),
        scorecard(raw, raw_checks(raw), keep_passing=True).select(
            "check_name", F.lit("raw_vaccinations").alias("model"),
            F.lit(None).cast("string").alias("column_name"), "failure_count"),
        not_null_report(models).select(
            F.lit("not_null").alias("check_name"), "model", "column_name", "failure_count"),
        _with_passing(unique_report(models).withColumn("n", F.lit(1)), UNIQUE_USES)
        .select(F.lit("unique").alias("check_name"), "model", "column_name", "failure_count"),
        _with_passing(accepted_values_report(models).withColumn("n", F.col("occurrences")), ACCEPTED_USES)
        .select(F.lit("accepted_values").alias("check_name"), "model", "column_name", "failure_count"),
        _named(duplicate_keys(staged).agg(F.count(F.lit(1)).alias("failure_count")),
               "duplicate_keys", "stg_vaccinations", "unique_id, unique_id_uri"),
        _named(multiple_active(models["fct_vaccination_events"]).agg(
            F.count(F.lit(1)).alias("failure_count")),
               "multiple_active_rows", "fct_vaccination_events", "vaccination_event_id"),
    ]
    out = _union_all(frames).withColumn("failure_count", F.col("failure_count").cast("bigint"))
    return out.withColumn("passed", F.col("failure_count") == 0)
