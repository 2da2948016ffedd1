"""Ready-to-run jobs over a data folder.

Each job takes a ``SparkSession`` and a folder holding the input tables
(such as ``vacc_raw`` or ``feed_lines`` as Parquet), runs one report or
build over the whole tables, and returns a DataFrame. Jobs that publish a
model write it to its layer first and return the stored table. Jobs apply
the recommended runtime settings (``session.RECOMMENDED_CONF``) to the
session they are given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunis.operators import analytics as A
from immunis.operators import audit as AU
from immunis.operators import history as H
from immunis.operators import keys as KEYS
from immunis.operators import linkage as LK
from immunis.operators import marts as M
from immunis.operators import quality as Q
from immunis.operators import reach as RE
from immunis.operators import records as R
from immunis.operators import scorecards as SC
from immunis.operators import shifts as SH
from immunis.operators import suppliers as SU
from immunis.plans import compare_builds as CB
from immunis.plans import explore as EX
from immunis.plans import incremental as INC
from immunis.plans import lake
from immunis.plans.publish import build_models, publish
from immunis.plans.session import apply_recommended, require_checkpoint_dir, scratch_dir
from immunis.sources import export as EXP
from immunis.sources import synthetic as SYN
from immunis.sources import tables

# Build time stamped on published rows when the caller gives none.
DEFAULT_AS_OF = dt.datetime(2026, 5, 1, 0, 0, 0)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_recommended(spark)
    return tables.vacc_raw(spark, data_dir)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stage(_raw(spark, data_dir))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse(_staged(spark, data_dir))


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.validate(_parsed(spark, data_dir))


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.deduplicate(_validated(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    return R.fact(_deduped(spark, data_dir), as_of)


# Record layers -------------------------------------------------------------

def stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records under staged names, every row kept."""
    return _staged(spark, data_dir)


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged records with dates, time, flags and numbers typed."""
    return _parsed(spark, data_dir)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records with their validation status."""
    return _validated(spark, data_dir)


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One winning version per event id among valid, non-delete records."""
    return _deduped(spark, data_dir)


def fct_vaccination_events(spark: SparkSession, data_dir: str,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the fact table to the marts layer and return it."""
    return lake.replace_table(_fact(spark, data_dir, as_of), "marts", "fct_vaccination_events")


def dim_patient(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the patient dimension to the marts layer and return it."""
    return lake.replace_table(M.dim_patient(_deduped(spark, data_dir), as_of), "marts", "dim_patient")


def dim_site(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the site dimension to the marts layer and return it."""
    return lake.replace_table(M.dim_site(_deduped(spark, data_dir), as_of), "marts", "dim_site")


def dim_vaccine(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the vaccine dimension to the marts layer and return it."""
    return lake.replace_table(M.dim_vaccine(_deduped(spark, data_dir), as_of), "marts", "dim_vaccine")


def mart_vaccination_summary(spark: SparkSession, data_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the two-grain daily summary to the marts layer and return it.

    Versions are resolved once; both grains read the checkpointed columns.
    """
    require_checkpoint_dir(spark)
    resolved = _deduped(spark, data_dir).select(*M.SUMMARY_INPUTS).checkpoint()
    summary = M.vaccination_summary(resolved, as_of)
    return lake.replace_table(summary, "marts", "mart_vaccination_summary")


def events_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per vaccine product term."""
    return M.events_by_product(_fact(spark, data_dir, DEFAULT_AS_OF))


def publish_layers(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Refresh all nine published tables from the raw table; report row counts."""
    return publish(_raw(spark, data_dir), as_of)


# Checks ----------------------------------------------------------------------

def _format_check(name: str):
    def job(spark: SparkSession, data_dir: str, **options: bool) -> DataFrame:
        return Q.check(_staged(spark, data_dir), name, **options)

    job.__name__ = name
    job.__doc__ = f"Staged records failing the {name.removeprefix('check_')} format rule."
    return job


check_nhs_number = _format_check("check_nhs_number")
check_dob = _format_check("check_dob")
check_recorded_date = _format_check("check_recorded_date")
check_expiry_date = _format_check("check_expiry_date")
check_datetime = _format_check("check_datetime")
check_postcode = _format_check("check_postcode")
check_snomed_code = _format_check("check_snomed_code")
check_gender_code = _format_check("check_gender_code")
check_action_flag = _format_check("check_action_flag")
check_primary_source = _format_check("check_primary_source")
check_dose_sequence = _format_check("check_dose_sequence")
check_dose_amount = _format_check("check_dose_amount")
check_site_uri = _format_check("check_site_uri")


def check_action_flag_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole staged rows whose untrimmed, lower-cased action is not accepted."""
    return Q.action_flag_untrimmed(_staged(spark, data_dir))


def check_mandatory_not_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with a blank mandatory field."""
    return Q.mandatory_not_blank(_staged(spark, data_dir))


def check_mandatory_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a NULL or blank mandatory field."""
    return Q.mandatory_present(_raw(spark, data_dir))


def check_no_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows holding the pipe delimiter in a text column."""
    return Q.no_delimiter(_raw(spark, data_dir))


def _published(spark: SparkSession, data_dir: str, as_of: dt.datetime, uses: tuple) -> dict[str, DataFrame]:
    """The models that the registered column tests in ``uses`` read, freshly published."""
    return build_models(_raw(spark, data_dir), as_of, {model for model, *_ in uses})


def check_not_null(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish, then count NULLs in every registered not-null column."""
    return Q.not_null_report(_published(spark, data_dir, as_of, Q.NOT_NULL_USES))


def check_unique(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish, then list repeated values of every registered unique column."""
    return Q.unique_report(_published(spark, data_dir, as_of, Q.UNIQUE_USES))


def check_accepted_values(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish, then list values outside every registered accepted list."""
    return Q.accepted_values_report(_published(spark, data_dir, as_of, Q.ACCEPTED_USES))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event id and id URI pairs staged more than once."""
    return Q.duplicate_keys(_staged(spark, data_dir))


def multiple_active_rows(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows of an unresolved fact whose event id has several current rows."""
    return Q.multiple_active(R.unresolved_fact(_validated(spark, data_dir), as_of))


def staging_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing counts of the five feed-level checks."""
    return SC.staging_scorecard(_staged(spark, data_dir))


def parsed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing counts of the five typed data-quality rules."""
    return SC.parsed_scorecard(_parsed(spark, data_dir))


def uniqueness_scorecard(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Uniqueness failures on unresolved input, where both checks must fire."""
    validated = _validated(spark, data_dir)
    return SC.uniqueness_scorecard(R.live(validated), R.unresolved_fact(validated, as_of))


# Reports ---------------------------------------------------------------------

def nhs_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-digit verification of every distinct ten-digit NHS number."""
    return A.nhs_check_digits(_raw(spark, data_dir))


def validation_status_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per feed file and validation status."""
    return A.validation_status_by_file(_validated(spark, data_dir))


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event id: version counts and the winning version."""
    return A.event_version_history(_validated(spark, data_dir))


def deleted_but_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published events that received a valid delete."""
    return A.deleted_but_live_events(_validated(spark, data_dir))


def reloaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines appended more than once."""
    return A.reloaded_rows(_raw(spark, data_dir))


def patient_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NHS numbers whose resolved events disagree on identity."""
    return A.patient_identity_conflicts(_deduped(spark, data_dir))


def load_latency_by_site(spark: SparkSession, data_dir: str, late_after_days: float = 14) -> DataFrame:
    """Vaccination-to-load latency per site code."""
    return A.load_latency_by_site(_parsed(spark, data_dir), late_after_days)


def load_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile latency per site code."""
    return A.load_latency_quantiles(_parsed(spark, data_dir))


def site_day_latency_sla(spark: SparkSession, data_dir: str, within_days: int = 14) -> DataFrame:
    """Share of each site's records loaded within the agreed days, per vaccination day."""
    return A.site_day_latency_sla(_parsed(spark, data_dir), within_days)


def batch_recall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccinations, patients and sites that each vaccine batch reached."""
    return A.batch_recall_summary(_fact(spark, data_dir, DEFAULT_AS_OF))


def approx_unique_patients_by_site_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per site and day."""
    return A.approx_unique_patients_by_site_date(_deduped(spark, data_dir))


def patient_dose_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published vaccination's place in its patient's course."""
    return A.patient_dose_history(_fact(spark, data_dir, DEFAULT_AS_OF))


def dose_course_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccinations given sooner than the minimum interval after the previous one of their course."""
    return A.dose_course_gaps(_fact(spark, data_dir, DEFAULT_AS_OF), tables.dose_intervals(spark, data_dir))


def double_vaccinations(spark: SparkSession, data_dir: str, within_days: int = 14) -> DataFrame:
    """Vaccinations whose patient had the same product a few days before, under another event id."""
    return A.double_vaccinations(_fact(spark, data_dir, DEFAULT_AS_OF), within_days)


def second_dose_waiting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of patients still waiting for their second dose, by days since the first, per indication."""
    return A.second_dose_waiting_curve(_fact(spark, data_dir, DEFAULT_AS_OF))


def next_dose_call_list(spark: SparkSession, data_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    """Patients who may now have the next dose of a course but have not had it."""
    require_checkpoint_dir(spark)
    resolved = _deduped(spark, data_dir).checkpoint()  # read by the courses and by the patients' details
    return A.next_dose_call_list(R.fact(resolved, DEFAULT_AS_OF), M.dim_patient(resolved, DEFAULT_AS_OF),
                                 tables.dose_intervals(spark, data_dir), as_of_date)


def distinct_patients_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of the patients of each site and day, and count distinct patients from the summaries."""
    summaries = lake.replace_table(RE.site_day_patients(_deduped(spark, data_dir)), "marts", "site_day_patients")
    return RE.patients_by_site_and_month(summaries)


def site_volume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a site's share of all vaccinations shifted for good."""
    return SH.site_volume_changes(_fact(spark, data_dir, DEFAULT_AS_OF))


def weekly_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients newly reached each week and in total, per indication and age band."""
    return A.weekly_uptake(_fact(spark, data_dir, DEFAULT_AS_OF))


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published event that a load added or changed, with its new values."""
    return H.fact_change_feed(_validated(spark, data_dir))


def dim_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each NHS number's details with the period in which they were published."""
    return H.dim_patient_history(_validated(spark, data_dir))


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rejected records, the rules they fail and when they were corrected."""
    return lake.replace_table(SU.rejection_report(_validated(spark, data_dir)), "reference", "rejected_records")


def delete_requests_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deletes per supplier and month, by whether the event is still published."""
    return SU.delete_requests_by_supplier(_validated(spark, data_dir), tables.supplier_orgs(spark, data_dir))


# File audit ------------------------------------------------------------------

def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the transfer log into the reference layer's file audit table."""
    audit = AU.file_audit(tables.file_log(spark, data_dir), _raw(spark, data_dir))
    return lake.replace_table(audit, "reference", "ref_file_audit")


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received or waiting files not yet loaded, with their transfer-log status."""
    return AU.unprocessed_files(
        tables.feed_lines(spark, data_dir), tables.file_log(spark, data_dir),
        _raw(spark, data_dir))


# Browsing the published layers -----------------------------------------------

def table_row_counts(spark: SparkSession, data_dir: str, hide_empty: bool = True,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish from the raw table, then list the raw and published tables' row counts."""
    raw = _raw(spark, data_dir)
    models = build_models(raw, as_of)
    listed = [(*lake.RAW_TABLE, raw)] + [
        (layer, name, models[name]) for layer, name in lake.MODEL_TABLES
    ]
    return EX.table_row_counts(listed, hide_empty)


def table_page(spark: SparkSession, data_dir: str, layer: str = "marts", table: str = "dim_patient",
               order_by: tuple[str, ...] = ("patient_id",), limit: int = EX.DEFAULT_PAGE,
               offset: int = 0, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the raw table or one model, then return one page of it with its total."""
    raw = _raw(spark, data_dir)
    if (layer, table) == lake.RAW_TABLE:
        lake.replace_table(raw, layer, table)
    elif (layer, table) in lake.MODEL_TABLES:
        build_models(raw, as_of, [table])
    return EX.page(spark, layer, table, list(order_by), limit, offset)


def table_preview(spark: SparkSession, data_dir: str, layer: str = "marts",
                  table: str = "fct_vaccination_events",
                  order_by: tuple[str, ...] = ("vaccination_event_id",),
                  as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish one model, then preview five rows of it."""
    if (layer, table) in lake.MODEL_TABLES:
        build_models(_raw(spark, data_dir), as_of, [table])
    return EX.preview(spark, layer, table, list(order_by))


SAMPLE_QUERY = (
    "SELECT vaccine_product_term, count(*) AS events, count(DISTINCT nhs_number) AS patients "
    "FROM marts.fct_vaccination_events GROUP BY vaccine_product_term"
)


def adhoc_sql(spark: SparkSession, data_dir: str, query: str = SAMPLE_QUERY,
              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish the raw and model tables that a SQL query names (all models, if it names none), then run it.

    An empty query is refused before anything is built.
    """
    text = EX.require_query(query).lower()
    raw = _raw(spark, data_dir)
    if lake.RAW_TABLE[1] in text:
        lake.replace_table(raw, *lake.RAW_TABLE)
    named = [table for _, table in lake.MODEL_TABLES if table in text]
    if named or lake.RAW_TABLE[1] not in text:
        build_models(raw, as_of, named or None)
    return EX.adhoc_sql(spark, query)


# Incremental publish ---------------------------------------------------------

DEFAULT_CUTOFF = dt.datetime(2026, 3, 1, 0, 0, 0)


def incremental_publish(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Store winners of rows loaded by the cutoff, merge the later rows, return the merged table."""
    return INC.incremental_publish(_raw(spark, data_dir), cutoff, as_of)


def patient_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of valid records of one person, linked through shared identifiers."""
    return LK.record_linkage(_validated(spark, data_dir))


def patient_fuzzy_matches(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """NHS numbers with one birth date and names that are equal or differ only by typing errors."""
    return LK.patient_fuzzy_matches(M.dim_patient(_deduped(spark, data_dir), DEFAULT_AS_OF), max_distance)


def build_diff(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None,
               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How the published tables differ from those before ``cutoff``, by default before the last load."""
    raw = _raw(spark, data_dir)
    return CB.build_diff(raw, cutoff or CB.before_last_load(raw), as_of)


# Export and generation -------------------------------------------------------

DEFAULT_ORG = "RX1"


def feed_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                org: str = DEFAULT_ORG, as_of: dt.datetime = DEFAULT_AS_OF,
                group_by: str = "vaccination_procedure_code") -> DataFrame:
    """Write the resolved events back out as spec-format feed files, one per group value.

    Without ``out_dir`` the files go to a fresh folder under the session's
    checkpoint folder.
    """
    target = out_dir or scratch_dir(spark, "feed-export")
    return EXP.write_feed(_fact(spark, data_dir, as_of), target, org, as_of, group_by)


DEFAULT_SEED = 20260501


def synthetic_feed(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seeded valid records, as many as there are raw records, for sizing test feeds like the real one."""
    return SYN.synthetic_feed(spark, _raw(spark, data_dir).count(), seed, as_of)


def quality_suite(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish, then run every registered check and report failures and pass or fail."""
    raw = _raw(spark, data_dir)
    return Q.quality_suite(build_models(raw, as_of), raw)


# Building blocks as standalone reports ---------------------------------------

def live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated records that take part in version resolution: valid and not deletes."""
    return R.live(_validated(spark, data_dir))


def summary_by_site_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved events and distinct patients per site, location, day, procedure and dose."""
    return M.summary_by_site_date(_deduped(spark, data_dir))


def summary_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved events, distinct patients and sites per product and day."""
    return M.summary_by_vaccine(_deduped(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free numbers 1..N for the distinct event ids of valid records, in id order."""
    ids = R.live(_validated(spark, data_dir)).select("unique_id").distinct()
    return KEYS.with_dense_id(ids, [F.col("unique_id").asc()], "event_key")


def _typed(staged: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    from immunis.functions import parsing as P

    makers = {
        "person_dob": lambda c: P.compact_date(c),
        "recorded_date": lambda c: P.compact_date(c),
        "expiry_date": lambda c: P.compact_date(c),
        "vaccination_datetime": P.compact_datetime,
        "dose_sequence": P.lenient_int,
        "dose_amount": P.lenient_double,
        "action_flag": P.action,
        "primary_source": P.primary_source,
    }
    cols = []
    for raw_name, typed_name in pairs:
        cols += [F.col(raw_name).alias(f"{typed_name}_raw" if raw_name == typed_name else raw_name),
                 makers[typed_name](F.col(raw_name)).alias(typed_name)]
    return staged.select("_source_file", "_loaded_at", "_line_no", *cols)


def compact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth, recorded and expiry dates typed from YYYYMMDD, beside their raw text."""
    return _typed(_staged(spark, data_dir), [
        ("person_dob_raw", "person_dob"), ("recorded_date_raw", "recorded_date"),
        ("expiry_date_raw", "expiry_date")])


def compact_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccination wall-clock time typed from YYYYMMDDThhmmss plus zone, beside its raw text."""
    return _typed(_staged(spark, data_dir), [("date_and_time_raw", "vaccination_datetime")])


def lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dose sequence and dose amount typed leniently, beside their raw text."""
    return _typed(_staged(spark, data_dir), [
        ("dose_sequence_raw", "dose_sequence"), ("dose_amount_raw", "dose_amount")])


def normalise_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased action flag and boolean primary source, beside their raw text."""
    return _typed(_staged(spark, data_dir), [
        ("action_flag", "action_flag"), ("primary_source_raw", "primary_source")])
