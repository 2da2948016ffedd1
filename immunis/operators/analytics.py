"""Operational reports over the record layers.

Supplier feedback, version audits, reload detection, identity conflicts,
load latency and dose courses. Every report is a keyed aggregation or window
that Spark partially aggregates before its shuffle, so the mass-vaccination
site and the shared placeholder NHS number are pre-combined on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunis import schema as S
from immunis.functions import patterns as PT
from immunis.functions.parsing import is_blank
from immunis.functions.time import hours_between
from immunis.operators.keys import positions_within_groups
from immunis.operators.records import VALID

PLACEHOLDER_NHS = "0000000000"


def validation_status_by_file(validated: DataFrame) -> DataFrame:
    """Records and distinct line numbers per feed file and validation status."""
    return validated.groupBy("_source_file", "validation_status").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("_line_no").alias("distinct_lines"),
    )


def event_version_history(validated: DataFrame) -> DataFrame:
    """Per event id: versions by action and validity, and the winning version.

    One grouped aggregation. The winner is the greatest row under the order
    that resolves versions (live rows first, then update before new, later
    vaccination time, later load), which is exactly the row
    ``deduplicate`` keeps; ids with no live row have no winner.
    """
    a = F.col("action_flag")
    is_live = _is_live()
    order = _resolution_order()
    winner = F.struct(a.alias("action"), "_loaded_at", "_source_file", "_line_no")
    counts = (
        validated.filter(~is_blank(F.col("unique_id")))
        .groupBy("unique_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(a == "new").cast("bigint").alias("new_count"),
            F.count_if(a == "update").cast("bigint").alias("update_count"),
            F.count_if(a == "delete").cast("bigint").alias("delete_count"),
            F.count_if(F.col("validation_status") != VALID).cast("bigint").alias("invalid_count"),
            F.max(is_live).alias("_has_live"),
            F.max_by(winner, order).alias("_w"),
        )
    )
    return counts.select(
        "unique_id", "versions", "new_count", "update_count", "delete_count", "invalid_count",
        F.when(F.col("_has_live"), F.col("_w.action")).alias("winner_action"),
        F.when(F.col("_has_live"), F.col("_w._loaded_at")).alias("winner_loaded_at"),
        F.when(F.col("_has_live"), F.col("_w._source_file")).alias("winner_source_file"),
        F.when(F.col("_has_live"), F.col("_w._line_no")).alias("winner_line_no"),
    )


def _resolution_order() -> F.Column:
    """Order under which the greatest row of an event id is its winning version."""
    a = F.col("action_flag")
    return F.struct(
        _is_live().cast("int").alias("live"),
        (a == "update").cast("int").alias("update"),
        F.col("vaccination_datetime"), F.col("_loaded_at"), F.col("_source_file"), F.col("_line_no"),
    )


def _is_live() -> F.Column:
    return F.coalesce(
        (F.col("validation_status") == VALID) & (F.col("action_flag") != "delete"), F.lit(False))


def deleted_but_live_events(validated: DataFrame) -> DataFrame:
    """Published events for which a valid delete arrived; deletes never retract.

    One grouped aggregation per event id finds its winning live version (the
    published fact row) and counts its valid deletes.
    """
    is_delete = (F.col("validation_status") == VALID) & (F.col("action_flag") == "delete")
    winner = F.struct("nhs_number", "site_code", "vaccination_datetime", "action_flag", "_loaded_at")
    per_id = validated.groupBy("unique_id").agg(
        F.max(_is_live()).alias("_has_live"),
        F.max_by(winner, _resolution_order()).alias("_w"),
        F.count_if(is_delete).alias("delete_count"),
        F.max(F.when(is_delete, F.col("_loaded_at"))).alias("latest_delete_loaded_at"),
    )
    return per_id.filter(F.col("_has_live") & (F.col("delete_count") > 0)).select(
        F.col("unique_id").alias("vaccination_event_id"),
        F.col("_w.nhs_number").alias("nhs_number"),
        F.col("_w.site_code").alias("site_code"),
        F.col("_w.vaccination_datetime").alias("vaccination_datetime"),
        F.col("_w.action_flag").alias("live_action"),
        F.col("_w._loaded_at").alias("live_loaded_at"),
        F.col("delete_count").cast("bigint").alias("delete_count"),
        "latest_delete_loaded_at",
        (F.col("latest_delete_loaded_at") > F.col("_w._loaded_at")).alias("delete_after_live"),
    )


def reloaded_rows(raw: DataFrame) -> DataFrame:
    """Raw lines appended more than once, by reloads or repeated appends.

    Repeated lines are found first with a hash count per (file, line); only
    their rows go on to the content comparison, which takes the least and
    greatest record (as a struct of all 34 fields) of each line; they are
    equal exactly when every copy is.
    """
    key = ["_source_file", "_line_no"]
    repeated = (
        raw.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*key)
    )
    record = F.struct(*[F.col(f) for f in S.FIELD_NAMES])
    return (
        raw.join(repeated, key, "left_semi")
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("_loaded_at").alias("loads"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
            F.min(record).alias("_least"),
            F.max(record).alias("_greatest"),
        )
        .select(
            "_source_file", "_line_no", "copies", "loads", "first_loaded_at", "last_loaded_at",
            F.col("_least").eqNullSafe(F.col("_greatest")).alias("same_content"),
        )
    )


def _name_key() -> F.Column:
    fore = F.upper(F.trim(F.col("person_forename")))
    sur = F.upper(F.trim(F.col("person_surname")))
    return F.when(fore.isNotNull() | sur.isNotNull(), F.struct(fore.alias("f"), sur.alias("s")))


def patient_identity_conflicts(deduped: DataFrame) -> DataFrame:
    """NHS numbers whose resolved events disagree on birth date, gender or name."""
    return (
        deduped.groupBy("nhs_number")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("person_dob").alias("dob_values"),
            F.count_distinct("person_gender_code").alias("gender_values"),
            F.count_distinct(_name_key()).alias("name_values"),
        )
        .filter((F.col("dob_values") > 1) | (F.col("gender_values") > 1) | (F.col("name_values") > 1))
    )


def _latency(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("vaccination_datetime").isNotNull()).select(
        "site_code",
        hours_between(F.col("_loaded_at"), F.col("vaccination_datetime")).alias("latency_hours"),
    )


def load_latency_by_site(parsed: DataFrame, late_after_days: float = 14) -> DataFrame:
    """Hours from vaccination to load per site code: min, max, mean and late rows."""
    lat = F.col("latency_hours")
    return _latency(parsed).groupBy("site_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(lat).alias("min_latency_hours"),
        F.max(lat).alias("max_latency_hours"),
        F.avg(lat).alias("avg_latency_hours"),
        F.count_if(lat > F.lit(float(late_after_days) * 24.0)).cast("bigint").alias("late_records"),
    )


def load_latency_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of load latency per site.

    ``percentile_approx`` keeps a mergeable quantile sketch per site, so the
    hot site is summarised on every map task and merged, never sorted whole.
    Results are actual latency values with rank error at most
    ``records / accuracy``.
    """
    return (
        _latency(parsed)
        .groupBy("site_code")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.percentile_approx("latency_hours", [0.5, 0.95], accuracy).alias("_q"),
        )
        .select(
            "site_code", "records",
            F.col("_q")[0].alias("p50_latency_hours"),
            F.col("_q")[1].alias("p95_latency_hours"),
        )
    )


def approx_unique_patients_by_site_date(deduped: DataFrame) -> DataFrame:
    """Events and distinct patients per site and day.

    A site sees few patients in a day, so an exact count, combined before the
    shuffle, is cheaper than a sketch of fixed size for every group.
    """
    return (
        deduped.groupBy("site_code", F.to_date("vaccination_datetime").alias("vaccination_date"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("nhs_number").cast("double").alias("approx_unique_patients"),
        )
    )


def _traceable(fact: DataFrame) -> DataFrame:
    """Vaccinations whose NHS number names one patient."""
    return fact.filter(PT.matches(F.col("nhs_number"), PT.NHS) & (F.col("nhs_number") != PLACEHOLDER_NHS))


def _courses(fact: DataFrame) -> DataFrame:
    """Each vaccination with its position in its course, and the event and days before it."""
    rows = _traceable(fact).select(
        "vaccination_event_id", "nhs_number", "indication_code", "vaccination_datetime", "dose_sequence",
        F.struct(F.to_date("vaccination_datetime").alias("day"), "vaccination_event_id").alias("_own"),
    )
    placed = positions_within_groups(
        rows, ["nhs_number", "indication_code"], ["vaccination_datetime", "vaccination_event_id"],
        carry="_own", position="course_position", previous="_previous",
    )
    return placed.select(
        "vaccination_event_id", "nhs_number", "indication_code", "vaccination_datetime",
        "dose_sequence", "course_position",
        F.date_diff(F.col("_own.day"), F.col("_previous.day")).alias("days_since_previous"),
        F.col("_previous.vaccination_event_id").alias("previous_event_id"),
    )


def patient_dose_history(fact: DataFrame) -> DataFrame:
    """Each vaccination's place in the patient's course for its indication.

    Positions are counted in vaccination-time order (then event id) within
    each patient and indication, with the whole days since the previous
    vaccination of the course. Counting uses ``positions_within_groups``, so
    a number shared by very many records is split across tasks.
    """
    return _courses(fact).drop("previous_event_id").withColumn(
        "sequence_mismatch", F.col("dose_sequence") != F.col("course_position"))


def dose_course_gaps(fact: DataFrame, intervals: DataFrame) -> DataFrame:
    """Vaccinations given sooner after the previous one than the minimum for their indication and dose.

    The minimum is looked up by the recorded dose number. Vaccinations without a
    minimum are not listed but still count as the previous one.
    """
    minimum = intervals.groupBy("indication_code", F.col("dose_number").alias("dose_sequence")).agg(
        F.max("min_interval_days").alias("min_interval_days"))
    early = F.col("min_interval_days") - F.col("days_since_previous")
    return (
        _courses(fact).filter("days_since_previous IS NOT NULL")
        .join(minimum, ["indication_code", "dose_sequence"])
        .filter(early > 0)
        .select("vaccination_event_id", "nhs_number", "indication_code", "vaccination_datetime",
                F.col("dose_sequence").cast("int").alias("dose_sequence"), "previous_event_id",
                "days_since_previous", "min_interval_days", early.alias("days_early"))
    )


def double_vaccinations(fact: DataFrame, within_days: int = 14) -> DataFrame:
    """Vaccinations whose patient had the same product at most ``within_days`` days before, under another event id.

    They are double entries or doses given twice. Vaccinations are placed in
    order per patient and product; for the few that follow closely, the earlier
    ones are those before their place less the ones of days too long ago, which
    come from counts per day. So no two records are ever compared as a pair.
    """
    key = ["nhs_number", "vaccine_product_code"]
    rows = _traceable(fact).filter(~is_blank(F.col("vaccine_product_code"))).select(
        "vaccination_event_id", *key, "site_code", "vaccination_datetime",
        F.struct(F.to_date("vaccination_datetime").alias("day"), "vaccination_event_id", "site_code").alias("_own"))
    placed = positions_within_groups(rows, key, ["vaccination_datetime", "vaccination_event_id"], carry="_own")
    gap = F.date_diff(F.col("_own.day"), F.col("_previous.day"))
    close = placed.filter(gap <= within_days).select(
        "vaccination_event_id", *key, "site_code", "_position", F.col("_own.day").alias("_day"), "_previous",
        gap.alias("days_since_previous"))
    before = Window.partitionBy(*key).orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -within_days - 1)
    long_ago = (
        rows.select(*key, F.col("_own.day").alias("_day")).groupBy(*key, "_day").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_long_ago", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    )
    return close.join(long_ago, [*key, "_day"]).select(
        "vaccination_event_id", *key, "site_code", F.col("_previous.vaccination_event_id").alias("previous_event_id"),
        F.col("_previous.site_code").alias("previous_site_code"), "days_since_previous",
        (F.col("_position") - 1 - F.col("_long_ago")).alias("earlier_count"))


def second_dose_waiting_curve(fact: DataFrame) -> DataFrame:
    """How many patients still wait for the second vaccination of a course after so many days.

    A wait lasts from the first to the second vaccination. One without a second is
    cut off on the last day of the data: it counts as waiting up to then, so courses
    that began lately do not look like refusals. Each day's share of waits that end
    is taken among those known to have lasted that long, and the shares are multiplied
    (the Kaplan-Meier estimate).
    """
    places = _courses(fact).select(
        "nhs_number", "indication_code", "course_position", "days_since_previous",
        F.to_date("vaccination_datetime").alias("_day"))
    last_day = places.agg(F.max("_day")).first()[0]
    waits = (
        places.filter("course_position <= 2").groupBy("nhs_number", "indication_code")
        .agg(F.min("_day").alias("_start"),
             F.max(F.when(F.col("course_position") == 2, F.col("days_since_previous"))).alias("_waited"))
        .select("indication_code", F.col("_waited").isNotNull().alias("_ended"),
                F.coalesce("_waited", F.date_diff(F.lit(last_day), "_start")).alias("days"))
    )
    longer = Window.partitionBy("indication_code").orderBy(F.col("days").desc())
    so_far = Window.partitionBy("indication_code").orderBy("days")
    return (
        waits.groupBy("indication_code", "days")
        .agg(F.count(F.lit(1)).alias("_waits"), F.count_if("_ended").cast("bigint").alias("second_doses"))
        .withColumn("at_risk", F.sum("_waits").over(longer))
        .filter("second_doses > 0")
        .withColumn("still_waiting_share", F.product(1 - F.col("second_doses") / F.col("at_risk")).over(so_far))
        .select("indication_code", "days", "at_risk", "second_doses", "still_waiting_share")
    )


def next_dose_call_list(fact: DataFrame, patients: DataFrame, intervals: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Patients whose next dose of a course is due by ``as_of``, with the details needed to invite them.

    A dose is due once its minimum interval after the course's latest vaccination has
    passed. Courses whose next dose has no interval are complete. By default the list
    is drawn up for the last day of the data; later vaccinations are ignored.
    """
    given = _traceable(fact).select("nhs_number", "indication_code", "dose_sequence", F.to_date("vaccination_datetime").alias("_day"))
    today = F.lit(as_of or given.agg(F.max("_day")).first()[0]).cast("date")
    courses = given.filter(F.col("_day") <= today).groupBy("nhs_number", "indication_code").agg(
        F.max("_day").alias("last_vaccinated"), (F.max("dose_sequence") + 1).cast("bigint").alias("next_dose"))
    minimum = intervals.groupBy("indication_code", F.col("dose_number").alias("next_dose")).agg(
        F.max("min_interval_days").cast("int").alias("_wait"))
    return (
        courses.join(minimum, ["indication_code", "next_dose"])
        .withColumn("due_from", F.date_add("last_vaccinated", F.col("_wait")))
        .filter(F.col("due_from") <= today)
        .join(patients.select("nhs_number", "person_forename", "person_surname", "person_dob", "person_postcode"), "nhs_number")
        .select("nhs_number", "indication_code", "next_dose", "last_vaccinated", "due_from",
                F.date_diff(today, "due_from").alias("days_waiting"),
                "person_forename", "person_surname", "person_dob", "person_postcode")
    )


def _completed_years(born: F.Column, on: F.Column) -> F.Column:
    """Age in completed years; who was born on 29 February completes one on 1 March in common years."""
    before_birthday = F.struct(F.month(on), F.day(on)) < F.struct(F.month(born), F.day(born))
    return F.year(on) - F.year(born) - before_birthday.cast("int")


def weekly_uptake(fact: DataFrame) -> DataFrame:
    """Patients newly reached each week, and in total so far, per indication and ten-year age band.

    A patient is reached for an indication by the first vaccination of the
    course. Weeks start on Monday; the band is NULL for a birth date after it.
    """
    first = _traceable(fact).groupBy("nhs_number", "indication_code").agg(
        F.min(F.struct("vaccination_datetime", "vaccination_event_id", "person_dob")).alias("first"))
    given, born = F.to_date("first.vaccination_datetime"), F.col("first.person_dob")
    band = F.floor(_completed_years(born, given) / 10) * 10
    so_far = Window.partitionBy("indication_code", "age_band").orderBy("week_start")
    return (
        first.groupBy(
            "indication_code",
            F.when(born <= given, band).cast("int").alias("age_band"),
            F.trunc(given, "week").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("new_patients"))
        .withColumn("cumulative_patients", F.sum("new_patients").over(so_far))
    )


def nhs_check_digits(raw: DataFrame, column: str = "NHS_NUMBER") -> DataFrame:
    """Expected check digit and validity for every distinct ten-digit NHS number.

    Digits 1-9 are weighted 10 down to 2; the check digit is 11 minus the sum
    modulo 11, with 11 read as 0 and 10 meaning the number is unusable.
    """
    n = F.col("nhs_number")
    weighted = sum(
        F.substring(n, i, 1).cast("int") * F.lit(11 - i) for i in range(1, 10)
    )
    raw_digit = F.lit(11) - F.pmod(weighted, F.lit(11))
    expected = F.when(raw_digit == 11, F.lit(0)).when(raw_digit == 10, F.lit(None)).otherwise(raw_digit)
    return (
        raw.filter(PT.matches(F.col(column), PT.NHS))
        .groupBy(F.col(column).alias("nhs_number"))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select(
            "nhs_number",
            expected.cast("int").alias("expected_digit"),
            F.coalesce(expected == F.substring(n, 10, 1).cast("int"), F.lit(False)).alias("is_valid"),
            "record_count",
        )
    )


def site_day_latency_sla(parsed: DataFrame, within_days: int = 14) -> DataFrame:
    """Share of each site's records that were loaded in time, per vaccination day.

    A record is a line of a file and counts by its first load, so loading a file
    again makes nothing late. Exactly ``within_days`` times 24 hours is in time.
    """
    first = parsed.groupBy("_source_file", "_line_no").agg(
        F.min(F.struct("_loaded_at", "vaccination_datetime", "site_code")).alias("first")).select("first.*")
    late = F.timestamp_diff("MICROSECOND", F.col("vaccination_datetime"), F.col("_loaded_at")) > within_days * 86_400_000_000
    counted = (
        first.where("vaccination_datetime IS NOT NULL")
        .groupBy("site_code", F.to_date("vaccination_datetime").alias("vaccination_date"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(~late).cast("bigint").alias("on_time_records"))
    )
    return counted.withColumn("on_time_share", F.col("on_time_records") / F.col("records"))


def batch_recall_summary(fact: DataFrame) -> DataFrame:
    """What a recall of each vaccine batch would reach: vaccinations, patients, sites and dates.

    Spellings of a batch number that differ in case or outer spaces are one batch;
    blank numbers are NULL, the doses that cannot be traced.
    """
    given = F.to_date("vaccination_datetime")
    return (
        fact.groupBy("vaccine_product_code", F.nullif(F.upper(F.trim("batch_number")), F.lit("")).alias("batch_number"))
        .agg(
            F.count(F.lit(1)).alias("vaccinations"),
            F.count_distinct("nhs_number").alias("patients"),
            F.count_distinct("site_code").alias("sites"),
            F.min(given).alias("first_used"),
            F.max(given).alias("last_used"),
            F.count_if(given > F.col("expiry_date")).cast("bigint").alias("given_after_expiry"),
        )
    )
