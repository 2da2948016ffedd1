"""How published details changed from load to load.

A load time is a distinct ``_loaded_at``; the state after it is what a full
build over the rows loaded until then gives. Nothing is rebuilt per load: an
event's state changes only when a version arrives that beats all earlier ones,
so each event's successive winners hold every state it ever had.

An event has at most one candidate per load time once the best version of each
load is picked, so later windows see at most one row per load and key, however
often a key repeats. One exchange by event id serves all of these windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunis import schema as S
from immunis.operators.marts import PATIENT_DETAILS
from immunis.operators.records import live, version_order
from immunis.plans.session import require_checkpoint_dir

#: Most halvings of a number's list of load times; enough for a billion loads.
_LEVELS = 30


def winners_by_load(validated: DataFrame, columns: list[str]) -> DataFrame:
    """Every version that was published at some time, one per event and load that brought it.

    A version wins when no earlier load brought a better one: updates beat news,
    then the later vaccination wins, then the later load.
    """
    keep = list(dict.fromkeys(["unique_id", "_loaded_at", "_source_file", "_line_no", "action_flag",
                               "vaccination_datetime", *columns]))
    best = Window.partitionBy("unique_id", "_loaded_at").orderBy(*version_order())
    strength = F.struct((F.col("action_flag") == "update").alias("update"), "vaccination_datetime")
    earlier = Window.partitionBy("unique_id").orderBy("_loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        live(validated).select(*keep).repartition("unique_id")
        .withColumn("_best", F.row_number().over(best)).filter("_best = 1").drop("_best")
        .withColumn("_strength", strength)
        .withColumn("_to_beat", F.max("_strength").over(earlier))
        .filter(F.col("_to_beat").isNull() | (F.col("_strength") >= F.col("_to_beat")))
        .drop("_strength", "_to_beat")
    )


def fact_change_feed(validated: DataFrame) -> DataFrame:
    """Every published event that a load added or changed, with its new values.

    Only the event's own fields are compared, NULL equal to NULL, so loading the
    same lines again is no change. Deletes retract nothing and never appear.
    """
    fields = list(S.FACT_FIELD_NAMES)
    by_load = Window.partitionBy("unique_id").orderBy("_loaded_at")
    values = F.struct(*fields)
    return (
        winners_by_load(validated, fields)
        .withColumn("_before", F.lag(values).over(by_load))
        .filter(~values.eqNullSafe(F.col("_before")))
        .select(
            F.col("unique_id").alias("vaccination_event_id"),
            F.col("_loaded_at").alias("changed_at"),
            F.when(F.col("_before").isNull(), "added").otherwise("changed").alias("change_type"),
            *fields,
        )
    )


def _blocks(start: Column, end: Column) -> Column:
    """Split positions ``start`` to ``end`` (exclusive) into aligned blocks of 1, 2, 4, ... positions.

    A range needs at most two blocks of each size, and a position lies in
    exactly one aligned block of each size.
    """
    def of_size(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level)
        first, last = F.ceil(start / size), F.floor(end / size)
        opens = F.when((first < last) & (first % 2 == 1), first)
        closes = F.when((first < last) & (last % 2 == 1), last - 1)
        return F.transform(F.array_compact(F.array(opens, closes)),
                           lambda block: F.struct(level.alias("_level"), block.cast("bigint").alias("_block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_LEVELS)), of_size))


def _stays(validated: DataFrame) -> DataFrame:
    """Details that events gave to an NHS number: from which load, and until which if they left it.

    An event leaves its number when a later version names another one. Of the
    rows of one number with the same first and last load only the latest line
    can ever be shown, so only that one is kept.
    """
    latest_first = Window.partitionBy("unique_id").orderBy(F.col("_loaded_at").desc())
    arrived = F.lead("nhs_number").over(latest_first) != F.col("nhs_number")
    return (
        winners_by_load(validated, ["nhs_number", *PATIENT_DETAILS])
        .withColumn("_arrived", F.when(arrived, F.col("_loaded_at")))
        .withColumn("_left", F.min("_arrived").over(latest_first.rowsBetween(Window.unboundedPreceding, -1)))
        .groupBy("nhs_number", "_loaded_at", "_left")
        .agg(F.max(F.struct("_loaded_at", "_source_file", "_line_no", F.struct(*PATIENT_DETAILS).alias("details")))
             .alias("_shown"))
    )


def dim_patient_history(validated: DataFrame) -> DataFrame:
    """Each NHS number's details with the period in which the patient dimension showed them.

    After a load, a number shows its most recently loaded event among those that
    still name it. Events that stay need a running maximum only. For those that
    later leave, the loads at which they counted are split into aligned blocks;
    the best event of each block is kept, and a load looks up the blocks it lies
    in. So a placeholder number that very many events leave is never compared
    event by event.
    """
    require_checkpoint_dir(validated.sparkSession)
    stays = _stays(validated).checkpoint(eager=True)
    left = stays.filter("_left IS NOT NULL")
    by_load = Window.partitionBy("nhs_number").orderBy("_at")
    loads = (
        stays.select("nhs_number", F.col("_loaded_at").alias("_at"),
                     F.when(F.col("_left").isNull(), F.col("_shown")).alias("_shown"))
        .unionByName(left.select("nhs_number", F.col("_left").alias("_at")), allowMissingColumns=True)
        .groupBy("nhs_number", "_at").agg(F.max("_shown").alias("_shown"))
        .withColumn("_position", F.row_number().over(by_load) - 1)
        .withColumn("_lasting", F.max("_shown").over(by_load))
        .drop("_shown")
    )
    affected = loads.join(left.select("nhs_number").distinct(), "nhs_number", "left_semi").select(
        "nhs_number", "_at", "_position")
    starts = affected.select("nhs_number", F.col("_at").alias("_loaded_at"), F.col("_position").alias("_from"))
    ends = affected.select("nhs_number", F.col("_at").alias("_left"), F.col("_position").alias("_to"))
    best = (
        left.join(starts, ["nhs_number", "_loaded_at"]).join(ends, ["nhs_number", "_left"])
        .select("nhs_number", "_shown", F.inline(_blocks(F.col("_from"), F.col("_to"))))
        .groupBy("nhs_number", "_level", "_block").agg(F.max("_shown").alias("_passing"))
    )
    passing = (
        affected.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))))
        .withColumn("_block", F.floor(F.col("_position") / F.pow(F.lit(2.0), F.col("_level"))))
        .join(best, ["nhs_number", "_level", "_block"])
        .groupBy("nhs_number", "_at").agg(F.max("_passing").alias("_passing"))
    )
    shown = loads.join(passing, ["nhs_number", "_at"], "left").select(
        "nhs_number", "_at", F.greatest("_lasting", "_passing")["details"].alias("_details"))
    return (
        shown.withColumn("_before", F.lag("_details").over(by_load))
        .filter(~F.col("_details").eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("_at").over(by_load))
        .filter("_details IS NOT NULL")
        .select("nhs_number", "_details.*", F.col("_at").alias("valid_from"), "valid_to",
                F.col("valid_to").isNull().alias("is_current"))
    )
