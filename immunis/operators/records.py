"""Record layers: stage, parse, validate, resolve versions, publish the fact.

Each step is a pure ``DataFrame -> DataFrame`` function. ``stage``, ``parse``
and ``validate`` are single projections (no shuffle), so the chain from the
raw table to validated records is one pipelined stage. ``deduplicate`` is the
only shuffle: one hash exchange on the event key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunis import schema as S
from immunis.functions import parsing as P
from immunis.functions.time import stamp
from immunis.plans.session import require_checkpoint_dir

VALID = "valid"

MISSING = "missing_mandatory"


def _rules() -> list[tuple[Column, str]]:
    """Validation rules in the order they are tried, as (test, status) pairs."""
    c = F.col
    return [
        (P.is_blank(c("nhs_number")), MISSING),
        (F.length(c("nhs_number")) != 10, "invalid_nhs_number_length"),
        (P.is_blank(c("person_forename")), MISSING),
        (P.is_blank(c("person_surname")), MISSING),
        (c("person_dob").isNull(), "invalid_dob"),
        (~c("person_gender_code").isin("0", "1", "2", "9"), "invalid_gender_code"),
        (P.is_blank(c("person_postcode")), MISSING),
        (c("vaccination_datetime").isNull(), "invalid_datetime"),
        (P.is_blank(c("site_code")), MISSING),
        (P.is_blank(c("unique_id")), MISSING),
        (~c("action_flag").isin("new", "update", "delete"), "invalid_action_flag"),
        (c("primary_source").isNull(), "invalid_primary_source"),
        (P.is_blank(c("vaccination_procedure_code")), MISSING),
        (c("dose_sequence").isNull(), "invalid_dose_sequence"),
        (P.is_blank(c("location_code")), MISSING),
    ]


def stage(raw: DataFrame) -> DataFrame:
    """Rename raw columns to staged names; values, rows and repeats unchanged."""
    return raw.select(
        *[F.col(n) for n in S.LINEAGE],
        *[F.col(f).alias(S.staged_name(f)) for f in S.FIELD_NAMES],
    )


def parse(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Type dates, vaccination time, flags and numbers; keep every row.

    Unparseable values become NULL (``strict=True`` raises on a bad date
    instead). ``DATE_AND_TIME`` becomes ``vaccination_datetime``, a wall-clock
    TIMESTAMP_NTZ.
    """
    def typed(field: str) -> Column:
        src = F.col(S.staged_name(field))
        if field in ("PERSON_DOB", "RECORDED_DATE", "EXPIRY_DATE"):
            out = P.compact_date(src, strict=strict)
        elif field == "DATE_AND_TIME":
            out = P.compact_datetime(src)
        elif field == "PRIMARY_SOURCE":
            out = P.primary_source(src)
        elif field == "DOSE_SEQUENCE":
            out = P.lenient_int(src)
        elif field == "DOSE_AMOUNT":
            out = P.lenient_double(src)
        elif field == "ACTION_FLAG":
            out = P.action(src)
        else:
            out = src
        return out.alias(S.parsed_name(field))

    return staged.select(*[F.col(n) for n in S.LINEAGE], *[typed(f) for f in S.FIELD_NAMES])


def validation_status(rules: list[tuple[Column, str]] | None = None) -> Column:
    """The first rule that holds, else ``valid``; a NULL test never fires."""
    rules = rules or _rules()
    expr = None
    for test, status in rules:
        expr = F.when(test, F.lit(status)) if expr is None else expr.when(test, F.lit(status))
    return expr.otherwise(F.lit(VALID))


def failed_rules() -> Column:
    """Numbers, from 1 and ascending, of all rules that hold, each judged on its own."""
    return F.array_compact(F.array(*[F.when(test, n) for n, (test, _) in enumerate(_rules(), 1)]))


def validate(parsed: DataFrame) -> DataFrame:
    """Add ``validation_status``: the first of fifteen ordered rules that fails."""
    return parsed.withColumn("validation_status", validation_status())


def live(validated: DataFrame) -> DataFrame:
    """Valid records that are not deletes; a NULL action is dropped too.

    A delete never retracts an earlier version: it is simply left out here,
    so the version it meant to remove can still win.
    """
    return validated.filter(
        (F.col("validation_status") == VALID) & (F.col("action_flag") != "delete")
    )


def first_loads(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per line of a feed file: ``columns`` as the line was first loaded.

    Loading a file again repeats its lines; only the earliest load counts.
    """
    first = F.min_by(F.struct("_loaded_at", *columns), "_loaded_at").alias("_first")
    return rows.groupBy("_source_file", "_line_no").agg(first).select("_source_file", "_line_no", "_first.*")


def load_order_desc() -> list[Column]:
    """Latest load first: ``_loaded_at``, then ``_source_file``, then ``_line_no``."""
    return [F.col("_loaded_at").desc(), F.col("_source_file").desc(), F.col("_line_no").desc()]


def version_order() -> list[Column]:
    """Winning version first: updates before news, later time, later load."""
    return [
        F.when(F.col("action_flag") == "update", 0).otherwise(1).asc(),
        F.col("vaccination_datetime").desc_nulls_last(),
        *load_order_desc(),
    ]


def strength() -> Column:
    """What decides between two live versions of an event: the greater value wins, as in ``version_order``."""
    return F.struct((F.col("action_flag") == "update").alias("update"), "vaccination_datetime",
                    "_loaded_at", "_source_file", "_line_no")


def winning(live_rows: DataFrame, key: str = "unique_id") -> DataFrame:
    """The first row of each key in ``version_order``.

    Rows are dealt by key before they are ranked. Otherwise Spark would also sort
    them before the exchange, and one split of a well compressed file holds
    gigabytes of such wide rows.
    """
    w = Window.partitionBy(key).orderBy(*version_order())
    return (
        live_rows.repartition(key).withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


#: The bits of 32,768 rows of a file stand together in 4 KB. Up to this many such groups (about 100 MB) are
#: sent to every task, instead of shuffling whole rows to them.
BROADCAST_MAPS = 25_000


def _beaten(live_rows: DataFrame, key: str) -> DataFrame:
    """Which stored rows lose to another version of their key: a bit for each row of ``_file``, by ``_group``."""
    row = F.col("_row") + 1  # bitmaps count from 1
    # Half of a SHA-256 stands for the key: event ids are long texts and most of what is shuffled here.
    digest = F.substring(F.unhex(F.sha2(F.col(key).cast("string"), 256)), 1, 16)
    return (
        live_rows.select(digest.alias("_key"), "action_flag", "vaccination_datetime", *S.LINEAGE,
                         F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        .repartition("_key")
        .withColumn("_rank", F.row_number().over(Window.partitionBy("_key").orderBy(*version_order())))
        .filter("_rank > 1")
        .groupBy("_file", F.bitmap_bucket_number(row).alias("_group"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(row)).alias("_bits"))
    )


def deduplicate_stored(stored: DataFrame, key: str = "unique_id") -> DataFrame:
    """``deduplicate`` for validated records that are read from files, with no shuffle since.

    Only the columns that decide between versions are shuffled. Whole records are
    read where they lie, and those that lose are left out by their place in the files.
    """
    require_checkpoint_dir(stored.sparkSession)
    rows = live(stored)
    beaten = _beaten(rows, key).checkpoint(eager=True)
    if beaten.count() <= BROADCAST_MAPS:
        beaten = F.broadcast(beaten)
    row = F.col("_metadata.row_index") + 1
    placed = rows.select(*stored.columns, F.col("_metadata.file_path").alias("_file"),
                         F.bitmap_bucket_number(row).alias("_group"), F.bitmap_bit_position(row).alias("_bit"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    lost = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (F.col("_bit") % 8 + 1).cast("int"))) != 0
    return (
        placed.join(beaten, ["_file", "_group"], "left")
        .filter(F.col("_bits").isNull() | ~lost)
        .select(*stored.columns, F.lit(1).cast("bigint").alias("_row_rank"))
    )


def deduplicate(validated: DataFrame, key: str = "unique_id") -> DataFrame:
    """One winning row per event key among live records, with ``_row_rank = 1``.

    Deletes do not retract (see ``live``).
    """
    return winning(live(validated), key).withColumn("_row_rank", F.lit(1).cast("bigint"))


def _in_files(rows: DataFrame) -> bool:
    """Whether each row still has its place in the Parquet file that it is read from."""
    try:
        rows.select("_metadata.row_index")
    except AnalysisException:
        return False
    return True


def resolve(validated: DataFrame, key: str = "unique_id") -> DataFrame:
    """``deduplicate`` at once, for building tables; whole records are shuffled only if they have no place in files."""
    return deduplicate_stored(validated, key) if _in_files(validated) else deduplicate(validated, key)


def fact(deduped: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The fact table: one current row per resolved event, no dimension keys."""
    return deduped.select(
        F.col("unique_id").alias("vaccination_event_id"),
        *[F.col(n) for n in S.FACT_FIELD_NAMES],
        stamp(as_of).alias("_valid_from"),
        F.lit(True).alias("_is_current"),
        F.col("_loaded_at"),
    )


def unresolved_fact(validated: DataFrame, as_of: dt.datetime) -> DataFrame:
    """A fact built from every live record, skipping version resolution.

    Used to exercise the uniqueness checks, which find nothing on a correctly
    resolved fact table.
    """
    return fact(live(validated), as_of)
