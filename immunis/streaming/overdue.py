"""Alerts for supplier feeds that stop arriving, kept current while the transfer log streams in.

Log lines may come in any order, even days late, so no time can be closed for good. The
arrivals seen so far are kept, one small row each, and every batch that brings new ones
judges the feeds again. A feed that stays silent is thus reported as soon as any other
file shows that its time is up. Lines that are read twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunis.operators.audit import parse_log
from immunis.plans import lake
from immunis.plans.session import apply_recommended, scratch_dir

ARRIVALS_TABLE = ("reference", "feed_arrivals")
OVERDUE_TABLE = ("reference", "overdue_feeds")

ARRIVALS_SCHEMA = "vaccine_type string, org_code string, received_at timestamp_ntz"
OVERDUE_SCHEMA = ("org_code string, vaccine_type string, last_received_at timestamp_ntz, overdue_since timestamp_ntz, "
                  "resumed_at timestamp_ntz, supplier_name string")

#: Type and organisation in the name of a feed file.
_FEED = r"(?s)\A(.*?)_Vaccinations_v5_([^_]*)_"


def feed_arrivals(log: DataFrame) -> DataFrame:
    """When each feed's files were received: vaccine type, organisation and time, without repeats."""
    return (
        parse_log(log)
        .select(F.regexp_extract("filename", _FEED, 1).alias("vaccine_type"), F.regexp_extract("filename", _FEED, 2).alias("org_code"),
                F.col("received_at").try_cast("timestamp_ntz").alias("received_at"), F.col("filename").rlike(_FEED).alias("is_feed"))
        .filter("is_feed AND received_at IS NOT NULL").drop("is_feed").distinct()
    )


def overdue_feeds(arrivals: DataFrame, suppliers: DataFrame, max_silence_days: int = 10) -> DataFrame:
    """Arrivals after which a feed was silent for too long, and when it resumed.

    The time is taken from the latest arrival of any feed, not from a clock.
    """
    known = arrivals.distinct()
    now = known.agg(F.max("received_at")).first()[0]
    following = F.lead("received_at").over(Window.partitionBy("vaccine_type", "org_code").orderBy("received_at"))
    due = F.col("received_at") + F.make_dt_interval(hours=F.lit(24 * max_silence_days))
    return (
        known.withColumn("resumed_at", following).withColumn("overdue_since", due)
        .filter((F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("overdue_since")))
                & (F.col("overdue_since") < F.lit(now).cast("timestamp_ntz")))
        .join(suppliers.select("org_code", "supplier_name"), "org_code", "left")
        .select("org_code", "vaccine_type", F.col("received_at").alias("last_received_at"), "overdue_since", "resumed_at", "supplier_name")
    )


def watch_feeds(log: DataFrame, suppliers: DataFrame, checkpoint: str, max_silence_days: int = 10,
                arrivals_table: tuple[str, str] = ARRIVALS_TABLE, overdue_table: tuple[str, str] = OVERDUE_TABLE,
                once: bool = True, poll: str = "1 minute"):
    """Keep ``overdue_table`` current from a stream of log lines (``line``).

    ``once`` takes what is there and stops; otherwise the running query is returned.
    A batch that is replayed after a stop adds no arrival and repeats no alert.
    """
    spark = log.sparkSession
    apply_recommended(spark)

    def held() -> DataFrame:
        if lake.register_existing(spark, *arrivals_table):
            return lake.read_table(spark, *arrivals_table)
        return spark.createDataFrame([], ARRIVALS_SCHEMA)

    def batch(lines: DataFrame, batch_id: int) -> None:
        # A batch has a session of its own. The tables are kept through the caller's, which would else read outdated lists of files.
        arrived = scratch_dir(spark, "arrivals")
        feed_arrivals(lines).write.parquet(arrived)
        new = spark.read.parquet(arrived).exceptAll(held().distinct()).checkpoint(eager=True)
        if not new.isEmpty():
            lake.append_table(new, *arrivals_table)
        # Judged even without new arrivals: an earlier try may have stopped in between.
        lake.replace_table(overdue_feeds(held(), suppliers, max_silence_days), *overdue_table)

    writer = log.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=poll).start()
