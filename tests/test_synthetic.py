"""Synthetic records depend only on the seed and the ids, and are always valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from immunis import schema as S
from immunis.operators import analytics as A
from immunis.operators import records as R
from immunis.sources import synthetic as SYN

AS_OF = dt.datetime(2026, 5, 1)


def test_same_records_however_partitioned(spark):
    a = SYN.synthetic_feed(spark, 3000, 7, AS_OF)
    b = SYN.synthetic_records(spark.range(3000).repartition(11), 7, AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = SYN.synthetic_feed(spark, 3000, 8, AS_OF)
    assert a.exceptAll(c).count() > 0


def test_records_validate_and_carry_good_check_digits(spark):
    recs = SYN.synthetic_feed(spark, 2000, 3, AS_OF).select(
        F.lit("synthetic.csv").alias("_source_file"), F.lit(None).cast("timestamp_ntz").alias("_loaded_at"),
        F.col("record_id").alias("_line_no"), *[F.col(f) for f in S.FIELD_NAMES])
    statuses = {r.validation_status for r in R.validate(R.parse(R.stage(recs))).collect()}
    assert statuses == {"valid"}
    digits = A.nhs_check_digits(recs)
    assert digits.filter(~F.col("is_valid")).count() == 0
    types = {r.vaccine_type for r in SYN.synthetic_feed(spark, 2000, 3, AS_OF).collect()}
    assert types == set(SYN.CATALOGUE)
