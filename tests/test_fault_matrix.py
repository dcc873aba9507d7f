"""Each injected fault is caught by the monitor built for it, and that monitor
stays silent on the untouched twin of the same batch."""

from pyspark.sql import functions as F

from lodestar.operators import detect
from lodestar.operators import faults as fi
from lodestar.plans import faults
from lodestar.plans.faults import fault_detection_matrix

EXPECTED = {
    ("null_spike", "null_spike"), ("resend", "duplicates"), ("country_recode", "category_drift"),
    ("method_shift", "category_drift"), ("dropped_field", "schema_drift"),
    ("scaled_capture", "reconciliation"), ("scaled_capture", "revenue_metric"),
}


def test_each_fault_fires_its_monitor_and_the_twin_stays_silent(spark, sf0001):
    rows = {(r.fault, r.monitor): r for r in fault_detection_matrix(spark, sf0001).collect()}
    for key in EXPECTED:
        assert rows[key].fired, key
        assert not rows[key].twin_fired, key


def test_variants_share_one_copy_of_the_earlier_batches(spark):
    rows = spark.range(100).select(F.format_string("b%02d", F.col("id") % 10).alias("batch_id"), F.col("id").alias("order_id"),
                                   F.col("id").alias("row_number"))
    now = rows.where("batch_id = 'b09'")
    stacked = faults._stack({"resend": fi.resend(now, "b09"), "healthy_twin": now}, rows.where("batch_id < 'b09'"))
    assert stacked.count() == 90 + 10 + 10      # no id of b09 is divisible by 4, so none is sent again


def test_numeric_drift_of_named_batches_equals_that_of_all(spark):
    values = spark.range(3000).select(F.format_string("b%02d", F.col("id") % 30).alias("batch_id"), F.when(
        F.col("id") % 30 >= 28, F.col("id") + 5000).otherwise(F.col("id")).cast("double").alias("amount"))
    rows = values.groupBy("batch_id").agg(F.count("*").alias("rows"))
    every = {r.batch_id: r for r in detect.numeric_drift(values, rows).collect()}
    assert set(every) == {"b28", "b29"}
    assert detect.numeric_drift(values, rows, judged=["b29", "b20"]).collect() == [every["b29"]]
