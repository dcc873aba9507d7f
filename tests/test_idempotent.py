"""Writing jobs are idempotent: running them again over the same input leaves
the written table unchanged."""

import pytest
from lodestar.session import fresh_path


def test_merge_keeps_stored_rows_missing_from_a_later_delivery(spark, odd_dir):
    from pyspark.sql import functions as F
    from lodestar.operators import sinks
    from lodestar.sources.tables import read_table
    path = fresh_path(spark, "merge-two-deliveries")
    changes = read_table(spark, odd_dir, "customer_directory")
    first = changes.where(F.col("customer_id") % 2 == 0)
    second = changes.where(F.col("customer_id") % 2 == 1)
    sinks.merge_latest(spark, first, path, ["customer_id"], ["updated_at"])
    stored = sinks.merge_latest(spark, second, path, ["customer_id"], ["updated_at"])
    assert stored.count() == changes.select("customer_id").distinct().count()


def test_an_unreadable_store_stops_the_merge(spark):
    import pytest
    from lodestar.operators import sinks
    path = fresh_path(spark, "unreadable")
    changes = spark.createDataFrame([(1, 5)], "id long, at long")
    sinks.merge_latest(spark, changes, path, ["id"], ["at"])
    changes.selectExpr("cast(id as string) id", "array(at) at").write.mode("overwrite").parquet(f"{path}/version=1")
    with pytest.raises(Exception):
        sinks.merge_latest(spark, changes, path, ["id"], ["at"])
    assert spark.read.parquet(f"{path}/version=1").count() == 1


def test_merge_goes_on_after_an_interrupted_one(spark, tmp_path):
    """Made-up rows; the second version was cut off while it was written."""
    from lodestar.operators import sinks

    def merge(*rows):
        changes = spark.createDataFrame(rows, "id long, value string, at long")
        return {r.id: r.value for r in sinks.merge_latest(spark, changes, str(tmp_path), ["id"], ["at"]).collect()}

    assert merge((1, "a", 1), (2, "b", 1)) == {1: "a", 2: "b"}
    stray = tmp_path / "version=2"
    spark.createDataFrame([(1, "lost", 9)], "id long, value string, at long").write.parquet(str(stray))
    (stray / "_SUCCESS").unlink()
    assert merge((2, "c", 2), (3, "d", 1)) == {1: "a", 2: "c", 3: "d"}
    assert merge((1, "old", 0)) == {1: "a", 2: "c", 3: "d"}
