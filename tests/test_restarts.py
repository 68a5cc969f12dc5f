"""Jobs that run again: after new files arrive, and over the same store."""

import os
import shutil

from pyspark.sql import functions as F

from siftwell.plans import intake
from siftwell.sources.tables import FEED_TABLE, read_feed


def test_new_deliveries_are_gated_and_landed_once(spark, small_dir, tmp_path):
    data, store = str(tmp_path / "data"), str(tmp_path / "store")
    os.makedirs(data)
    for feed in FEED_TABLE.values():
        shutil.copy(f"{small_dir}/{feed}.parquet", data)
    arrivals = spark.read.parquet(f"{small_dir}/file_arrivals.parquet")
    last = arrivals.agg(F.max("file_name")).first()[0]
    arrivals.where(F.col("file_name") < last).write.parquet(f"{data}/file_arrivals.parquet")
    first = intake.file_intake_gate(spark, data, store).count()
    arrivals.where(F.col("file_name") >= last).write.mode("append").parquet(f"{data}/file_arrivals.parquet")
    assert first < intake.file_intake_gate(spark, data, store).count() == arrivals.count()
    landed = spark.read.parquet(f"{store}/landing/dataset=orders").count()
    assert intake.file_intake_gate(spark, data, store).count() == arrivals.count()
    accepted = intake.accepted_deliveries(spark, data, "orders").drop("dataset_type")
    expected = read_feed(spark, data, "orders").join(accepted, ["file_name", "arrived_at"], "left_semi").count()
    assert landed == expected == spark.read.parquet(f"{store}/landing/dataset=orders").count()
