"""Load reports, histories and reprocessed files against delivery-by-delivery runs in plain
Python, in one go and resumed, and stopped runs against single ones."""

import os
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from siftwell.operators.buckets import BucketTable, RunTable
from siftwell.operators.sinks import Ledger
from siftwell.plans import history, warehouse
from siftwell.plans.intake import accepted_deliveries
from siftwell.sources.tables import read_feed


def in_order(spark, d, dataset, deliveries=None):
    """Validated rows of each accepted delivery, in arrival order, with target values if they are loadable."""
    spec = warehouse.LOADS[dataset]
    deliveries = deliveries or [tuple(r) for r in accepted_deliveries(spark, d, dataset).select("arrived_at", "file_name").collect()]
    rows = warehouse.validate_for_load(read_feed(spark, d, dataset).withColumn("_copy", F.lit(1)), spec).withColumn("_ok", warehouse.is_loadable(spec))
    values = {k: v.alias(f"t_{k}") for k, v in spec.project().items()}
    out = {u: [] for u in sorted(deliveries)}
    for r in rows.select("*", *values.values()).collect():
        if (r.arrived_at, r.file_name) in out:
            out[r.arrived_at, r.file_name].append(r)
    return {u: sorted(own, key=lambda r: r.line_no) for u, own in out.items()}


class Stopped(Exception):
    pass


@pytest.mark.parametrize("dataset", list(warehouse.LOADS))
def test_stopped_load_writes_side_tables_once(spark, small_dir, tmp_path, monkeypatch, dataset):
    """A run that ends before its ledger entry is taken up again, though more files have arrived since."""
    d, store, once = str(tmp_path / "data"), str(tmp_path / "store"), str(tmp_path / "once")
    shutil.copytree(small_dir, d)
    spec, record = warehouse.LOADS[dataset], Ledger.record

    def stop(self, entries):
        if self.path.endswith("/load_ledger"):
            raise Stopped
        record(self, entries)

    monkeypatch.setattr(Ledger, "record", stop)
    with pytest.raises(Stopped):
        warehouse.run_load(spark, d, spec, store, max_deliveries=1)
    monkeypatch.setattr(Ledger, "record", record)
    again, single = (warehouse.run_load(spark, d, spec, s) for s in (store, once))
    assert again.target.exceptAll(single.target).count() == single.target.exceptAll(again.target).count() == 0
    tables = [f"quarantine/{dataset}", "load_reports", *(["data_quality_scores", "cleaning_log"] if dataset == "orders" else [])]
    for table in tables:
        a, b = (spark.read.parquet(f"{s}/{table}").drop("run") for s in (store, once))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0 < b.count()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("at_once", [None, 1])
def test_customer_history(spark, data_root, tmp_path, which, at_once):
    d, store = os.path.join(data_root, which), str(tmp_path / "store")
    if at_once:
        history.customer_history(spark, d, store, at_once)
    found = history.customer_history(spark, d, store)
    expected = defaultdict(list)
    for rows in in_order(spark, d, "customers").values():
        for r in rows:
            if r.outcome != "rejected":
                city = None if (r.city or "").strip() in ("", "NULL", "null", "None", "none", "N/A", "n/a", "NA", "na") else r.city.strip()
                details, own = (r.t_email, r.t_country, city, r.t_customer_segment), expected[r.t_customer_id]
                if not own or own[-1][0] != details:
                    own.append((details, r.arrived_at))
    rows = {(c, i, *v, start, versions[i][1] if i < len(versions) else None, i == len(versions)) for c, versions in expected.items() for i, (v, start) in enumerate(versions, 1)}
    assert {tuple(r) for r in found.collect()} == rows and found.count() == len(rows)
    assert history.customer_history(spark, d, store).exceptAll(found).count() == 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("at_once", [None, 3])
def test_product_catalogues(spark, data_root, tmp_path, which, at_once):
    d, store = os.path.join(data_root, which), str(tmp_path / "store")
    if at_once:
        history.product_catalogue_sync(spark, d, store, at_once)
    found = {r.product_id: tuple(r)[4:] for r in history.product_catalogue_sync(spark, d, store).collect()}
    state = {}
    for unit, rows in in_order(spark, d, "products").items():
        listed = {r.t_product_id for r in rows if r.product_id and r.product_id.strip() not in ("", "NULL", "null", "None", "none", "N/A", "n/a", "NA", "na")}
        for p in listed:
            first, _, gone, _, times = state.get(p, (unit[0], None, False, None, 0))
            state[p] = (first, unit[0], False, None, times + gone)
        for p in state.keys() - listed:
            first, last, gone, when, times = state[p]
            state[p] = (first, last, True, when or unit[0], times)
    loaded = {r.product_id for r in warehouse.products_full_run(spark, d, store).collect()}
    assert found == {p: s for p, s in state.items() if p in loaded}
    on_sale = history.current_products(spark, d, store)
    assert on_sale.count() == sum(not s[2] for s in found.values())


def test_untouched_buckets_stay(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), ["k"], 8)
    table.rewrite(spark.range(0), lambda _: spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v")))
    before = table.folders()
    new = spark.createDataFrame([(3, "new"), (1000, "new")], "k long, v string")
    change = table.rewrite(new, lambda now: now.join(new, "k", "left_anti").unionByName(new))
    after = BucketTable(spark, str(tmp_path / "t"), ["k"], 99).folders()
    assert {b for b in after if after[b] != before.get(b)} == set(change.buckets) and len(change.buckets) <= 2
    assert change.rows_after - change.rows_before == 1 and table.read().count() == 101
    table.rewrite(table.read(), lambda now: now.limit(0))
    assert table.read() is None and table.read(new.schema).count() == 0


def test_runs_add_their_rows_once(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "t"))
    for run in ("a", "b", "a"):
        table.add(run, spark.range(3))
    assert table.read("id long").count() == spark.read.parquet(table.path).count() == 6
