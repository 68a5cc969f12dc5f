"""Operators on small frames built here (with copies, NA keys and ties),
compared with brute-force Python versions."""

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from siftwell.operators.cleaning import CellCleaner, cleaning_actions
from siftwell.operators.duplicates import dedup_policies, flag_key_repeats, flag_repeats, flag_row_repeats, with_copy_index
from siftwell.operators.fill import column_statistics, interpolate_linear
from siftwell.operators.ordering import global_rank, page
from siftwell.operators.profile import numeric_stats
from siftwell.operators.sinks import VersionedTable, insert_ignore, merge_by_key, stored
from siftwell.plans import warehouse
from siftwell.plans.orders import ORDER_COLUMNS, delivery_scores

T0 = datetime.datetime(2026, 1, 1, 12, 0, 0)


def test_key_repeats_with_copies_and_na(spark):
    rows = [("f", T0, 1, "A"), ("f", T0, 2, "a"), ("f", T0, 3, "A"), ("f", T0, 3, "A"), ("f", T0, 4, "NA"), ("f", T0, 5, "NA"), ("g", T0, 1, "A")]
    df = spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz, line_no bigint, k string")
    out = flag_key_repeats(df, "k", ["file_name", "arrived_at"], ["line_no"], "dup", "first").where("dup")
    got = sorted((r.file_name, r.line_no, r.first) for r in out.collect())
    assert got == [("f", 3, 1), ("f", 3, 1)]


def test_row_repeats_nulls_equal(spark):
    rows = [("f", T0, 1, None, "x"), ("f", T0, 2, None, "x"), ("f", T0, 3, "a", "x"), ("f", T0, 4, None, "y")]
    df = spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz, line_no bigint, a string, b string")
    out = flag_row_repeats(df, ["a", "b"], ["file_name", "arrived_at"], ["line_no"], "dup", "first").where("dup").collect()
    assert [(r.line_no, r.first) for r in out] == [(2, 1)]


def test_dedup_policies_one_first_and_last_per_key(spark):
    rows = [("f", T0, 1, "K1"), ("f", T0, 1, "K1"), ("f", T0, 2, None), ("f", T0, 3, None), ("f", T0, 4, "K2")]
    df = with_copy_index(spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz, line_no bigint, k string"))
    out = dedup_policies(df, "k", ["arrived_at", "file_name", "line_no", "_copy"]).toPandas()
    per = out.groupby(out.k.fillna("<na>")).agg(first=("keep_first", "sum"), last=("keep_last", "sum"), none=("keep_none", "sum"))
    assert (per["first"] == 1).all() and (per["last"] == 1).all()
    assert per.loc["K2", "none"] == 1 and per.loc["K1", "none"] == 0 and per.loc["<na>", "none"] == 0


def brute_interpolate(vals):
    out = []
    known = [(i, v) for i, v in enumerate(vals) if v is not None]
    for i, v in enumerate(vals):
        if v is not None:
            out.append(v)
            continue
        prev = [(j, x) for j, x in known if j < i]
        nxt = [(j, x) for j, x in known if j > i]
        if not prev:
            out.append(None)
        elif not nxt:
            out.append(prev[-1][1])
        else:
            (j0, x0), (j1, x1) = prev[-1], nxt[0]
            out.append(round(x0 + (x1 - x0) * (i - j0) / (j1 - j0), 4))
    return out


def test_interpolation_matches_brute_force(spark):
    series = {"s1": [None, 1.0, None, None, 4.0, None], "s2": [2.0, None, 3.0], "s3": [None, None]}
    rows = [(k, i, v) for k, vals in series.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, pos int, v double")
    out = interpolate_linear(df, "v", ["k"], ["pos"], "f").collect()
    got = {}
    for r in sorted(out, key=lambda r: (r.k, r.pos)):
        got.setdefault(r.k, []).append(r.f)
    assert got == {k: brute_interpolate(v) for k, v in series.items()}


def test_column_statistics_mode_ties_smallest(spark):
    df = spark.createDataFrame([(x,) for x in [3.0, 1.0, 3.0, 1.0, 2.0, None]], "x double")
    s = column_statistics(df, "x").first()
    assert s["mode"] == 1.0 and s["median"] == 2.0 and s["mean"] == 2.0


def test_numeric_stats_match_pandas(spark):
    xs = [1.0, 2.0, 10.0, 20.0, 3.5, -4.0, 100.0]
    df = spark.createDataFrame([("c", x) for x in xs], "g string, x double")
    r = numeric_stats(df, ["g"], "x").first()
    s = pd.Series(xs)
    q1, q3 = np.percentile(xs, [25, 75])
    assert abs(r["skew"] - s.skew()) < 1e-9
    assert abs(r["std"] - s.std()) < 1e-9
    assert r["median"] == s.median() and abs(r["q1"] - q1) < 1e-12
    assert r["outliers"] == sum(1 for x in xs if x < q1 - 1.5 * (q3 - q1) or x > q3 + 1.5 * (q3 - q1))


def test_global_rank_and_page(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    ranked = global_rank(df, [F.col("v").desc()], "rank", partitions=5).collect()
    assert sorted((r.rank, r.v) for r in ranked) == [(i + 1, 999 - i) for i in range(1000)]
    p = page(df, [F.col("v").asc()], 3, 10).collect()
    assert sorted((r.position, r.v) for r in p) == [(21 + i, 20 + i) for i in range(10)]


def test_merge_and_insert_ignore(spark):
    rows = [("k1", "a", 1, None), ("k1", "b", 2, None), ("k2", "c", 1, None)]
    df = spark.createDataFrame(rows, "k string, v string, o int, c string").withColumn("created", F.col("o") * 10)
    merged = {r.k: (r.v, r.created) for r in merge_by_key(df, ["k"], ["o"], ["created"]).collect()}
    assert merged == {"k1": ("b", 10), "k2": ("c", 10)}
    ignored = {r.k: r.v for r in insert_ignore(df, ["k"], ["o"]).collect()}
    assert ignored == {"k1": "a", "k2": "c"}


def test_versioned_table_commits(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    assert t.read() is None
    t.commit(spark.range(3))
    t.commit(spark.range(5))
    assert t.current_version() == 2 and t.read().count() == 5


def test_ranked_quantiles_match_numpy(spark):
    from siftwell.operators.profile import ranked_quantiles

    groups = {"a": [5.0, 1.0, 1.0, 3.0, None, 9.0, 2.0], "b": [7.0], "c": [4.0, 4.0, 4.0, -1.0]}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    got = {r.g: r.q for r in ranked_quantiles(df, ["g"], "x", probs).collect()}
    for g, vs in groups.items():
        xs = [v for v in vs if v is not None]
        assert np.allclose(got[g], np.percentile(xs, [p * 100 for p in probs])), g
    whole = ranked_quantiles(df, [], "x", [0.5]).first().q
    assert np.isclose(whole[0], np.median([v for vs in groups.values() for v in vs if v is not None]))


def test_business_rules_compile_and_fire(spark):
    from siftwell.operators.business_rules import compile_rules, prepare_unique
    from siftwell.operators.rules import apply_rules, explode_violations

    specs = [
        {"code": "R1", "field": "total", "rule": "greater_than", "value": 0},
        {"code": "R2", "field": "status", "rule": "in_list", "values": ["Pending", "shipped"]},
        {"code": "R3", "field": "d", "rule": "valid_date"},
        {"code": "R4", "field": "name", "rule": "min_length", "value": 2},
        {"code": "R5", "field": "k", "rule": "unique"},
        {"code": "R6", "field": "total", "rule": "between", "min": 0, "max": 100},
        {"code": "R7", "field": "name", "rule": "regex_match", "pattern": "[A-Z]"},
    ]
    rows = [(1, "$-5", " PENDING ", "2025-01-02", "Al", "a"), (2, "abc", "lost", "31/02/2026", "b", "a"), (3, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "line_no int, total string, status string, d string, name string, k string").withColumn("g", F.lit(1))
    df = prepare_unique(df, specs, ["g"], ["line_no"])
    out = explode_violations(apply_rules(df, compile_rules(specs)), ["line_no"]).collect()
    got = sorted((r.line_no, r.rule_code) for r in out)
    assert got == [(1, "R1"), (1, "R6"), (2, "R2"), (2, "R3"), (2, "R4"), (2, "R5"), (2, "R7")]


def test_small_helpers(spark):
    from siftwell.functions.pii import mask_pii, mask_sensitive_fields
    from siftwell.functions.text import sentence_case, truncate
    from siftwell.operators.cleaners import is_boolean_text, is_url
    from siftwell.operators.duplicates import latest_per_key

    # Made-up contact details and secrets for the test.
    df = spark.createDataFrame(
        [("k", 1, "hello WORLD", "mail jo.doe@example.org or call 555-123-4567", "s3cret", "https://x.example.com/a", "Yes")],
        "k string, o int, t string, note string, password string, url string, flag string",
    )
    r = df.select(
        sentence_case("t").alias("s"), truncate("t", 8, "...").alias("tr"), mask_pii(F.col("note")).alias("m"),
        is_url("url").alias("u"), is_boolean_text("flag").alias("b"),
    ).first()
    assert (r.s, r.tr, r.m, r.u, r.b) == ("Hello world", "hello...", "mail ***@example.org or call ***", True, True)
    assert mask_sensitive_fields(df).first().password == "***"
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "k string, o int, v string")
    assert {r.k: r.v for r in latest_per_key(rows, ["k"], ["o"]).collect()} == {"a": "y", "b": "z"}


def test_key_repeats_sort_by_columns_only(spark):
    df = spark.createDataFrame([("f", 1, "a"), ("f", 2, "a")], "file_name string, line_no bigint, k string")
    plan = flag_key_repeats(df, "k", ["file_name"], ["line_no"], "dup", "first")._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [" in line]
    assert len(sorts) == 1 and "CASE" not in sorts[0]


def test_key_and_row_repeats_share_a_shuffle(spark):
    rows = [("f", 1, "a", "x"), ("f", 2, "a", "x"), ("f", 3, "a", None), ("f", 4, None, "x"), ("f", 5, None, "x"), ("f", 6, "NA", "x"), ("g", 1, "a", "x"), ("g", 1, "a", "x")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, k string, v string")
    out = flag_repeats(df, "k", ["k", "v"], ["file_name"], ["line_no"], "dup_key", "dup_row")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
    apart = flag_row_repeats(flag_key_repeats(df, "k", ["file_name"], ["line_no"], "dup_key", "a"), ["k", "v"], ["file_name"], ["line_no"], "dup_row", "b")
    found = sorted(map(str, out.collect()))
    assert found == sorted(map(str, apart.select(*out.columns).collect()))
    assert sum("dup_row=True" in r for r in found) == 3 and sum("dup_key=True" in r for r in found) == 3


def test_changed_cells_are_computed_once_before_the_explode(spark):
    df = spark.createDataFrame([(1, " a"), (2, "b"), (3, None)], "n int, c string")
    log = cleaning_actions(df, [CellCleaner("c", F.trim("c"), F.lit("string_trimmed"))], ["n"])
    plan = log._jdf.queryExecution().executedPlan().toString()
    generate = next(line for line in plan.splitlines() if "Generate" in line)
    assert "string_trimmed" not in generate and plan.count("string_trimmed") == 1
    assert [tuple(r) for r in log.collect()] == [(1, "c", " a", "a", "string_trimmed")]


def test_scores_of_validated_orders_need_no_shuffle_of_rows(spark):
    line = ("C1", "2026-01-05", "12.50", "pending", "P1", "2", "Elm Lane 1", None)
    rows = [("f", T0, 1, "A", *line), ("f", T0, 2, "A", *line), ("f", T0, 3, None, *line), ("f", T0, 4, None, *line), ("g", T0, 1, "A", *line)]
    values = ", ".join(f"{c} string" for c in ORDER_COLUMNS)
    feed = spark.createDataFrame(rows, f"file_name string, arrived_at timestamp_ntz, line_no bigint, {values}")
    stage = stored(warehouse.validate_for_load(feed.withColumn("_copy", F.lit(1)), warehouse.ORDERS), "validated")
    scores = warehouse.ORDERS.extras(stage)["data_quality_scores"]
    assert "Window" not in scores._jdf.queryExecution().executedPlan().toString()
    found = {r.file_name: r for r in scores.collect()}
    assert found == {r.file_name: r for r in delivery_scores(feed).collect()}
    assert (found["f"].uniqueness, found["g"].uniqueness) == (50.0, 100.0)
