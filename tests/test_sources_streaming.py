import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from carelake.functions.listtext import parse_number_list, parse_string_list
from carelake.operators import events as ev
from carelake.operators.features import to_long, union_aligned
from carelake.plans import events as pe
from carelake.plans import sources as ps
from carelake.sources.shards import read_site_shards, write_site_shards
from carelake.streaming.lab_ingest import LAB_STREAM_SCHEMA, ingest_available, lab_table
from tests.oracle import assert_matches_sql


def test_ingest_counts_match_sql_on_odd_rows(spark, odd):
    assert_matches_sql(ps.ingest_sources_job(spark, odd), odd, ps.INGEST_SOURCES_SQL)


def test_write_by_site_matches_sql_and_rerun_replaces(spark, small):
    first = ps.write_by_site_job(spark, small)
    assert_matches_sql(first, small, ps.WRITE_BY_SITE_SQL)
    again = ps.write_by_site_job(spark, small)
    assert again.agg(F.sum("rows")).first()[0] == first.agg(F.sum("rows")).first()[0]


def test_site_shards_align_columns_by_name_and_filter_ids(spark):
    root = tempfile.mkdtemp(prefix="shards-", dir="/tmp") + "/t"
    a = spark.createDataFrame([(1, 10, "x"), (2, 10, "y")], "stay long, hospitalid int, note string")
    b = spark.createDataFrame([("z", 11, 3)], "note string, hospitalid int, stay long")
    write_site_shards(a, root)
    write_site_shards(b, root, mode="append")
    rows = {r.stay: (r.hospital_id, r.note) for r in read_site_shards(spark, root).collect()}
    assert rows == {1: (10, "x"), 2: (10, "y"), 3: (11, "z")}
    only = read_site_shards(spark, root, [11]).collect()
    assert [(r.stay, r.hospital_id) for r in only] == [(3, 11)]


def test_approx_lab_quantiles_rank_error_within_one_percent(spark, small):
    approx = {r.labname: r for r in pe.approx_lab_quantiles_job(spark, small).collect()}
    vals = ev.parse_lab_values(pe.load_table(spark, small, "lab")).filter(F.col("value").isNotNull())
    exact = {}
    for r in vals.groupBy("labname").agg(F.collect_list("value").alias("v")).collect():
        exact[r.labname] = np.sort(np.array(r.v))
    assert set(approx) == set(exact)
    for name, v in exact.items():
        a = approx[name]
        assert a.n == len(v)
        for q, got in [(0.25, a.q1), (0.5, a.median), (0.75, a.q3)]:
            lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right")
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_lab_stream_restart_neither_loses_nor_doubles(spark):
    base = tempfile.mkdtemp(prefix="labstream-", dir="/tmp")
    landing, target, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    schema = ", ".join(f"{n} {t}" for n, t in LAB_STREAM_SCHEMA)
    # Made-up lab rows: an exact resend across waves, and two rows sharing a labid.
    wave1 = [(1, 7, 10, "BUN", "12", 10), (2, 7, 20, "sodium", "<135", 20), (3, 8, None, None, None, 5)]
    wave2 = [(1, 7, 10, "BUN", "12", 10), (2, 7, 20, "sodium", "136", 1500), (3, 8, None, None, None, 5),
             (4, 9, -5, "pH", "7.4", -5)]
    spark.createDataFrame(wave1, schema).write.mode("append").parquet(landing)
    ingest_available(spark, landing, target, ckpt)
    assert lab_table(spark, target).count() == 3
    spark.createDataFrame(wave2, schema).coalesce(1).write.mode("append").parquet(landing)
    ingest_available(spark, landing, target, ckpt)
    ingest_available(spark, landing, target, ckpt)
    got = sorted(tuple(r) for r in lab_table(spark, target).collect())
    want = sorted(set(wave1) | set(wave2), key=repr)
    assert sorted(got, key=repr) == want


def test_list_text_round_trip(spark):
    # Made-up printed lists, including a quote inside an element, a missing
    # marker and a wrapped numpy-style line.
    rows = [("['a|b', \"it's\", 'c, d']", "[1.0, 2.5, nan]"),
            ("[]", "[ 3.  4.\n  5.5]"),
            (None, None)]
    df = spark.createDataFrame(rows, "s string, n string").select(
        parse_string_list(F.col("s")).alias("s"), parse_number_list(F.col("n")).alias("n"))
    got = [(r.s, r.n) for r in df.collect()]
    assert got == [(["a|b", "it's", "c, d"], [1.0, 2.5]), ([], [3.0, 4.0, 5.5]), (None, None)]


def test_union_aligned_fills_absent_columns(spark):
    a = spark.createDataFrame([(1, 1.0, 0.0)], "corr_id long, x double, y double")
    b = spark.createDataFrame([(2, 1.0)], "corr_id long, z double")
    stacked = union_aligned([a, b])
    long = {(r.corr_id, r.feature): r.value for r in to_long(stacked, "corr_id", ["x", "y", "z"]).collect()}
    assert long == {(1, "x"): 1.0, (1, "y"): 0.0, (1, "z"): 0.0, (2, "x"): 0.0, (2, "y"): 0.0, (2, "z"): 1.0}
