import pytest
from pyspark.sql import functions as F

from carelake.operators.events import EVENT_LIST_FIELDS
from carelake.plans import events as ev


def _exploded_lists(lists):
    parts = []
    for family, fields in EVENT_LIST_FIELDS.items():
        names = [dst for _, dst in fields]
        attrs = [F.col(f"e.{n}").cast("string") for n in names[2:]] + [F.lit(None).cast("string")] * (4 - len(names))
        parts.append(lists.select("corr_id", F.posexplode(family).alias("pos", "e")).select(
            "corr_id", F.lit(family).alias("family"), (F.col("pos") + 1).cast("long").alias("position"),
            F.col(f"e.{names[0]}").cast("int").alias("offset"), F.col(f"e.{names[1]}").cast("long").alias("id"),
            attrs[0].alias("attr1"), attrs[1].alias("attr2")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@pytest.mark.parametrize("scale", ["odd", "tiny"])
def test_event_rows_are_the_exploded_event_lists(spark, odd, tiny, scale):
    folder = {"odd": odd, "tiny": tiny}[scale]
    rows = ev.stay_event_rows_job(spark, folder)
    want = _exploded_lists(ev.event_lists_job(spark, folder))
    # exceptAll keeps multiplicity, so repeated events must appear as often on both sides.
    assert rows.exceptAll(want).count() == 0
    assert want.exceptAll(rows).count() == 0
    assert rows.count() > 0


def test_stay_records_hold_one_row_per_cohort_stay_with_its_event_lists(spark, odd):
    from carelake.plans.cohort import cohort

    records = ev.stay_records_job(spark, odd)
    stays = cohort(spark, odd).select("corr_id")
    assert records.count() == stays.count()
    assert records.select("corr_id").exceptAll(stays).count() == 0
    lists = ["diagnoses", "labs", "history", "medications"]
    want = ev.event_lists_job(spark, odd).join(stays, "corr_id", "left_semi").select("corr_id", *lists)
    got = records.select("corr_id", *lists)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
