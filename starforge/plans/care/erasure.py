"""Erasing persons who left the insurer long ago, while their visits and medicines stay countable.

The patient, request and delivery tables are replaced together: readers see all three before
or all three after the erasure, also when a run stops midway.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.care.warehouse import read_care
from starforge.sources.sinks import dataset_root
from starforge.sources.versions import VersionedStore

LEFT_BEFORE = dt.date(2023, 1, 1)
# The column of each table that names a patient other than the row's own.
REFERENCES = {"patient": "familyheadid", "servicerequest": "patientid", "delivery": "patientid"}
REPORT = "table_name string, row_count bigint, deleted_rows bigint, cleared_rows bigint"


def has_left(before: dt.date) -> F.Column:
    """Whether a patient's latest dated withdrawal entry is a departure before that day.

    Of entries at the same time, the one with the larger id counts.
    """
    dated = F.filter("withdrawals", lambda w: w["withdrawaldate"].isNotNull())
    last = F.array_max(F.transform(dated, lambda w: F.struct(
        w["withdrawaldate"].alias("at"), w["withdrawalid"].alias("id"), w["withdrawn"].alias("gone"))))
    return F.coalesce(last["gone"] & (last["at"] < F.lit(before)), F.lit(False))


def without_references(rows: DataFrame, column: str, erased: DataFrame) -> DataFrame:
    """`rows` with nulls in `column` where it names one of the `erased` patients (__gone)."""
    cleared = F.when(F.col("__gone").isNull(), F.col(column)).alias(column)
    return rows.join(erased, rows[column] == erased["__gone"], "left").select(
        *[cleared if name == column else F.col(name) for name in rows.columns])


def erase(store: VersionedStore, before: dt.date = LEFT_BEFORE) -> DataFrame:
    """Replace the three tables of `store` by their state without former patients.

    Returns the rows left, deleted and cleared per table. Erasing again changes nothing. Older
    versions written through `store` are deleted; those of other runs must be deleted by whoever
    operates it (`VersionedStore.drop_replaced`).
    """
    old = store.latest()
    patient = old.read("patient")
    erased = patient.where(has_left(before)).select(F.col("patientid").alias("__gone")).distinct()
    staying = {name: old.read(name) for name in REFERENCES}
    staying["patient"] = patient.where(~has_left(before))
    draft = store.draft(old)

    def replace(name: str) -> tuple:
        column = REFERENCES[name]
        draft.write(name, without_references(staying[name], column, erased))
        # Counting a column skips its nulls, so the difference is what became null.
        (all_rows,), (rows, named), (left,) = (df.agg(*counts).first() for df, counts in (
            (old.read(name), [F.count(F.lit(1))]), (staying[name], [F.count(F.lit(1)), F.count(column)]),
            (draft.read(name), [F.count(column)])))
        return name, rows, all_rows - rows, named - left

    report = [replace(name) for name in REFERENCES]
    draft.publish(erased_before=before.isoformat())
    store.drop_replaced()
    return store.spark.createDataFrame(report, REPORT)


def erase_former_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store copies of the insurer's three tables and erase who left before 2023 from them."""
    root = os.path.join(dataset_root(spark, base_dir, "erase_former_patients"), uuid.uuid4().hex)
    store = VersionedStore(spark, root)
    copies = store.draft()
    for name in REFERENCES:
        copies.write(name, read_care(spark, base_dir, name))
    copies.publish()
    return erase(store)
