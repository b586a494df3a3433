"""Reports over the insurer's raw tables: waits, costs, payments after leaving, survey history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import combine_date_seconds, elapsed, month_start
from starforge.operators.joins import join_null_safe
from starforge.operators.keys import key_order, number_rows
from starforge.operators.percentiles import exact_percentiles
from starforge.plans.care.warehouse import read_care, requests_once

SURVEY_COLUMNS = ("maritalstatus", "disability", "usertype", "education", "stratum", "previousinsurer",
                  "basesalary", "municipality", "region", "employer")
HOUR = 3600


def waiting_times(requests: DataFrame) -> DataFrame:
    """Requests, attended ones and their waits per clinic and request month."""
    wait = elapsed("SECOND", combine_date_seconds("requestdate", "requestseconds"),
                   combine_date_seconds("visitdate", "visitseconds"))
    attended = F.col("visitdate").isNotNull() & F.col("visitseconds").isNotNull()
    once = requests_once(requests.select("requestid", "clinicid", "requestdate", "requestseconds",
                                         "visitdate", "visitseconds"))
    waits = once.select("clinicid", month_start("requestdate").alias("request_month"),
                        F.when(attended, wait).alias("wait"), attended.alias("attended"))
    keys = ["clinicid", "request_month"]
    totals = waits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("attended").alias("attended"),
        (F.avg("wait") / 86400).alias("avg_wait_days"))
    return join_null_safe(totals, exact_percentiles(
        waits, keys, "wait", {"median_wait_seconds": 50, "p90_wait_seconds": 90}, HOUR), keys)


def care_waiting_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long patients wait for a visit, per clinic and request month."""
    return waiting_times(read_care(spark, base_dir, "servicerequest"))


def visits_and_deliveries(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Everything the insurer paid for a known patient: event_type, event_id, patientid, day, cost."""
    visits = requests_once(requests.select("requestid", "patientid", "visitdate", "servicecost"))
    events = visits.where("visitdate is not null").select(
        F.lit("visit").alias("event_type"), F.col("requestid").alias("event_id"), "patientid",
        F.to_date("visitdate").alias("event_date"), F.col("servicecost").alias("cost"))
    return events.unionByName(deliveries.select(
        F.lit("delivery").alias("event_type"), F.col("deliveryid").alias("event_id"), "patientid",
        F.to_date("deliverydate").alias("event_date"), F.col("price").alias("cost"))
    ).where("patientid is not null")


def yearly_cost(patient: DataFrame, requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Cost per patient and year. Both kinds of event are rows of one table, never joined."""
    events = visits_and_deliveries(requests, deliveries).withColumn("year", F.year("event_date"))
    visit = F.col("event_type") == "visit"

    def cost(kind) -> F.Column:
        return F.sum(F.when(kind, F.coalesce("cost", F.lit(0).cast("decimal(19,4)")))
                     .otherwise(F.lit(0).cast("decimal(19,4)"))).cast("decimal(38,4)")

    sums = events.where("year is not null").groupBy("patientid", "year").agg(
        F.count_if(visit).alias("visits"), cost(visit).alias("visit_cost"),
        F.count_if(~visit).alias("deliveries"), cost(~visit).alias("medicine_cost"),
        cost(F.lit(True)).alias("total_cost"))
    left = (patient.select("patientid", F.explode("withdrawals").alias("w")).where("w.withdrawn")
            .select("patientid", F.year("w.withdrawaldate").alias("year")).distinct()
            .withColumn("withdrew", F.lit(True)))
    return sums.join(left, ["patientid", "year"], "left").withColumn(
        "withdrew", F.coalesce("withdrew", F.lit(False)))


def patient_yearly_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each insured person costs per year, and whether the person left that year."""
    return yearly_cost(*[read_care(spark, base_dir, n) for n in ("patient", "servicerequest", "delivery")])


def paid_after_leaving(patient: DataFrame, requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Events on a day before which the patient had left, by the latest withdrawal entry."""
    entry = F.transform("withdrawals", lambda w: F.struct(
        w["withdrawaldate"].alias("at"), w["withdrawalid"].alias("id"), w["withdrawn"].alias("withdrawn"),
        w["newinsurer"].alias("newinsurer")))
    left = patient.where(F.size("withdrawals") > 0).select("patientid", entry.alias("entries"))
    events = visits_and_deliveries(requests, deliveries).join(left, "patientid")
    latest = F.array_max(F.filter("entries", lambda e: F.to_date(e["at"]) < F.col("event_date")))
    return events.withColumn("last", latest).where("last.withdrawn").select(
        "event_type", "event_id", "patientid", "event_date", F.to_date("last.at").alias("left_on"),
        "last.newinsurer", "cost")


def care_after_withdrawal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and medicines paid for persons who had already left the insurer."""
    return paid_after_leaving(*[read_care(spark, base_dir, n)
                                for n in ("patient", "servicerequest", "delivery")])


def survey_history(patient: DataFrame) -> DataFrame:
    """Each state of a patient's survey data with the period it held, keyed 1..N."""
    records = patient.select("patientid", F.explode("demographics").alias("d")).select(
        "patientid", F.col("d.recordeddate").alias("valid_from"), F.col("d.demographicsid").alias("id"),
        F.struct(*[f"d.{c}" for c in SURVEY_COLUMNS]).alias("survey")).where("valid_from is not null")
    same_time = records.groupBy("patientid", "valid_from").agg(F.max_by("survey", "id").alias("survey"))
    order = Window.partitionBy("patientid").orderBy("valid_from")
    before = F.lag(F.struct("survey")).over(order)
    changed = same_time.withColumn("before", before).where(
        "before is null or not before.survey <=> survey")
    periods = changed.withColumn("valid_to", F.lead("valid_from").over(order)).select(
        "patientid", "valid_from", "valid_to", "survey.*")
    return number_rows(periods, "history_key", key_order(periods, ["patientid", "valid_from"]))


def dim_patient_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change in an insured person's survey data with the period it held."""
    return survey_history(read_care(spark, base_dir, "patient"))
