"""The health-care warehouse and reports: invented patients with known answers, and plain SQL."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import duckdb
import pytest

from starforge.plans.care import reference_sql as R
from starforge.plans.care import erasure, reports, warehouse
from tests.conftest import rows_of, sql_rows

T = dt.datetime
SURVEY = dict.fromkeys(reports.SURVEY_COLUMNS)


def survey(number, day, **values):
    return {"demographicsid": number, "recordeddate": day, "birthdate": "1990-05-01", "sex": "F",
            **SURVEY, **values}


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    """Two patients, five requests (one repeated) and three deliveries, two of them equal."""
    schema = {n: warehouse.read_care(spark, odd_dir, n).schema
              for n in ("patient", "servicerequest", "delivery")}
    patients = [
        {"patientid": 1, "documentnumber": "A", "demographics": [
            survey(11, T(2024, 1, 1), region="N"), survey(12, T(2024, 1, 1), region="S"),
            survey(13, T(2024, 2, 1), region="S"), survey(14, T(2024, 3, 1), region="N"),
            survey(15, None, region="W")],
         "diagnoses": [{"diagnosisid": 21, "diagnosis": "x", "diagnosisdate": dt.date(2024, 2, 2)},
                       {"diagnosisid": 22, "diagnosis": "y", "diagnosisdate": None}],
         "withdrawals": [{"withdrawalid": 31, "withdrawaldate": T(2024, 3, 1), "withdrawn": True,
                          "newinsurer": "Z"},
                         {"withdrawalid": 32, "withdrawaldate": T(2024, 4, 1), "withdrawn": False,
                          "newinsurer": None}]},
        {"patientid": 2, "documentnumber": "B", "demographics": [], "diagnoses": [], "withdrawals": []}]

    def request(number, patient, visit, seconds, **values):
        return {"requestid": number, "serviceid": 5, "patientid": patient, "doctorid": 7, "clinicid": 9,
                "requestdate": T(2024, 1, 31), "requestseconds": 84600, "visitdate": visit,
                "visitseconds": seconds, "servicecost": Decimal(10), **values}

    requests = [request(1, 1, T(2024, 2, 1), 3610), request(1, 1, T(2024, 2, 1), 3610),
                request(2, 1, T(2024, 3, 2), 0, doctorname="Dr X", servicecost=None),
                request(3, None, T(2024, 4, 2), 0), request(4, 2, None, None, clinicid=None),
                request(5, 3, T(2024, 2, 2), 0)]

    def delivery(number, day):
        return {"deliveryid": number, "prescriptionid": 2 ** 40, "patientid": 1, "doctorid": 8,
                "medicineid": 6, "deliverydate": day, "price": Decimal("2.5")}

    deliveries = [delivery(1, T(2024, 3, 5)), delivery(1, T(2024, 3, 5)), delivery(2, T(2024, 4, 2))]

    def frame(rows, name):
        return spark.createDataFrame([tuple(_value(row.get(f.name), f.dataType) for f in schema[name])
                                      for row in rows], schema[name])

    return [frame(patients, "patient"), frame(requests, "servicerequest"), frame(deliveries, "delivery")]


def _value(value, kind):
    if isinstance(value, list) and value and isinstance(value[0], dict):
        return [tuple(item.get(f.name) for f in kind.elementType) for item in value]
    return value


def test_survey_history(tables):
    rows = [(r.history_key, r.valid_from.month, r.valid_to and r.valid_to.month, r.region)
            for r in reports.survey_history(tables[0]).orderBy("history_key").collect()]
    assert rows == [(1, 1, 3, "S"), (2, 3, None, "N")]


def test_costs_and_payments_after_leaving(tables):
    cost = {r.patientid: tuple(r)[1:] for r in reports.yearly_cost(*tables).collect()}
    assert cost == {1: (2024, 2, Decimal(10), 3, Decimal("7.5"), Decimal("17.5"), True),
                    3: (2024, 1, Decimal(10), 0, Decimal(0), Decimal(10), False)}
    late = reports.paid_after_leaving(*tables).collect()
    assert sorted((r.event_type, r.event_id, r.newinsurer) for r in late) == [
        ("delivery", 1, "Z"), ("delivery", 1, "Z"), ("visit", 2, "Z")]


@pytest.mark.parametrize("job, sql", [
    (reports.care_waiting_times, R.CARE_WAITING_TIMES_SQL),
    (reports.patient_yearly_cost, R.PATIENT_YEARLY_COST_SQL),
    (reports.care_after_withdrawal, R.CARE_AFTER_WITHDRAWAL_SQL),
    (erasure.erase_former_patients, R.ERASE_FORMER_PATIENTS_SQL)])
def test_reports_match_sql(spark, small_dir, job, sql):
    con = duckdb.connect()
    for name in ("patient", "servicerequest", "delivery"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'")
    found = job(spark, small_dir)
    names, expected = sql_rows(con, sql)
    assert found.columns == names and expected
    assert rows_of(found) == expected
