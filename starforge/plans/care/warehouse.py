"""The health-care warehouse: eight dimensions, service transactions and three facts.

It is built from the insurer's three raw tables. Patients carry their surveys, diagnoses and
withdrawals as lists; these become tables of their own. Table and column names are those the
warehouse declares. Ids that may exceed 32 bits are `bigint`.

A fact refers to the patient's latest survey and diagnosis dated on or before its day, the
larger id winning a tie. A patient has few of them, so they travel with the patient's row
instead of being joined to every event. A reference that is missing gives a null key.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import combine_date_seconds, elapsed, full_years, parse_text_date
from starforge.operators.keys import key_order, lookup_key, number_rows
from starforge.operators.quality import union_all
from starforge.operators.versions import first_per_key
from starforge.plans.sales.calendar import DEFAULT_HOLIDAYS, calendar, flag_holidays
from starforge.session import apply_defaults, cut_lineage
from starforge.sources.sinks import dataset_root
from starforge.sources.tables import table_path
from starforge.sources.versions import Version, VersionedStore

# Tables and their serial keys, dimensions before facts.
KEYS = {
    "dim_fecha": "key_dim_fecha", "dim_ips": "key_dim_ips", "dim_medico": "key_dim_medico",
    "dim_persona": "key_dim_persona", "dim_servicio": "key_dim_servicio",
    "dim_demografia": "key_dim_demo", "dim_diag": "key_dim_diag",
    "dim_medicamentos": "key_dim_medicamentos", "trans_servicio": "key_trans_servicio",
    "hecho_atencion": "key_hecho_atencion", "hecho_retiros": "key_hecho_retiros",
    "hecho_entrega": "key_hecho_entrega",
}
FACTS = ("hecho_atencion", "hecho_retiros", "hecho_entrega")
DIMENSIONS = tuple(name for name in KEYS if name not in (*FACTS, "trans_servicio"))
STAMPED = ("dim_fecha", "dim_ips", "dim_medico", "dim_persona", "dim_servicio", "trans_servicio",
           "hecho_atencion")
# Keys of a fact that its source names; a null one is an unresolved reference.
REFERENCES = {
    "hecho_atencion": ("key_dim_persona", "key_dim_medico", "key_dim_servicio"),
    "hecho_entrega": ("key_dim_persona", "key_dim_medico", "key_dim_medicamentos"),
}


def read_care(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the raw tables patient, servicerequest and delivery."""
    apply_defaults(spark)
    return spark.read.parquet(table_path(base_dir, name))


def one_per_id(rows: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """One row per non-null `key` with `columns` (new name → old), the best known ones.

    Of an id's rows the greatest counts, nulls being smallest: a name wins over none.
    """
    values = F.struct(*[F.col(old).alias(new) for new, old in columns.items()])
    return (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__id"))
            .agg(F.max(values).alias("row")).select("__id", "row.*"))


def requests_once(requests: DataFrame) -> DataFrame:
    """Each request id once; rows that repeat it are copies."""
    return first_per_key(requests.where("requestid is not null"), ["requestid"], key_order(requests))


class CareWarehouse:
    """The twelve tables, each built once; columns starting with `__` serve lookups only."""

    def __init__(self, patient: DataFrame, requests: DataFrame, deliveries: DataFrame,
                 run_date: dt.date | None = None):
        self.patient, self.raw_requests, self.deliveries = patient, requests, deliveries
        self.run_date = run_date or dt.date.today()
        self._built: dict[str, DataFrame] = {}
        self._locks = {name: threading.RLock() for name in (*KEYS, "requests", "patients", "days")}

    def _once(self, name: str, build) -> DataFrame:
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    def keyed(self, name: str) -> DataFrame:
        """A table with its serial key 1..N first, and its lookup columns."""
        def build() -> DataFrame:
            rows = getattr(self, f"_{name}")()
            ids = [c for c in rows.columns if c.startswith("__")]
            out = number_rows(rows, KEYS[name], key_order(rows, ids + [
                c for c in rows.columns if c not in ids]))
            return out.withColumn("saved", F.lit(self.run_date)) if name in STAMPED else out

        return self._once(name, build)

    def table(self, name: str) -> DataFrame:
        """A table with its declared columns."""
        df = self.keyed(name)
        return df.select(*[f"`{c}`" for c in df.columns if not c.startswith("__")])

    def requests(self) -> DataFrame:
        return self._once("requests", lambda: cut_lineage(requests_once(self.raw_requests)))

    def days(self) -> tuple[dt.date, dt.date] | None:
        """First and last day of all events, or None without any."""
        def build():
            dates = union_all([
                self.raw_requests.select(F.explode(F.array("requestdate", "visitdate")).alias("d")),
                self.patient.select(F.explode("withdrawals.withdrawaldate").alias("d")),
                self.deliveries.select(F.col("deliverydate").alias("d"))])
            row = dates.agg(F.min(F.to_date("d")), F.max(F.to_date("d"))).first()
            return None if row[0] is None else (row[0], row[1])

        return self._once("days", build)

    def _dim_fecha(self) -> DataFrame:
        spark, span = self.patient.sparkSession, self.days()
        first, last = (F.lit(day).cast("date") for day in span or (None, None))
        days = calendar(first, last, spark).where("date is not null")
        return days.join(flag_holidays(days, DEFAULT_HOLIDAYS), ["date_key", "date"]).select(
            F.to_timestamp_ntz("date").alias("date"), "year", "month", "day", "weekday", "quarter",
            "day_of_year", F.col("day").alias("day_of_month"), F.col("month_name").alias("month_str"),
            F.col("day_name").alias("day_str"), "date_str", F.col("is_holiday").alias("is_Holiday"),
            "holiday", F.col("is_weekend").alias("weekend"))

    def _date_key(self, day: str | Column) -> Column:
        """Key of a day in dim_fecha, which numbers the days without gaps."""
        span = self.days()
        return (F.datediff(F.to_date(day), F.lit(span[0] if span else None).cast("date")) + 1
                ).cast("long")

    def _dim_ips(self) -> DataFrame:
        return one_per_id(self.raw_requests, "clinicid", {
            "tipo_ips": "clinictype", "nombre": "clinicname", "direccion": "clinicaddress",
            "nivel": "cliniclevel", "municipio": "clinicmunicipality", "departamento": "clinicregion",
        }).select("__id", F.col("__id").cast("string").alias("id_ips"), "tipo_ips", "nombre",
                  "direccion", "nivel", "municipio", "departamento")

    def _dim_medico(self) -> DataFrame:
        return one_per_id(self.raw_requests, "doctorid", {
            "nombre": "doctorname", "especialidad": "specialty", "subespecialidad": "subspecialty",
            "licencia": "license", "direccion_consultorio": "officeaddress", "id_ips": "clinicid",
        }).select("__id", F.col("__id").cast("string").alias("cedula"), "nombre", "especialidad",
                  "subespecialidad", "licencia", "direccion_consultorio",
                  F.col("id_ips").cast("string"))

    def _dim_servicio(self) -> DataFrame:
        return one_per_id(self.raw_requests, "serviceid", {
            "descripcion": "servicedescription", "costo": "servicecost",
        }).select("__id", F.col("__id").alias("id_servicio_pos"), "descripcion", "costo")

    def _dim_medicamentos(self) -> DataFrame:
        return one_per_id(self.deliveries, "medicineid", {
            "nombre": "medicinename", "forma": "form", "presentacion": "presentation",
            "laboratorio": "manufacturer", "precio": "listprice", "tipo": "medicinetype",
        }).select("__id", F.col("__id").alias("codigo"), "nombre", "forma", "presentacion",
                  "laboratorio", F.col("precio").cast("double"), "tipo")

    def _dim_persona(self) -> DataFrame:
        return self.patient.select(
            F.col("patientid").alias("__id"), F.col("documenttype").alias("tipo_documento"),
            F.col("documentnumber").alias("numero_identificacion"), F.col("name").alias("nombre"),
            F.col("birthdate").alias("fecha_nacimiento"), F.col("sex").alias("sexo"),
            F.col("maritalstatus").alias("estado_civil"), F.col("disability").alias("tipo_discapacidad"),
            F.col("usertype").alias("tipo_usuario"),
            F.col("familyheadid").cast("string").alias("grupo_familiar"))

    def _entries(self, column: str) -> DataFrame:
        return self.patient.select(F.col("patientid").alias("__patient"), "documentnumber", "clinicid",
                                   F.explode(column).alias("e"))

    def _dim_demografia(self) -> DataFrame:
        birth = parse_text_date("e.birthdate")
        return self._entries("demographics").select(
            "__patient", F.to_date("e.recordeddate").alias("__day"),
            F.col("e.demographicsid").alias("__id"),
            F.col("documentnumber").alias("numero_identificacion"),
            F.col("e.birthdate").alias("fecha_nacimiento"), F.col("e.sex").alias("sexo"),
            full_years(birth, self.run_date).alias("edad"),
            F.col("e.maritalstatus").alias("estado_civil"),
            F.col("e.disability").alias("tipo_discapacidad"), F.col("e.usertype").alias("tipo_usuario"),
            F.col("e.education").alias("nivel_escolaridad"), F.col("e.stratum").alias("estracto"),
            F.col("e.previousinsurer").alias("proviene_otra_eps"),
            F.col("e.basesalary").alias("salario_base"), F.col("e.municipality").alias("municipio"),
            F.col("e.region").alias("departamento"), F.col("e.employer").alias("empresa"),
            F.col("clinicid").cast("string").alias("id_ips"))

    def _dim_diag(self) -> DataFrame:
        return self._entries("diagnoses").select(
            "__patient", F.col("e.diagnosisdate").alias("__day"), F.col("e.diagnosisid").alias("__id"),
            F.col("documentnumber").alias("numero_identificacion"),
            F.col("e.diagnosis").alias("diagnostico"), F.col("e.diagnosisdate").alias("fecha_diagnostico"))

    def _trans_servicio(self) -> DataFrame:
        return self.requests().select(
            F.col("requestid").alias("__id"), F.col("requestid").cast("string").alias("codigo_servicio"),
            F.col("patientid").cast("string").alias("id_usuario"),
            F.col("doctorid").cast("string").alias("id_medico"),
            F.col("requestdate").alias("fecha_solicitud"), F.col("requestseconds").alias("hora_solicitud"),
            F.col("visitdate").alias("fecha_atencion"), F.col("visitseconds").alias("hora_atencion"),
            F.col("serviceid").alias("servicio_pos"),
            combine_date_seconds("visitdate", "visitseconds").alias("fecha_hora_atencion"),
            combine_date_seconds("requestdate", "requestseconds").alias("fecha_hora_solicitud"))

    def patients(self) -> DataFrame:
        """Each patient's key, surveys and diagnoses: what their events refer to."""
        def dated(name: str, column: str) -> DataFrame:
            entry = F.struct(F.col("__day").alias("day"), F.col("__id").alias("id"),
                             F.col(KEYS[name]).alias("key"))
            return (self.keyed(name).where("__day is not null").groupBy("__patient")
                    .agg(F.collect_list(entry).alias(column)))

        def build() -> DataFrame:
            persons = self.keyed("dim_persona").where("__id is not null").groupBy(
                F.col("__id").alias("__patient")).agg(F.min("key_dim_persona").alias("key_dim_persona"))
            return (persons.join(dated("dim_demografia", "__surveys"), "__patient", "left")
                    .join(dated("dim_diag", "__diagnoses"), "__patient", "left"))

        return self._once("patients", build)

    def _of_patient(self, events: DataFrame) -> DataFrame:
        """Add the patient's keys as of `__day` to events with a `__patient`."""
        def latest(entries: str) -> Column:
            return F.array_max(F.filter(entries, lambda e: e["day"] <= F.col("__day")))["key"]

        return (events.join(self.patients(), "__patient", "left")
                .withColumn("key_dim_demo", latest("__surveys"))
                .withColumn("key_dim_diag", latest("__diagnoses")).drop("__surveys", "__diagnoses"))

    def _lookup(self, events: DataFrame, column: str, name: str) -> DataFrame:
        return lookup_key(events, self.keyed(name).select("__id", KEYS[name]), [column], ["__id"],
                          KEYS[name])

    def _hecho_atencion(self) -> DataFrame:
        visits = self.requests().where("visitdate is not null").withColumns({
            "__patient": F.col("patientid"), "__day": F.to_date("visitdate"),
            "__from": combine_date_seconds("requestdate", "requestseconds"),
            "__to": combine_date_seconds("visitdate", "visitseconds")})
        visits = self._of_patient(visits)
        for column, name in (("requestid", "trans_servicio"), ("doctorid", "dim_medico"),
                             ("clinicid", "dim_ips"), ("serviceid", "dim_servicio")):
            visits = self._lookup(visits, column, name)
        return visits.select(
            F.col("requestid").alias("__id"), "key_trans_servicio", "key_dim_diag", "key_dim_demo",
            self._date_key("visitdate").alias("key_fecha_atencion"),
            self._date_key("requestdate").alias("key_fecha_solicitud"), "key_dim_persona",
            "key_dim_medico", "key_dim_ips", "key_dim_servicio",
            *[elapsed(unit, "__from", "__to").alias(f"tiempo_espera_{name}") for unit, name in (
                ("DAY", "dias"), ("MINUTE", "minutos"), ("HOUR", "horas"), ("SECOND", "segundos"))],
            F.col("servicecost").alias("costo"))

    def _hecho_retiros(self) -> DataFrame:
        left = self._entries("withdrawals").withColumn("__day", F.to_date("e.withdrawaldate"))
        return self._of_patient(left).select(
            F.col("e.withdrawalid").alias("__id"), F.col("e.withdrawn").alias("retirado"),
            F.col("e.newinsurer").alias("cambio_a_eps"), "key_dim_persona", "key_dim_demo",
            self._date_key("e.withdrawaldate").alias("key_dim_fecha"))

    def _hecho_entrega(self) -> DataFrame:
        handed = self._of_patient(self.deliveries.withColumns({
            "__patient": F.col("patientid"), "__day": F.to_date("deliverydate")}))
        handed = self._lookup(self._lookup(handed, "medicineid", "dim_medicamentos"), "doctorid",
                              "dim_medico")
        return handed.select(
            F.col("deliveryid").alias("__id"), F.col("prescriptionid").alias("codigo_formula"),
            "key_dim_demo", "key_dim_medicamentos", "key_dim_persona", "key_dim_medico",
            self._date_key("deliverydate").alias("key_dim_fecha"), F.col("price").cast("double").alias("precio"))


def publish_care(care: CareWarehouse, store: VersionedStore) -> Version:
    """Write the twelve tables, dimensions before facts, and publish them together."""
    draft = store.draft()
    for group in (DIMENSIONS, ("trans_servicio",), FACTS):
        with ThreadPoolExecutor(len(group)) as pool:
            for name, table in zip(group, pool.map(care.table, group)):
                draft.write(name, table)
    return draft.publish(run_date=care.run_date.isoformat())


def count_care(tables: Version) -> DataFrame:
    """Rows of each stored table, and how many refer to something unknown."""
    def unresolved(name: str) -> Column:
        keys = REFERENCES.get(name)
        return F.count_if(F.greatest(*[F.col(k).isNull() for k in keys])) if keys else F.lit(0)

    return union_all([tables.read(name).agg(
        F.count(F.lit(1)).alias("row_count"), unresolved(name).cast("bigint").alias("unresolved_rows"))
        .select(F.lit(name).alias("table_name"), "row_count", "unresolved_rows") for name in KEYS])


def _care(spark: SparkSession, base_dir: str) -> CareWarehouse:
    return CareWarehouse(*[read_care(spark, base_dir, name)
                           for name in ("patient", "servicerequest", "delivery")])


def care_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild and publish the health-care warehouse and report what was written."""
    store = VersionedStore(spark, dataset_root(spark, base_dir, "care_refresh"))
    return count_care(publish_care(_care(spark, base_dir), store))


def service_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each service request with its request and visit times."""
    return _care(spark, base_dir).table("trans_servicio")


def care_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dimensions but the calendar as one long table: name, key, attributes as JSON."""
    care = _care(spark, base_dir)
    names = [name for name in DIMENSIONS if name != "dim_fecha"]
    with ThreadPoolExecutor(len(names)) as pool:
        tables = dict(zip(names, pool.map(care.table, names)))
    return union_all([df.select(
        F.lit(name).alias("dimension"), F.col(KEYS[name]).alias("key"),
        F.to_json(F.struct(*[c for c in df.columns if c != KEYS[name]])).alias("attributes"))
        for name, df in tables.items()])


def fact_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits with nine dimension keys, the wait in four units and the cost."""
    return _care(spark, base_dir).table("hecho_atencion")


def fact_withdrawals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Withdrawals from the insurer, equal ones kept apart."""
    return _care(spark, base_dir).table("hecho_retiros")


def fact_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medicines handed out, equal ones kept apart."""
    return _care(spark, base_dir).table("hecho_entrega")
