"""The health-care reports as SQL statements over the raw tables, to test them against."""

CARE_WAITING_TIMES_SQL = """
WITH r AS (SELECT DISTINCT ON (requestid) * FROM servicerequest),
w AS (
  SELECT clinicid, CAST(date_trunc('month', requestdate) AS DATE) AS request_month,
         CASE WHEN visitdate IS NOT NULL AND visitseconds IS NOT NULL
              THEN date_diff('day', CAST(requestdate AS DATE), CAST(visitdate AS DATE)) * 86400
                   + visitseconds - requestseconds END AS wait
  FROM r)
SELECT clinicid, request_month, count(*) AS requests, count(wait) AS attended,
       avg(wait) / 86400 AS avg_wait_days,
       quantile_disc(wait, 0.5) AS median_wait_seconds, quantile_disc(wait, 0.9) AS p90_wait_seconds
FROM w GROUP BY ALL
"""

PATIENT_YEARLY_COST_SQL = """
WITH v AS (
  SELECT patientid, year(visitdate) AS year, count(*) AS visits, sum(coalesce(servicecost, 0)) AS cost
  FROM (SELECT DISTINCT ON (requestid) * FROM servicerequest)
  WHERE visitdate IS NOT NULL AND patientid IS NOT NULL GROUP BY ALL),
d AS (
  SELECT patientid, year(deliverydate) AS year, count(*) AS deliveries, sum(coalesce(price, 0)) AS cost
  FROM delivery WHERE patientid IS NOT NULL GROUP BY ALL),
x AS (
  SELECT DISTINCT patientid, year(w.withdrawaldate) AS year
  FROM (SELECT patientid, unnest(withdrawals) AS w FROM patient) WHERE w.withdrawn)
SELECT patientid, year, coalesce(visits, 0) AS visits, coalesce(v.cost, 0) AS visit_cost,
       coalesce(deliveries, 0) AS deliveries, coalesce(d.cost, 0) AS medicine_cost,
       coalesce(v.cost, 0) + coalesce(d.cost, 0) AS total_cost,
       (patientid, year) IN (SELECT (patientid, year) FROM x) AS withdrew
FROM v FULL JOIN d USING (patientid, year)
"""

CARE_AFTER_WITHDRAWAL_SQL = """
WITH e AS (
  SELECT 'visit' AS event_type, requestid AS event_id, patientid, CAST(visitdate AS DATE) AS event_date,
         servicecost AS cost
  FROM (SELECT DISTINCT ON (requestid) * FROM servicerequest) WHERE visitdate IS NOT NULL
  UNION ALL
  SELECT 'delivery', deliveryid, patientid, CAST(deliverydate AS DATE), price FROM delivery),
w AS (SELECT patientid, unnest(withdrawals) AS w FROM patient),
last AS (
  SELECT e.*, w.w,
         row_number() OVER (PARTITION BY event_type, event_id
                            ORDER BY w.w.withdrawaldate DESC, w.w.withdrawalid DESC) AS n
  FROM e JOIN w ON e.patientid = w.patientid AND CAST(w.w.withdrawaldate AS DATE) < event_date)
SELECT event_type, event_id, patientid, event_date, CAST(w.withdrawaldate AS DATE) AS left_on,
       w.newinsurer AS newinsurer, cost
FROM last WHERE n = 1 AND w.withdrawn
"""

ERASE_FORMER_PATIENTS_SQL = """
WITH entries AS (
    SELECT patientid, unnest(withdrawals) AS w FROM patient),
latest AS (
    SELECT patientid, arg_max(w, (w.withdrawaldate, w.withdrawalid)) AS w
    FROM entries WHERE w.withdrawaldate IS NOT NULL GROUP BY patientid),
erased AS (
    SELECT patientid FROM latest WHERE w.withdrawn AND w.withdrawaldate < DATE '2023-01-01'),
marked AS (
    SELECT 'patient' AS table_name, patientid IN (FROM erased) AS gone,
           familyheadid IN (FROM erased) AS cleared FROM patient
    UNION ALL
    SELECT 'servicerequest', false, patientid IN (FROM erased) FROM servicerequest
    UNION ALL
    SELECT 'delivery', false, patientid IN (FROM erased) FROM delivery)
SELECT table_name, count(*) FILTER (NOT gone) AS row_count, count(*) FILTER (gone) AS deleted_rows,
       count(*) FILTER (NOT gone AND cleared) AS cleared_rows
FROM marked GROUP BY table_name
"""
