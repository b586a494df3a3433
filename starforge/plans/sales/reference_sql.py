"""Plain-SQL statements of what the sales jobs compute, used to test them.

Each constant is one self-contained SQL query over the raw tables registered as views
under their own names (salesorderheader, salesorderdetail, ...). It is written for an
independent SQL engine, so the Spark jobs can be compared with a second implementation
on the same data. Common pieces are shared as CTE text.
"""

from __future__ import annotations

from starforge.sources.schemas import REQUIRED_COLUMNS

# Orders at their highest revision, lines at their latest version.
LATEST = """
latest_orders AS (
  SELECT * FROM salesorderheader
  QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY revisionnumber DESC) = 1
),
latest_lines AS (
  SELECT * FROM salesorderdetail
  QUALIFY row_number() OVER (PARTITION BY salesorderdetailid ORDER BY modifieddate DESC) = 1
),
current_lines AS (
  SELECT l.salesorderid, l.salesorderdetailid, l.orderqty, l.productid, l.specialofferid,
         l.unitprice, l.unitpricediscount, o.orderdate, o.territoryid, o.onlineorderflag,
         o.freight,
         CAST(l.orderqty AS DECIMAL(10,0)) * CAST(l.unitprice AS DECIMAL(17,4))
           * CAST(1 - l.unitpricediscount AS DECIMAL(9,4)) AS amount
  FROM latest_lines l JOIN latest_orders o ON l.salesorderid = o.salesorderid
)"""

DIM_DATE_SQL = """
SELECT date, CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS datekey,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (SELECT orderdate AS date FROM salesorderheader
      UNION SELECT duedate FROM salesorderheader
      UNION SELECT shipdate FROM salesorderheader) d
WHERE date IS NOT NULL
"""

DIM_DATE_BY_ROLE_SQL = """
SELECT role, date, CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS datekey,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (SELECT 'order' AS role, orderdate AS date FROM salesorderheader
      UNION SELECT 'due', duedate FROM salesorderheader
      UNION SELECT 'ship', shipdate FROM salesorderheader) d
WHERE date IS NOT NULL
"""

DIM_CUSTOMER_SQL = """
SELECT row_number() OVER (ORDER BY customerid NULLS LAST, firstname NULLS LAST,
         lastname NULLS LAST, addressline1 NULLS LAST, city NULLS LAST,
         stateprovinceid NULLS LAST, countryregioncode NULLS LAST, territoryid NULLS LAST
       ) AS customer_key, *
FROM (
  SELECT DISTINCT c.customerid, p.firstname, p.lastname, a.addressline1, a.city,
         a.stateprovinceid, a.countryregioncode, a.territoryid
  FROM salescustomer c
  LEFT JOIN person p ON p.businessentityid = c.personid
  LEFT JOIN address a ON a.businessentityid = c.personid
  WHERE c.storeid IS NULL
) d
"""

DIM_RESELLER_SQL = """
SELECT row_number() OVER (ORDER BY customerid NULLS LAST, storeid NULLS LAST,
         name NULLS LAST, businessentityid NULLS LAST) AS reseller_key, *
FROM (
  SELECT DISTINCT c.customerid, c.storeid, s.name, c.personid AS businessentityid
  FROM salescustomer c LEFT JOIN store s ON s.businessentityid = c.storeid
  WHERE c.storeid IS NOT NULL
) d
"""

DIM_EMPLOYEE_SQL = """
SELECT row_number() OVER (ORDER BY employeekey NULLS LAST, jobtitle NULLS LAST,
         loginid NULLS LAST, departmentid NULLS LAST, departmentname NULLS LAST,
         groupname NULLS LAST, territoryid NULLS LAST, firstname NULLS LAST,
         lastname NULLS LAST) AS employee_key, *
FROM (
  SELECT DISTINCT e.businessentityid AS employeekey, e.jobtitle, e.loginid, h.departmentid,
         h.departmentname, h.groupname, e.territoryid, p.firstname, p.lastname
  FROM employee e
  LEFT JOIN employeedepartmenthistory h ON h.businessentityid = e.businessentityid
  LEFT JOIN person p ON p.businessentityid = e.businessentityid
) d
"""

DIM_PRODUCT_SQL = """
SELECT row_number() OVER (ORDER BY productid NULLS LAST, name NULLS LAST, color NULLS LAST,
         size NULLS LAST, productsubcategoryid NULLS LAST, productsubcategoryname NULLS LAST,
         productcategoryid NULLS LAST, productcategoryname NULLS LAST, listprice NULLS LAST
       ) AS product_key, *
FROM (
  SELECT DISTINCT productid, name, color, size, productsubcategoryid, productsubcategoryname,
         productcategoryid, productcategoryname, listprice
  FROM product
) d
"""

DIM_PROMOTION_SQL = """
SELECT row_number() OVER (ORDER BY specialofferid NULLS LAST, description NULLS LAST,
         discountpct NULLS LAST, startdate NULLS LAST, enddate NULLS LAST,
         productid NULLS LAST, category NULLS LAST, type NULLS LAST, minqty NULLS LAST,
         maxqty NULLS LAST) AS promotion_key, *
FROM (
  SELECT DISTINCT o.specialofferid, o.description, o.discountpct, o.startdate, o.enddate,
         sp.productid, o.category, o.type, o.minqty, o.maxqty
  FROM specialoffer o LEFT JOIN specialofferproduct sp ON sp.specialofferid = o.specialofferid
) d
"""

DIM_SALES_TERRITORY_SQL = """
SELECT row_number() OVER (ORDER BY territoryid NULLS LAST, name NULLS LAST,
         countryregioncode NULLS LAST, "group" NULLS LAST) AS territory_key, *
FROM (SELECT DISTINCT territoryid, name, countryregioncode, "group" FROM salesterritory) d
"""

DATE_KEYS = """
CAST(year(o.orderdate) * 10000 + month(o.orderdate) * 100 + day(o.orderdate) AS INTEGER)
  AS orderdatekey,
CAST(year(o.duedate) * 10000 + month(o.duedate) * 100 + day(o.duedate) AS INTEGER)
  AS duedatekey,
CAST(year(o.shipdate) * 10000 + month(o.shipdate) * 100 + day(o.shipdate) AS INTEGER)
  AS shipdatekey"""

FACT_INTERNET_SALES_SQL = f"""
WITH {LATEST.strip()},
dim_customer AS ({DIM_CUSTOMER_SQL}),
dim_product AS ({DIM_PRODUCT_SQL}),
dim_promotion AS ({DIM_PROMOTION_SQL}),
dim_sales_territory AS ({DIM_SALES_TERRITORY_SQL}),
ck AS (SELECT customerid, min(customer_key) AS customer_key FROM dim_customer GROUP BY 1),
pk AS (SELECT productid, min(product_key) AS product_key FROM dim_product GROUP BY 1),
tk AS (SELECT territoryid, min(territory_key) AS territory_key FROM dim_sales_territory GROUP BY 1),
mk AS (SELECT specialofferid, productid, min(promotion_key) AS promotion_key
       FROM dim_promotion GROUP BY 1, 2)
SELECT l.salesorderid, l.salesorderdetailid, pk.product_key, ck.customer_key,
       tk.territory_key, mk.promotion_key, l.orderqty, l.unitprice, l.unitpricediscount,
       o.freight, o.taxamt, o.totaldue, {DATE_KEYS}
FROM latest_lines l
JOIN latest_orders o ON l.salesorderid = o.salesorderid
LEFT JOIN pk ON pk.productid = l.productid
LEFT JOIN ck ON ck.customerid = o.customerid
LEFT JOIN tk ON tk.territoryid = o.territoryid
LEFT JOIN mk ON mk.specialofferid = l.specialofferid AND mk.productid = l.productid
WHERE o.onlineorderflag = TRUE
"""

FACT_RESELLER_SALES_SQL = f"""
WITH {LATEST.strip()},
dim_reseller AS ({DIM_RESELLER_SQL}),
dim_employee AS ({DIM_EMPLOYEE_SQL}),
dim_product AS ({DIM_PRODUCT_SQL}),
dim_promotion AS ({DIM_PROMOTION_SQL}),
dim_sales_territory AS ({DIM_SALES_TERRITORY_SQL}),
sp AS (SELECT territoryid, min(businessentityid) AS salespersonkey FROM employee
       WHERE commissionpct IS NOT NULL GROUP BY 1),
rk AS (SELECT storeid, min(reseller_key) AS reseller_key FROM dim_reseller GROUP BY 1),
ek AS (SELECT employeekey, min(employee_key) AS employee_key FROM dim_employee GROUP BY 1),
pk AS (SELECT productid, min(product_key) AS product_key FROM dim_product GROUP BY 1),
tk AS (SELECT territoryid, min(territory_key) AS territory_key FROM dim_sales_territory GROUP BY 1),
mk AS (SELECT specialofferid, productid, min(promotion_key) AS promotion_key
       FROM dim_promotion GROUP BY 1, 2)
SELECT l.salesorderid, l.salesorderdetailid, pk.product_key, rk.reseller_key, ek.employee_key,
       tk.territory_key, mk.promotion_key, l.orderqty, l.unitprice, l.unitpricediscount,
       o.freight, o.taxamt, o.totaldue, {DATE_KEYS}
FROM latest_lines l
JOIN latest_orders o ON l.salesorderid = o.salesorderid
JOIN salescustomer c ON c.customerid = o.customerid AND c.storeid IS NOT NULL
LEFT JOIN sp ON sp.territoryid IS NOT DISTINCT FROM o.territoryid
LEFT JOIN rk ON rk.storeid = c.storeid
LEFT JOIN ek ON ek.employeekey = sp.salespersonkey
LEFT JOIN pk ON pk.productid = l.productid
LEFT JOIN tk ON tk.territoryid = o.territoryid
LEFT JOIN mk ON mk.specialofferid = l.specialofferid AND mk.productid = l.productid
WHERE o.onlineorderflag = FALSE
"""

ONLINE_UNITS_BY_CATEGORY_YEAR_SQL = f"""
WITH f AS ({FACT_INTERNET_SALES_SQL}),
dp AS ({DIM_PRODUCT_SQL})
SELECT dp.productcategoryname, CAST(f.orderdatekey // 10000 AS INTEGER) AS order_year,
       CAST(sum(f.orderqty) AS BIGINT) AS units, count(*) AS lines
FROM f LEFT JOIN dp ON dp.product_key = f.product_key
GROUP BY 1, 2
"""

RESELLER_SALES_BY_EMPLOYEE_SQL = f"""
WITH f AS ({FACT_RESELLER_SALES_SQL}),
de AS ({DIM_EMPLOYEE_SQL})
SELECT de.employeekey, CAST(f.orderdatekey // 10000 AS INTEGER) AS order_year,
       count(DISTINCT f.salesorderid) AS orders, count(*) AS lines,
       CAST(sum(f.orderqty) AS BIGINT) AS units,
       CAST(sum(CAST(f.orderqty AS DECIMAL(10,0)) * CAST(f.unitprice AS DECIMAL(17,4))
           * CAST(1 - f.unitpricediscount AS DECIMAL(9,4))) AS DOUBLE) AS sales
FROM f LEFT JOIN de ON de.employee_key = f.employee_key
GROUP BY 1, 2
"""

SALESPERSON_QUOTA_ATTAINMENT_SQL = f"""
WITH f AS ({FACT_RESELLER_SALES_SQL}),
de AS ({DIM_EMPLOYEE_SQL}),
s AS (
  SELECT de.employeekey, CAST(f.orderdatekey // 10000 AS INTEGER) AS order_year,
         coalesce(sum(CAST(f.orderqty AS DECIMAL(10,0)) * CAST(f.unitprice AS DECIMAL(17,4))
           * CAST(1 - f.unitpricediscount AS DECIMAL(9,4))), 0) AS sales
  FROM f JOIN de ON de.employee_key = f.employee_key
  WHERE de.employeekey IS NOT NULL
  GROUP BY 1, 2
)
SELECT s.employeekey, s.order_year, CAST(s.sales AS DOUBLE) AS sales, e.salesquota,
       CASE WHEN e.salesquota IS NULL OR e.salesquota = 0 THEN NULL
            ELSE CAST(s.sales AS DOUBLE) / CAST(e.salesquota AS DOUBLE) END AS attainment
FROM s LEFT JOIN employee e ON e.businessentityid = s.employeekey
"""

STORE_SALES_RANKING_SQL = f"""
WITH f AS ({FACT_RESELLER_SALES_SQL}),
dr AS ({DIM_RESELLER_SQL}),
dt AS ({DIM_SALES_TERRITORY_SQL}),
per_store AS (
  SELECT dt.territoryid, dr.storeid, dr.name,
         coalesce(sum(CAST(f.orderqty AS DECIMAL(10,0)) * CAST(f.unitprice AS DECIMAL(17,4))
           * CAST(1 - f.unitpricediscount AS DECIMAL(9,4))), 0) AS revenue
  FROM f LEFT JOIN dr ON dr.reseller_key = f.reseller_key
  LEFT JOIN dt ON dt.territory_key = f.territory_key
  WHERE dr.storeid IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT territoryid, CAST(rank AS INTEGER) AS rank, storeid, name,
       CAST(revenue AS DOUBLE) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY territoryid ORDER BY revenue DESC, storeid)
             AS rank FROM per_store) r
WHERE rank <= 5
"""

REVENUE_BY_TERRITORY_MONTH_SQL = f"""
WITH {LATEST.strip()}
SELECT territoryid,
       CASE WHEN onlineorderflag THEN 'online' WHEN NOT onlineorderflag THEN 'reseller'
            ELSE 'unknown' END AS channel,
       CAST(date_trunc('month', orderdate) AS DATE) AS order_month,
       count(DISTINCT salesorderid) AS orders, count(*) AS lines,
       CAST(sum(orderqty) AS BIGINT) AS units, CAST(sum(amount) AS DOUBLE) AS revenue
FROM current_lines
GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {LATEST.strip()},
per_product AS (
  SELECT p.productcategoryname, CAST(year(c.orderdate) AS INTEGER) AS order_year, c.productid,
         sum(c.amount) AS revenue
  FROM current_lines c JOIN product p ON p.productid = c.productid
  GROUP BY 1, 2, 3
  HAVING sum(c.amount) IS NOT NULL
)
SELECT productcategoryname, order_year, CAST(rank AS INTEGER) AS rank, productid,
       CAST(revenue AS DOUBLE) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY productcategoryname, order_year
                                   ORDER BY revenue DESC, productid) AS rank
      FROM per_product) r
WHERE rank <= 10
"""

PROMOTION_PERFORMANCE_SQL = f"""
WITH {LATEST.strip()},
agg AS (
  SELECT specialofferid, count(*) AS lines, CAST(sum(orderqty) AS BIGINT) AS units,
         sum(CAST(orderqty AS DECIMAL(10,0)) * CAST(unitprice AS DECIMAL(17,4))) AS g,
         sum(CAST(orderqty AS DECIMAL(10,0)) * CAST(unitprice AS DECIMAL(17,4))
             * CAST(unitpricediscount AS DECIMAL(9,4))) AS d
  FROM current_lines GROUP BY 1
)
SELECT a.specialofferid, o.description, a.lines, a.units, CAST(a.g AS DOUBLE) AS gross,
       CAST(a.d AS DOUBLE) AS discount, CAST(a.g - a.d AS DOUBLE) AS net
FROM agg a LEFT JOIN specialoffer o ON o.specialofferid = a.specialofferid
"""

FREIGHT_ALLOCATION_SQL = f"""
WITH {LATEST.strip()},
t AS (
  SELECT *, sum(amount) OVER (PARTITION BY salesorderid) AS total,
         sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY salesorderid)
           AS nulls,
         count(*) OVER (PARTITION BY salesorderid) AS n
  FROM current_lines
)
SELECT salesorderid, salesorderdetailid, CAST(amount AS DOUBLE) AS amount,
       CASE WHEN nulls > 0 OR total IS NULL OR total <= 0
            THEN CAST(freight AS DOUBLE) / n
            ELSE CAST(freight AS DOUBLE) * CAST(amount AS DOUBLE) / CAST(total AS DOUBLE)
       END AS allocated_freight
FROM t
"""

PRODUCT_HIERARCHY_ROLLUP_SQL = f"""
WITH {LATEST.strip()},
j AS (SELECT p.productcategoryname, p.productsubcategoryname, c.productid, c.amount
      FROM current_lines c JOIN product p ON p.productid = c.productid)
SELECT CASE grouping(productcategoryname, productsubcategoryname, productid)
         WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category'
         ELSE 'total' END AS level,
       productcategoryname, productsubcategoryname, productid, count(*) AS lines,
       CAST(sum(amount) AS DOUBLE) AS revenue
FROM j
GROUP BY ROLLUP (productcategoryname, productsubcategoryname, productid)
"""

SALES_CUBE_SQL = f"""
WITH {LATEST.strip()},
j AS (
  SELECT t."group" AS territory_group,
         CASE WHEN c.onlineorderflag THEN 'online' WHEN NOT c.onlineorderflag THEN 'reseller'
              ELSE 'unknown' END AS channel,
         CAST(year(c.orderdate) AS INTEGER) AS order_year, c.amount
  FROM current_lines c LEFT JOIN salesterritory t ON t.territoryid = c.territoryid
)
SELECT territory_group, channel, order_year,
       CAST(grouping(territory_group, channel, order_year) AS INTEGER) AS grouping_id,
       count(*) AS lines, CAST(sum(amount) AS DOUBLE) AS revenue
FROM j
GROUP BY CUBE (territory_group, channel, order_year)
"""

MONTHLY_CATEGORY_PIVOT_SQL = f"""
WITH {LATEST.strip()},
j AS (
  SELECT CAST(date_trunc('month', c.orderdate) AS DATE) AS order_month, c.amount,
         CASE p.productcategoryname WHEN 'Cycles' THEN 'cycles' WHEN 'Parts' THEN 'parts'
              WHEN 'Apparel' THEN 'apparel' WHEN 'Gear' THEN 'gear' ELSE 'other' END AS b
  FROM current_lines c LEFT JOIN product p ON p.productid = c.productid
)
SELECT order_month,
       CAST(coalesce(sum(amount) FILTER (WHERE b = 'cycles'), 0) AS DOUBLE) AS cycles,
       CAST(coalesce(sum(amount) FILTER (WHERE b = 'parts'), 0) AS DOUBLE) AS parts,
       CAST(coalesce(sum(amount) FILTER (WHERE b = 'apparel'), 0) AS DOUBLE) AS apparel,
       CAST(coalesce(sum(amount) FILTER (WHERE b = 'gear'), 0) AS DOUBLE) AS gear,
       CAST(coalesce(sum(amount) FILTER (WHERE b = 'other'), 0) AS DOUBLE) AS other
FROM j GROUP BY 1
"""

TERRITORY_RUNNING_REVENUE_SQL = f"""
WITH {LATEST.strip()},
m AS (
  SELECT territoryid, CAST(date_trunc('month', orderdate) AS DATE) AS order_month,
         coalesce(sum(amount), 0) AS rev
  FROM current_lines GROUP BY 1, 2
)
SELECT territoryid, order_month, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY territoryid ORDER BY order_month
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_revenue,
       CASE WHEN sum(rev) OVER (PARTITION BY territoryid, year(order_month)) = 0 THEN NULL
            ELSE CAST(rev AS DOUBLE)
                 / CAST(sum(rev) OVER (PARTITION BY territoryid, year(order_month)) AS DOUBLE)
       END AS share_of_year
FROM m
"""

PRODUCT_RANK_IN_SUBCATEGORY_SQL = f"""
WITH {LATEST.strip()},
pp AS (
  SELECT p.productsubcategoryid, c.productid, coalesce(sum(c.amount), 0) AS rev
  FROM current_lines c JOIN product p ON p.productid = c.productid
  GROUP BY 1, 2
)
SELECT productsubcategoryid, productid, CAST(rev AS DOUBLE) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY productsubcategoryid ORDER BY rev DESC) AS INTEGER)
         AS revenue_rank,
       CASE WHEN sum(rev) OVER (PARTITION BY productsubcategoryid) = 0 THEN NULL
            ELSE CAST(rev AS DOUBLE)
                 / CAST(sum(rev) OVER (PARTITION BY productsubcategoryid) AS DOUBLE) END
         AS share
FROM pp
"""

CATEGORY_YOY_GROWTH_SQL = f"""
WITH {LATEST.strip()},
y AS (
  SELECT p.productcategoryname, CAST(year(c.orderdate) AS INTEGER) AS order_year,
         coalesce(sum(c.amount), 0) AS rev
  FROM current_lines c LEFT JOIN product p ON p.productid = c.productid
  GROUP BY 1, 2
)
SELECT a.productcategoryname, a.order_year, CAST(a.rev AS DOUBLE) AS revenue,
       CAST(b.rev AS DOUBLE) AS previous_revenue,
       CASE WHEN b.rev IS NULL OR b.rev = 0 THEN NULL
            ELSE CAST(a.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b
  ON b.productcategoryname IS NOT DISTINCT FROM a.productcategoryname
 AND b.order_year = a.order_year - 1
"""

CUSTOMER_RFM_SQL = f"""
WITH {LATEST.strip()}
SELECT customerid, max(orderdate) AS last_order,
       CAST(date_diff('day', CAST(max(orderdate) AS DATE), DATE '2025-01-01') AS INTEGER)
         AS recency_days,
       count(*) AS frequency, CAST(sum(totaldue) AS DECIMAL(38,4)) AS monetary
FROM latest_orders GROUP BY 1
"""

CUSTOMER_ORDER_INTERVALS_SQL = f"""
WITH {LATEST.strip()}
SELECT customerid, salesorderid, orderdate,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       lag(salesorderid) OVER w AS previous_orderid,
       CAST(date_diff('day', CAST(lag(orderdate) OVER w AS DATE), CAST(orderdate AS DATE))
            AS INTEGER) AS days_since_previous
FROM latest_orders
WINDOW w AS (PARTITION BY customerid ORDER BY orderdate, salesorderid)
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {LATEST.strip()},
a AS (SELECT DISTINCT customerid, CAST(date_trunc('month', orderdate) AS DATE) AS month
      FROM latest_orders),
c AS (SELECT customerid, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size,
       count(*) / s.cohort_size AS retention
FROM a JOIN c USING (customerid) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, a.month, s.cohort_size
"""

CUSTOMER_PARETO_SQL = f"""
WITH {LATEST.strip()},
r AS (SELECT customerid, CAST(sum(totaldue) AS DECIMAL(38,4)) AS revenue
      FROM latest_orders GROUP BY 1),
k AS (
  SELECT customerid, revenue,
         row_number() OVER (ORDER BY revenue DESC, customerid) AS rank,
         sum(revenue) OVER (ORDER BY revenue DESC, customerid
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(revenue) OVER () AS total
  FROM r
)
SELECT customerid, revenue, rank, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CAST(cum - revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 AS top80
FROM k
"""

SHIPPING_LEAD_TIME_BY_TERRITORY_SQL = f"""
WITH {LATEST.strip()},
s AS (SELECT *, date_diff('day', CAST(orderdate AS DATE), CAST(shipdate AS DATE)) AS lead
      FROM latest_orders WHERE shipdate IS NOT NULL)
SELECT territoryid, CAST(year(orderdate) AS INTEGER) AS order_year, count(*) AS orders,
       avg(lead) AS avg_lead_days, CAST(max(lead) AS INTEGER) AS max_lead_days,
       CAST(sum(CASE WHEN shipdate > duedate THEN 1 ELSE 0 END) AS BIGINT) AS late_orders
FROM s GROUP BY 1, 2
"""

CUSTOMER_GEOGRAPHY_SQL = """
SELECT c.customerid, c.personid AS businessentityid, a.city, a.countryregioncode,
       t.countryname, a.territoryid
FROM salescustomer c
LEFT JOIN address a ON a.businessentityid = c.personid
LEFT JOIN (SELECT DISTINCT countryregioncode, countryname FROM salesterritory) t
  ON t.countryregioncode = a.countryregioncode
"""

FACT_INTERNET_NATURAL_SQL = f"""
WITH {LATEST.strip()},
dc AS (SELECT DISTINCT c.customerid, p.firstname, p.lastname, a.addressline1, a.city,
         a.stateprovinceid, a.countryregioncode, a.territoryid
       FROM salescustomer c
       LEFT JOIN person p ON p.businessentityid = c.personid
       LEFT JOIN address a ON a.businessentityid = c.personid
       WHERE c.storeid IS NULL),
dp AS (SELECT DISTINCT o.specialofferid, o.description, o.discountpct, o.startdate, o.enddate,
         sp.productid, o.category, o.type, o.minqty, o.maxqty
       FROM specialoffer o LEFT JOIN specialofferproduct sp
         ON sp.specialofferid = o.specialofferid)
SELECT l.salesorderid, l.productid, o.customerid, o.territoryid, l.orderqty, l.unitprice,
       l.unitpricediscount, o.freight, o.taxamt, o.totaldue, {DATE_KEYS}
FROM latest_lines l
JOIN latest_orders o ON l.salesorderid = o.salesorderid
LEFT JOIN dc ON dc.customerid = o.customerid
LEFT JOIN dp ON dp.productid = l.productid
WHERE o.onlineorderflag = TRUE
"""

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{",".join(k)}' AS key_columns,
       (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT {", ".join(k)} FROM {t}
          WHERE {" AND ".join(c + " IS NOT NULL" for c in k)}
          GROUP BY {", ".join(k)} HAVING count(*) > 1) d) AS duplicate_keys,
       (SELECT count(*) FROM {t} WHERE {" OR ".join(c + " IS NULL" for c in k)})
         AS null_key_rows"""
    for t, k in (
        ("salesorderheader", ("salesorderid",)),
        ("salesorderdetail", ("salesorderdetailid",)),
        ("salescustomer", ("customerid",)),
        ("person", ("businessentityid",)),
        ("address", ("addressid",)),
        ("store", ("businessentityid",)),
        ("salesterritory", ("territoryid",)),
        ("employee", ("businessentityid",)),
        ("employeedepartmenthistory", ("businessentityid", "departmentid", "startdate")),
        ("product", ("productid",)),
        ("specialoffer", ("specialofferid",)),
        ("specialofferproduct", ("specialofferid", "productid")),
    ))

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}->{p}.{pc}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE x.{cc} IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.{cc} IS NOT NULL
                        AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))
         AS orphan_rows
FROM {c} x"""
    for c, cc, p, pc in (
        ("salesorderdetail", "salesorderid", "salesorderheader", "salesorderid"),
        ("salesorderdetail", "productid", "product", "productid"),
        ("salesorderdetail", "specialofferid", "specialoffer", "specialofferid"),
        ("salesorderheader", "customerid", "salescustomer", "customerid"),
        ("salesorderheader", "territoryid", "salesterritory", "territoryid"),
        ("salesorderheader", "salespersonid", "employee", "businessentityid"),
        ("salesorderheader", "shiptoaddressid", "address", "addressid"),
        ("salescustomer", "personid", "person", "businessentityid"),
        ("salescustomer", "storeid", "store", "businessentityid"),
        ("salescustomer", "territoryid", "salesterritory", "territoryid"),
        ("store", "salespersonid", "employee", "businessentityid"),
        ("employee", "businessentityid", "person", "businessentityid"),
        ("employeedepartmenthistory", "businessentityid", "employee", "businessentityid"),
        ("specialofferproduct", "productid", "product", "productid"),
        ("specialofferproduct", "specialofferid", "specialoffer", "specialofferid"),
    ))

QUARANTINE_ORDER_LINES_SQL = """
SELECT d.salesorderdetailid, d.modifieddate,
  CASE
    WHEN d.salesorderid NOT IN (SELECT salesorderid FROM salesorderheader) THEN 'orphan_order'
    WHEN d.orderqty <= 0 THEN 'bad_quantity'
    WHEN d.unitprice IS NULL THEN 'missing_price'
    WHEN d.unitpricediscount < 0 OR d.unitpricediscount > 1 THEN 'bad_discount'
    WHEN d.productid NOT IN (SELECT productid FROM product) THEN 'unknown_product'
    WHEN NOT EXISTS (SELECT 1 FROM specialofferproduct s
                     WHERE s.specialofferid = d.specialofferid AND s.productid = d.productid)
      THEN 'offer_not_for_product'
  END AS reason
FROM (SELECT DISTINCT * FROM salesorderdetail) d
"""

RECONCILE_ORDER_TOTALS_SQL = f"""
WITH {LATEST.strip()},
per AS (
  SELECT salesorderid, count(*) AS line_count,
         sum(CAST(orderqty AS DECIMAL(10,0)) * CAST(unitprice AS DECIMAL(17,4))
             * CAST(1 - unitpricediscount AS DECIMAL(9,4))) AS total,
         count(*) FILTER (WHERE unitprice IS NULL) AS null_prices
  FROM latest_lines GROUP BY 1
),
r AS (
  SELECT o.salesorderid, o.subtotal, coalesce(per.line_count, 0) AS line_count,
         CAST(CASE WHEN per.line_count IS NULL OR per.null_prices > 0 THEN NULL
                   ELSE per.total END AS DECIMAL(38,8)) AS line_total
  FROM latest_orders o LEFT JOIN per ON per.salesorderid = o.salesorderid
)
SELECT *, CAST(subtotal - line_total AS DECIMAL(38,8)) AS difference FROM r
WHERE line_total IS NULL OR abs(subtotal - line_total) > 0.01
"""

OFFER_RULE_VIOLATIONS_SQL = f"""
WITH {LATEST.strip()},
j AS (
  SELECT l.salesorderdetailid, l.specialofferid, l.orderqty, o.orderdate, s.startdate,
         s.enddate, s.minqty, s.maxqty
  FROM latest_lines l JOIN latest_orders o ON o.salesorderid = l.salesorderid
  JOIN specialoffer s ON s.specialofferid = l.specialofferid
)
SELECT salesorderdetailid, specialofferid, 'date' AS rule FROM j
WHERE orderdate < startdate OR orderdate > enddate
UNION ALL
SELECT salesorderdetailid, specialofferid, 'quantity' FROM j
WHERE orderqty < minqty OR (maxqty IS NOT NULL AND orderqty > maxqty)
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH {LATEST.strip()},
h AS (SELECT DISTINCT * FROM salesorderheader),
d AS (SELECT x.modifieddate, o.orderdate
      FROM (SELECT DISTINCT * FROM salesorderdetail) x
      JOIN latest_orders o ON o.salesorderid = x.salesorderid)
SELECT 'salesorderheader' AS table_name, CAST(date_trunc('month', orderdate) AS DATE) AS order_month,
       count(*) AS row_count,
       count(*) FILTER (WHERE modifieddate > orderdate + INTERVAL 30 DAY) AS late_rows,
       CAST(max(trunc(epoch(modifieddate - orderdate) / 86400)) AS BIGINT) AS max_delay_days
FROM h GROUP BY 2
UNION ALL
SELECT 'salesorderdetail', CAST(date_trunc('month', orderdate) AS DATE), count(*),
       count(*) FILTER (WHERE modifieddate > orderdate + INTERVAL 30 DAY),
       CAST(max(trunc(epoch(modifieddate - orderdate) / 86400)) AS BIGINT)
FROM d GROUP BY 2
"""

LATEST_ORDER_LINES_SQL = f"""
WITH {LATEST.strip()}
SELECT * FROM latest_lines
"""

DIM_CALENDAR_SQL = """
WITH b AS (
  SELECT min(d) AS first, max(d) AS last FROM (
    SELECT CAST(orderdate AS DATE) AS d FROM salesorderheader
    UNION ALL SELECT CAST(duedate AS DATE) FROM salesorderheader
    UNION ALL SELECT CAST(shipdate AS DATE) FROM salesorderheader) x
),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date
         FROM b)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       strftime(date, '%B') AS month_name, strftime(date, '%A') AS day_name,
       strftime(date, '%Y-%m-%d') AS date_str, isodow(date) >= 6 AS is_weekend
FROM days
"""

CALENDAR_HOLIDAYS_SQL = f"""
WITH cal AS ({DIM_CALENDAR_SQL}),
h(m, d, name, pos) AS (VALUES (1, 1, 'New Year''s Day', 0), (5, 1, 'Labour Day', 1),
                              (12, 25, 'Christmas Day', 2), (12, 26, 'Second Christmas Day', 3))
SELECT c.date_key, c.date, count(h.name) > 0 AS is_holiday,
       string_agg(h.name, ' / ' ORDER BY h.pos) AS holiday
FROM cal c LEFT JOIN h ON h.m = c.month AND h.d = c.day
GROUP BY 1, 2
"""

ORDER_WAIT_TIMES_SQL = f"""
WITH {LATEST.strip()}
SELECT salesorderid, orderdate, shipdate,
       CAST(trunc(epoch(shipdate - orderdate) / 86400) AS BIGINT) AS wait_days,
       CAST(trunc(epoch(shipdate - orderdate) / 3600) AS BIGINT) AS wait_hours,
       CAST(trunc(epoch(shipdate - orderdate) / 60) AS BIGINT) AS wait_minutes,
       CAST(trunc(epoch(shipdate - orderdate)) AS BIGINT) AS wait_seconds
FROM latest_orders WHERE shipdate IS NOT NULL
"""

EMPLOYEE_AGE_SQL = """
WITH p AS (
  SELECT businessentityid,
         coalesce(try_strptime(trim(birthdate), '%Y-%m-%d'),
                  try_strptime(trim(birthdate), '%d/%m/%Y')) AS ts
  FROM employee
)
SELECT businessentityid, CAST(ts AS DATE) AS birthdate,
       CAST(CASE WHEN month(ts) = 1 AND day(ts) = 1 THEN 2025 - year(ts)
                 ELSE 2024 - year(ts) END AS INTEGER) AS age_years
FROM p
"""

EMPLOYEE_DEPARTMENT_TENURE_SQL = """
SELECT businessentityid, departmentid, departmentname, startdate, enddate,
       enddate IS NULL AS is_current,
       CAST(date_diff('day', CAST(startdate AS DATE),
                      coalesce(CAST(enddate AS DATE), DATE '2025-01-01')) AS INTEGER)
         AS tenure_days
FROM employeedepartmenthistory
"""

_DIM_CUSTOMER_ROWS = """
  SELECT DISTINCT c.customerid, p.firstname, p.lastname, a.addressline1, a.city,
         a.stateprovinceid, a.countryregioncode, a.territoryid
  FROM salescustomer c
  LEFT JOIN person p ON p.businessentityid = c.personid
  LEFT JOIN address a ON a.businessentityid = c.personid
  WHERE c.storeid IS NULL"""

_CUSTOMER_ORDER = """customerid NULLS LAST, firstname NULLS LAST, lastname NULLS LAST,
  addressline1 NULLS LAST, city NULLS LAST, stateprovinceid NULLS LAST,
  countryregioncode NULLS LAST, territoryid NULLS LAST"""

DIM_CUSTOMER_APPEND_SQL = f"""
WITH existing AS (
  SELECT row_number() OVER (ORDER BY {_CUSTOMER_ORDER}) AS customer_key, *
  FROM ({_DIM_CUSTOMER_ROWS.replace("WHERE c.storeid IS NULL",
         "WHERE c.storeid IS NULL AND c.modifieddate < TIMESTAMP '2024-01-01'")}) d
),
candidates AS ({_DIM_CUSTOMER_ROWS}),
new_rows AS (
  SELECT * FROM candidates c WHERE NOT EXISTS (
    SELECT 1 FROM existing e
    WHERE e.customerid IS NOT DISTINCT FROM c.customerid
      AND e.firstname IS NOT DISTINCT FROM c.firstname
      AND e.lastname IS NOT DISTINCT FROM c.lastname
      AND e.addressline1 IS NOT DISTINCT FROM c.addressline1
      AND e.city IS NOT DISTINCT FROM c.city
      AND e.stateprovinceid IS NOT DISTINCT FROM c.stateprovinceid
      AND e.countryregioncode IS NOT DISTINCT FROM c.countryregioncode
      AND e.territoryid IS NOT DISTINCT FROM c.territoryid)
)
SELECT * FROM existing
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM existing)
         + row_number() OVER (ORDER BY {_CUSTOMER_ORDER}) AS customer_key, *
FROM new_rows
"""

WAREHOUSE_TABLE_COUNTS = f"""
SELECT 'dim_date' AS table_name, 'dimension' AS kind, count(*) AS row_count
FROM ({DIM_DATE_SQL}) x
UNION ALL SELECT 'dim_customer', 'dimension', count(*) FROM ({DIM_CUSTOMER_SQL}) x
UNION ALL SELECT 'dim_reseller', 'dimension', count(*) FROM ({DIM_RESELLER_SQL}) x
UNION ALL SELECT 'dim_employee', 'dimension', count(*) FROM ({DIM_EMPLOYEE_SQL}) x
UNION ALL SELECT 'dim_product', 'dimension', count(*) FROM ({DIM_PRODUCT_SQL}) x
UNION ALL SELECT 'dim_promotion', 'dimension', count(*) FROM ({DIM_PROMOTION_SQL}) x
UNION ALL SELECT 'dim_sales_territory', 'dimension', count(*) FROM ({DIM_SALES_TERRITORY_SQL}) x
UNION ALL SELECT 'fact_internet_sales', 'fact', count(*) FROM ({FACT_INTERNET_SALES_SQL}) x
UNION ALL SELECT 'fact_reseller_sales', 'fact', count(*) FROM ({FACT_RESELLER_SALES_SQL}) x
"""

FULL_REFRESH_SQL = WAREHOUSE_TABLE_COUNTS

FACTS_ONLY_REFRESH_SQL = f"""
SELECT table_name, row_count FROM ({WAREHOUSE_TABLE_COUNTS}) c WHERE kind = 'fact'
"""

WAREHOUSE_ROW_COUNTS_SQL = f"""
SELECT kind, table_name, CAST(sum(row_count) AS BIGINT) AS row_count
FROM ({WAREHOUSE_TABLE_COUNTS}) c
GROUP BY ROLLUP (kind, table_name)
"""

EXPORT_FACTS_BY_MONTH_SQL = f"""
SELECT 'fact_internet_sales' AS table_name, CAST(orderdatekey // 10000 AS INTEGER) AS order_year,
       CAST((orderdatekey // 100) % 100 AS INTEGER) AS order_month, count(*) AS row_count
FROM ({FACT_INTERNET_SALES_SQL}) f GROUP BY 1, 2, 3
UNION ALL
SELECT 'fact_reseller_sales', CAST(orderdatekey // 10000 AS INTEGER),
       CAST((orderdatekey // 100) % 100 AS INTEGER), count(*)
FROM ({FACT_RESELLER_SALES_SQL}) f GROUP BY 1, 2, 3
"""

LOAD_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({n} AS INTEGER) AS column_count "
    f"FROM {t}"
    for t, n in (("salesorderheader", 20), ("salesorderdetail", 9), ("salescustomer", 6),
                 ("person", 8), ("address", 12), ("store", 5), ("salesterritory", 6),
                 ("employee", 12), ("employeedepartmenthistory", 7), ("product", 16),
                 ("specialoffer", 10), ("specialofferproduct", 3)))

MERGE_ORDER_HEADERS_SQL = f"""
WITH {LATEST.strip()}
SELECT * FROM latest_orders
"""


def _norm(col: str) -> str:
    """SQL for the normal form of a text column: NFC, collapsed spaces, trimmed, lower."""
    return f"lower(trim(regexp_replace(nfc_normalize({col}), '\\s+', ' ', 'g')))"


NORMALIZE_CITY_NAMES_SQL = f"""
SELECT stateprovinceid, {_norm("city")} AS city_norm, count(*) AS address_count,
       count(DISTINCT city) AS spelling_count
FROM address GROUP BY 1, 2
"""

DUPLICATE_PERSON_CANDIDATES_SQL = f"""
WITH n AS (SELECT businessentityid, {_norm("firstname")} AS f, {_norm("lastname")} AS l
           FROM person),
a AS (SELECT DISTINCT businessentityid, {_norm("addressline1")} AS line,
             {_norm("city")} AS city, stateprovinceid FROM address),
k AS (SELECT DISTINCT n.businessentityid, f, l, line, city, stateprovinceid
      FROM n JOIN a USING (businessentityid))
SELECT DISTINCT x.businessentityid AS person_a, y.businessentityid AS person_b,
       x.f AS firstname_norm, x.l AS lastname_norm
FROM k x JOIN k y ON x.f = y.f AND x.l = y.l AND x.line = y.line AND x.city = y.city
  AND x.stateprovinceid = y.stateprovinceid AND x.businessentityid < y.businessentityid
"""

PRODUCT_AFFINITY_PAIRS_SQL = f"""
WITH {LATEST.strip()},
b AS (SELECT DISTINCT salesorderid, productid FROM latest_lines
      WHERE salesorderid IN (SELECT salesorderid FROM salesorderheader)),
n AS (SELECT count(DISTINCT salesorderid) AS n FROM b),
c AS (SELECT productid, count(*) AS cnt FROM b GROUP BY 1),
p AS (SELECT x.productid AS product_a, y.productid AS product_b, count(*) AS together
      FROM b x JOIN b y ON x.salesorderid = y.salesorderid AND x.productid < y.productid
      GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.together, ca.cnt AS count_a, cb.cnt AS count_b,
       p.together / ca.cnt AS confidence_ab,
       p.together * n.n / (ca.cnt * cb.cnt) AS lift
FROM p JOIN c ca ON ca.productid = p.product_a JOIN c cb ON cb.productid = p.product_b, n
WHERE p.together >= 2 AND p.together >= 0.001 * n.n
"""

_STAR_REFS = (
    ("fact_internet_sales", FACT_INTERNET_SALES_SQL, (
        ("product_key", "dim_product", DIM_PRODUCT_SQL, "product_key"),
        ("customer_key", "dim_customer", DIM_CUSTOMER_SQL, "customer_key"),
        ("territory_key", "dim_sales_territory", DIM_SALES_TERRITORY_SQL, "territory_key"),
        ("promotion_key", "dim_promotion", DIM_PROMOTION_SQL, "promotion_key"),
        ("orderdatekey", "dim_date", DIM_DATE_SQL, "datekey"),
        ("duedatekey", "dim_date", DIM_DATE_SQL, "datekey"),
        ("shipdatekey", "dim_date", DIM_DATE_SQL, "datekey"))),
    ("fact_reseller_sales", FACT_RESELLER_SALES_SQL, (
        ("product_key", "dim_product", DIM_PRODUCT_SQL, "product_key"),
        ("reseller_key", "dim_reseller", DIM_RESELLER_SQL, "reseller_key"),
        ("employee_key", "dim_employee", DIM_EMPLOYEE_SQL, "employee_key"),
        ("territory_key", "dim_sales_territory", DIM_SALES_TERRITORY_SQL, "territory_key"),
        ("promotion_key", "dim_promotion", DIM_PROMOTION_SQL, "promotion_key"),
        ("orderdatekey", "dim_date", DIM_DATE_SQL, "datekey"),
        ("duedatekey", "dim_date", DIM_DATE_SQL, "datekey"),
        ("shipdatekey", "dim_date", DIM_DATE_SQL, "datekey"))),
)

STAR_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fact}.{col}->{dim}.{dcol}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE f.{col} IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.{col} IS NOT NULL
                        AND f.{col} NOT IN (SELECT {dcol} FROM ({dim_sql}) d)) AS orphan_rows
FROM ({fact_sql}) f"""
    for fact, fact_sql, refs in _STAR_REFS for col, dim, dim_sql, dcol in refs)

CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols)

FACT_RESELLER_NATURAL_SQL = f"""
WITH {LATEST.strip()},
de AS (SELECT e.businessentityid AS employeekey
       FROM employee e
       LEFT JOIN employeedepartmenthistory h ON h.businessentityid = e.businessentityid
       LEFT JOIN person p ON p.businessentityid = e.businessentityid),
dr AS (SELECT DISTINCT c.customerid, c.storeid, s.name, c.personid
       FROM salescustomer c LEFT JOIN store s ON s.businessentityid = c.storeid
       WHERE c.storeid IS NOT NULL),
dp AS (SELECT DISTINCT o.specialofferid, o.description, o.discountpct, o.startdate, o.enddate,
         sp.productid, o.category, o.type, o.minqty, o.maxqty
       FROM specialoffer o LEFT JOIN specialofferproduct sp
         ON sp.specialofferid = o.specialofferid),
sellers AS (SELECT territoryid, businessentityid FROM employee
            WHERE commissionpct IS NOT NULL)
SELECT l.salesorderid, l.productid, c.storeid, s.businessentityid, o.territoryid, l.orderqty,
       l.unitprice, l.unitpricediscount, o.freight, o.taxamt, o.totaldue, {DATE_KEYS}
FROM latest_lines l
JOIN latest_orders o ON l.salesorderid = o.salesorderid
JOIN salescustomer c ON c.customerid = o.customerid AND c.storeid IS NOT NULL
LEFT JOIN sellers s ON s.territoryid IS NOT DISTINCT FROM o.territoryid
LEFT JOIN de ON de.employeekey = s.businessentityid
LEFT JOIN dr ON dr.storeid = c.storeid
LEFT JOIN dp ON dp.productid = l.productid
WHERE o.onlineorderflag = FALSE
"""

DIM_CURRENCY_SQL = """
SELECT c.currencycode, r.currencyrateid, r.currencyratedate, r.fromcurrencycode, r.averagerate,
       r.endofdayrate
FROM (SELECT DISTINCT currencycode FROM salesorderheader) c
LEFT JOIN currencyrate r ON r.tocurrencycode = c.currencycode
"""

CURRENCY_RATES_DAILY_SQL = """
SELECT tocurrencycode AS currencycode, CAST(currencyratedate AS DATE) AS rate_date,
       avg(averagerate) AS average_rate, count(*) AS quotes
FROM currencyrate WHERE fromcurrencycode = 'USD' AND averagerate > 0 GROUP BY ALL
"""

USD_ORDERS = f"""{LATEST.strip()},
usd AS (
  SELECT o.*, CASE WHEN o.currencycode = 'USD' THEN 1 ELSE r.average_rate END AS rate,
         CASE WHEN o.currencycode = 'USD' THEN CAST(o.orderdate AS DATE) ELSE r.rate_date END AS rate_date
  FROM latest_orders o ASOF LEFT JOIN ({CURRENCY_RATES_DAILY_SQL}) r
    ON r.currencycode = o.currencycode AND CAST(o.orderdate AS DATE) >= r.rate_date)"""

ORDER_AMOUNTS_IN_USD_SQL = f"""
WITH {USD_ORDERS}
SELECT salesorderid, orderdate, currencycode, CAST(rate AS DOUBLE) AS rate, rate_date,
       subtotal / rate AS subtotal_usd, taxamt / rate AS taxamt_usd, freight / rate AS freight_usd,
       totaldue / rate AS totaldue_usd
FROM usd
"""

ORDER_BACKLOG_DAILY_SQL = f"""
WITH {USD_ORDERS},
days AS (SELECT CAST(unnest(generate_series(min(CAST(orderdate AS DATE)), max(CAST(orderdate AS DATE)),
                                            INTERVAL 1 DAY)) AS DATE) AS snapshot_date
         FROM salesorderheader)
SELECT snapshot_date, territoryid, count(*) AS waiting_orders,
       count(*) FILTER (WHERE CAST(duedate AS DATE) < snapshot_date) AS overdue_orders,
       max(snapshot_date - CAST(orderdate AS DATE)) AS oldest_wait_days,
       coalesce(sum(totaldue / rate), 0) AS waiting_usd
FROM days JOIN usd ON CAST(orderdate AS DATE) <= snapshot_date
  AND (shipdate IS NULL OR CAST(shipdate AS DATE) > snapshot_date)
WHERE status <> 6 AND (status <> 5 OR shipdate IS NOT NULL)
GROUP BY ALL
"""

MONTH_CLOSE_RESTATEMENT_SQL = """
WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', orderdate) AS DATE) AS order_month FROM salesorderheader),
times AS (
  SELECT order_month, order_month + INTERVAL 1 MONTH AS t, 1 AS closing FROM months
  UNION ALL SELECT order_month, TIMESTAMP '9999-01-01', 0 FROM months),
o AS (
  SELECT t.order_month AS wanted, t.closing, h.salesorderid, h.orderdate,
         row_number() OVER (PARTITION BY t.order_month, t.closing, h.salesorderid
                            ORDER BY h.revisionnumber DESC) AS n
  FROM times t JOIN salesorderheader h ON h.modifieddate < t.t),
l AS (
  SELECT t.order_month AS wanted, t.closing, d.salesorderid, d.orderqty * d.unitprice
         * (1 - d.unitpricediscount) AS amount,
         row_number() OVER (PARTITION BY t.order_month, t.closing, d.salesorderdetailid
                            ORDER BY d.modifieddate DESC) AS n
  FROM times t JOIN salesorderdetail d ON d.modifieddate < t.t)
SELECT o.wanted AS order_month,
       count(DISTINCT o.salesorderid) FILTER (WHERE o.closing = 1) AS orders_at_close,
       coalesce(CAST(sum(amount) FILTER (WHERE o.closing = 1) AS DOUBLE), 0) AS revenue_at_close,
       count(DISTINCT o.salesorderid) FILTER (WHERE o.closing = 0) AS orders_now,
       coalesce(CAST(sum(amount) FILTER (WHERE o.closing = 0) AS DOUBLE), 0) AS revenue_now
FROM o JOIN l USING (wanted, closing, salesorderid)
WHERE o.n = 1 AND l.n = 1 AND CAST(date_trunc('month', o.orderdate) AS DATE) = o.wanted
GROUP BY 1
"""

ORDER_STATUS_BY_MONTH_SQL = f"""
WITH {LATEST.strip()}
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, status,
       CASE status WHEN 1 THEN 'in process' WHEN 2 THEN 'approved' WHEN 3 THEN 'backordered'
                   WHEN 4 THEN 'rejected' WHEN 5 THEN 'shipped' WHEN 6 THEN 'cancelled' END
         AS status_name,
       count(*) AS orders, CAST(sum(totaldue) AS DECIMAL(38,4)) AS totaldue
FROM latest_orders GROUP BY 1, 2
"""
