"""The sales star schema assembled from a folder of raw tables.

`StarSchema` builds each dimension at most once per job and hands the same keyed
DataFrame to every fact, so facts always carry the keys of the dimensions built in the
same run. Functions named after a table take `(spark, base_dir)` and return it.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.sales import dimensions as dims
from starforge.plans.sales import facts
from starforge.session import cut_lineage
from starforge.sources.tables import Sources

DIMENSION_NAMES = ("dim_date", "dim_customer", "dim_reseller", "dim_employee", "dim_product",
                   "dim_promotion", "dim_sales_territory")
FACT_NAMES = ("fact_internet_sales", "fact_reseller_sales")

# The dimension each fact key points to.
KEY_DIMENSIONS = {
    "product_key": "dim_product", "customer_key": "dim_customer",
    "territory_key": "dim_sales_territory", "promotion_key": "dim_promotion",
    "reseller_key": "dim_reseller", "employee_key": "dim_employee",
}


class StarSchema:
    """Lazily built dimensions and facts over one set of raw tables.

    Dimensions may also be supplied (for example read back from storage), in which case
    facts are keyed against those instead of rebuilt ones.
    """

    def __init__(self, sources: Sources, dimensions: dict[str, DataFrame] | None = None,
                 share_current: bool = False):
        self.src = sources
        self.share_current = share_current
        self._current: tuple[DataFrame, DataFrame] | None = None
        self._built: dict[str, DataFrame] = dict(dimensions or {})
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    def _get(self, name: str, build) -> DataFrame:
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._built:
                self._built[name] = build()
        return self._built[name]

    def current(self) -> tuple[DataFrame, DataFrame] | None:
        """Current orders and lines stored once for both facts, when sharing is on.

        Finding the latest versions shuffles the two largest tables; a load that builds
        both facts stores the result in the checkpoint folder and reads it twice instead
        of computing it twice.
        """
        if not self.share_current:
            return None
        with self._guard:
            if self._current is None:
                orders, lines = facts.current_orders_and_lines(
                    self.src["salesorderheader"], self.src["salesorderdetail"])
                self._current = (cut_lineage(orders), cut_lineage(lines))
        return self._current

    def prepare(self, names: list[str] | tuple[str, ...]) -> None:
        """Build several tables at once.

        Numbering a dimension runs a few small Spark jobs (sampling, storing, counting);
        independent dimensions submit theirs from separate threads so the jobs overlap
        and the executors stay busy.
        """
        todo = [n for n in names if n not in self._built]
        if len(todo) <= 1:
            for n in todo:
                self.table(n)
            return
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            list(pool.map(self.table, todo))

    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dims.dim_date(self.src["salesorderheader"]))

    def dim_customer(self) -> DataFrame:
        s = self.src
        return self._get("dim_customer", lambda: dims.dim_customer(
            s["salescustomer"], s["person"], s["address"]))

    def dim_reseller(self) -> DataFrame:
        s = self.src
        return self._get("dim_reseller", lambda: dims.dim_reseller(s["salescustomer"],
                                                                   s["store"]))

    def dim_employee(self) -> DataFrame:
        s = self.src
        return self._get("dim_employee", lambda: dims.dim_employee(
            s["employee"], s["employeedepartmenthistory"], s["person"]))

    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dims.dim_product(self.src["product"]))

    def dim_promotion(self) -> DataFrame:
        s = self.src
        return self._get("dim_promotion", lambda: dims.dim_promotion(
            s["specialoffer"], s["specialofferproduct"]))

    def dim_sales_territory(self) -> DataFrame:
        return self._get("dim_sales_territory",
                         lambda: dims.dim_sales_territory(self.src["salesterritory"]))

    def fact_internet_sales(self) -> DataFrame:
        s = self.src
        self.prepare(["dim_customer", "dim_product", "dim_sales_territory", "dim_promotion"])
        return self._get("fact_internet_sales", lambda: facts.fact_internet_sales(
            s["salesorderheader"], s["salesorderdetail"], self.dim_customer(),
            self.dim_product(), self.dim_sales_territory(), self.dim_promotion(),
            current=self.current()))

    def fact_reseller_sales(self) -> DataFrame:
        s = self.src
        self.prepare(["dim_reseller", "dim_employee", "dim_product", "dim_sales_territory",
                      "dim_promotion"])
        return self._get("fact_reseller_sales", lambda: facts.fact_reseller_sales(
            s["salesorderheader"], s["salesorderdetail"], s["salescustomer"], s["employee"],
            self.dim_reseller(), self.dim_employee(), self.dim_product(),
            self.dim_sales_territory(), self.dim_promotion(), current=self.current()))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)()

    def fact_with_keys(self, name: str, keys: list[str]) -> DataFrame:
        """A fact with only `keys` resolved and its other surrogate keys left null.

        Rows and measures are those of the full fact (lookups never add or drop rows), so
        a report that reads a few keys gets the same answer without building the
        dimensions it does not use.
        """
        needed = [KEY_DIMENSIONS[k] for k in keys]
        self.prepare(needed)
        dims = {d: (self.table(d) if d in needed else None) for d in set(KEY_DIMENSIONS.values())}
        s = self.src
        if name == "fact_internet_sales":
            return facts.fact_internet_sales(
                s["salesorderheader"], s["salesorderdetail"], dims["dim_customer"],
                dims["dim_product"], dims["dim_sales_territory"], dims["dim_promotion"],
                current=self.current())
        return facts.fact_reseller_sales(
            s["salesorderheader"], s["salesorderdetail"], s["salescustomer"], s["employee"],
            dims["dim_reseller"], dims["dim_employee"], dims["dim_product"],
            dims["dim_sales_territory"], dims["dim_promotion"], current=self.current())


def _star(spark: SparkSession, base_dir: str) -> StarSchema:
    return StarSchema(Sources(spark, base_dir))


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension of every distinct order, due and ship timestamp."""
    return _star(spark, base_dir).dim_date()


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension for online sales, keyed 1..N."""
    return _star(spark, base_dir).dim_customer()


def dim_reseller(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reseller dimension, keyed 1..N."""
    return _star(spark, base_dir).dim_reseller()


def dim_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee dimension, keyed 1..N."""
    return _star(spark, base_dir).dim_employee()


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension, keyed 1..N."""
    return _star(spark, base_dir).dim_product()


def dim_promotion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion dimension, keyed 1..N."""
    return _star(spark, base_dir).dim_promotion()


def dim_sales_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales territory dimension, keyed 1..N."""
    return _star(spark, base_dir).dim_sales_territory()


def fact_internet_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online sales fact keyed against dimensions built in the same run."""
    return _star(spark, base_dir).fact_internet_sales()


def fact_reseller_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reseller sales fact keyed against dimensions built in the same run."""
    return _star(spark, base_dir).fact_reseller_sales()


def dim_date_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Separate date dimensions for the order, due and ship roles."""
    return dims.dim_date_by_role(Sources(spark, base_dir)["salesorderheader"])


def customer_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customers with their person's addresses and country names."""
    s = Sources(spark, base_dir)
    return dims.customer_geography(s["salescustomer"], s["address"], s["salesterritory"])


def dims_natural_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six non-date dimensions on natural keys only, stacked in one long table.

    One row per dimension row: `dimension` names the dimension, `natural_key` holds its
    natural key as text and `attributes` the remaining columns as a JSON object. All are
    deduplicated except the employee dimension, whose rows repeat per history entry.
    """
    s = Sources(spark, base_dir)
    parts = {
        "customer": (dims.customer_rows(s["salescustomer"], s["person"], s["address"])
                     .distinct(), ["customerid"]),
        "reseller": (dims.reseller_rows(s["salescustomer"], s["store"]).distinct(),
                     ["customerid"]),
        "employee": (dims.employee_rows(s["employee"], s["employeedepartmenthistory"],
                                        s["person"]), ["employeekey"]),
        "product": (s["product"].select(*dims.PRODUCT_COLUMNS).distinct(), ["productid"]),
        "promotion": (dims.promotion_rows(s["specialoffer"], s["specialofferproduct"])
                      .distinct(), ["specialofferid", "productid"]),
        "sales_territory": (s["salesterritory"].select(
            "territoryid", "name", "countryregioncode", "group").distinct(), ["territoryid"]),
    }
    out = None
    for name, (df, nk) in parts.items():
        rest = [c for c in df.columns if c not in nk]
        part = df.select(
            F.lit(name).alias("dimension"),
            F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in nk]
                        ).alias("natural_key"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in rest])).alias("attributes"))
        out = part if out is None else out.unionByName(part)
    return out


def fact_internet_natural(spark: SparkSession, base_dir: str) -> DataFrame:
    """Online lines joined to whole natural-key dimensions, fan-out kept."""
    s = Sources(spark, base_dir)
    cust_rows = dims.customer_rows(s["salescustomer"], s["person"], s["address"]).distinct()
    promo_rows = dims.promotion_rows(s["specialoffer"], s["specialofferproduct"]).distinct()
    return facts.fact_internet_natural(s["salesorderheader"], s["salesorderdetail"],
                                       cust_rows, promo_rows)


def fact_reseller_natural(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reseller lines joined to whole natural-key dimensions, fan-out kept."""
    s = Sources(spark, base_dir)
    emp_rows = dims.employee_rows(s["employee"], s["employeedepartmenthistory"], s["person"])
    reseller_rows = dims.reseller_rows(s["salescustomer"], s["store"]).distinct()
    promo_rows = dims.promotion_rows(s["specialoffer"], s["specialofferproduct"]).distinct()
    return facts.fact_reseller_natural(s["salesorderheader"], s["salesorderdetail"],
                                       s["salescustomer"], s["employee"], emp_rows,
                                       reseller_rows, promo_rows)
