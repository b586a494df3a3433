"""Streaming jobs on small arrival files built here: restarts, replays, late rows,
lines before their order and repeated rows arriving late."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from starforge.sources.schemas import RAW_SCHEMAS

TS = dt.datetime


def _land(spark, folder, table, rows):
    names = [f.name for f in RAW_SCHEMAS[table].fields]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                               RAW_SCHEMAS[table])
    df.coalesce(1).write.mode("append").parquet(folder)


def _header(order, rev, online=True, status=5, mod=TS(2024, 1, 1)):
    return {"salesorderid": order, "revisionnumber": rev, "onlineorderflag": online,
            "status": status, "customerid": 1, "territoryid": 1, "orderdate": TS(2024, 1, 1),
            "duedate": TS(2024, 1, 10), "shipdate": TS(2024, 1, 5), "freight": Decimal("1"),
            "taxamt": Decimal("1"), "totaldue": Decimal("10"), "modifieddate": mod}


def _line(line, order, qty, mod):
    return {"salesorderid": order, "salesorderdetailid": line, "orderqty": qty,
            "productid": 1, "specialofferid": 1, "unitprice": Decimal("2"),
            "unitpricediscount": Decimal("0"), "modifieddate": mod}


def test_upsert_log_compacts_and_replays_idempotently(spark):
    from pyspark.sql import functions as F

    from starforge.streaming.upsert import UpsertLog

    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "log")
    log = UpsertLog(path, ["k"], [F.col("v").desc()], compact_every=3)
    batches = [[(1, 1), (2, 5)], [(1, 3)], [(2, 2), (3, 1)], [(1, 2)], [(3, 9), (4, 0)]]
    for i, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, "k long, v long"), i)
    log.write_batch(spark.createDataFrame(batches[3], "k long, v long"), 3)  # a replay
    names = os.listdir(path)
    assert "snapshot=2" in names  # written after the third batch
    got = {r.k: r.v for r in log.current(spark).collect()}
    assert got == {1: 3, 2: 5, 3: 9, 4: 0}
    assert {r.k: r.v for r in log.current(spark, upto=1).collect()} == {1: 3, 2: 5}
