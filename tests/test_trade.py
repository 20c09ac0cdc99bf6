"""Queries that match documents with stock, purchases and partners."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import trade as T
from tests.compare import assert_same_rows

CASES = [
    (T.order_fulfilment_plan, T.ORDER_FULFILMENT_PLAN_SQL),
    (T.shipment_cost_fifo, T.SHIPMENT_COST_FIFO_SQL),
    (T.counterparty_statement, T.COUNTERPARTY_STATEMENT_SQL),
    (T.stock_unexplained_changes, T.STOCK_UNEXPLAINED_CHANGES_SQL),
    (T.products_ordered_together, T.PRODUCTS_ORDERED_TOGETHER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(fn(spark, root), root, sql) > 0


def line(item, quantity, price=100, discount=0):
    return {"assortment": {"meta": {"href": item and f"https://host/{item}"}}, "quantity": quantity, "price": price, "discount": discount}


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Made-up documents in which one item and one partner hold most lines, with odd ones among them."""
    folder = str(tmp_path_factory.mktemp("busy"))
    docs = []
    for k in range(600):
        kind = ("demand", "supply", "customerorder", "salesreturn", "paymentin", "purchasereturn")[k % 6]
        body = {"id": f"d{k}", "sum": 1000 + k % 13, "agent": {"meta": {"href": f"https://host/{'main' if k % 5 else k % 3}?x=1"}},
                "positions": {"rows": [line("hot", 1 + k % 4 + 0.25, 100 + k % 9), line(f"i{k % 7}", 2, None if k % 11 == 0 else 50), line(None, 1)]}}
        if k % 17:
            body["moment"] = f"2024-01-{k * 7 % 28 + 1:02d} 10:00:00.000"
        if k % 19 == 0:
            body["applicable"] = False
        if k % 4 == 0:
            body["state"] = {"name": "Отгружен" if k % 8 else "Новый"}
        docs.append((kind, 1, k, json.dumps(body)))
    docs += [("demand", 1, 1000, "not json"), ("demand", 1, 1001, json.dumps({"id": "bare"})),
             ("customerorder", 1, 1002, json.dumps({"id": "none", "positions": {"rows": [line("hot", 0), line("new", -1), line("gone", None)]}}))]
    spark.createDataFrame(docs + docs[:50], "entity_type STRING, run_id BIGINT, pos BIGINT, body STRING").write.parquet(f"{folder}/entity_rows.parquet")
    items = [("hot", 200.5, None), ("i1", -4.0, None), ("i2", None, None), ("i3", 9.0, "parent"), ("i4", 9.0, "parent"), ("i5", 3.0, None)]
    rows = [(run, item, pos, dt.datetime(2024, 1, 6 * run, 10), stock and stock + run, 1 if item == "i5" else 0,
             {"type": "variant" if parent else "product"}, {"meta": {"href": parent and f"https://host/{parent}?a=b"}})
            for run in (1, 2, 3, 4) for pos, (item, stock, parent) in enumerate(items) if (run, item) != (2, "i3")]
    table = spark.createDataFrame(rows, "run_id BIGINT, id STRING, pos BIGINT, fetched_at TIMESTAMP_NTZ, stock DOUBLE, variantsCount INT, "
                                        "meta STRUCT<type: STRING>, product STRUCT<meta: STRUCT<href: STRING>>")
    blank = {c: F.lit(None).cast("string") for c in ("updated", "code", "name", "article", "pathName")}
    table.withColumns(blank | {"stockDays": F.lit(0.0)}).write.parquet(f"{folder}/assortment.parquet")
    spark.createDataFrame([(1, "completed"), (2, "completed"), (3, "failed"), (4, "completed")], "run_id BIGINT, status STRING").write.parquet(
        f"{folder}/scan_runs.parquet")
    return folder


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_one_item_and_partner_with_most_lines(spark, busy, fn, sql):
    assert assert_same_rows(fn(spark, busy), busy, sql) > 0


def test_shipments_are_covered_up_to_what_was_bought(spark, busy):
    rows = T.shipment_cost_fifo(spark, busy).where("item_id = 'hot'").collect()
    lines = [(kind, r["quantity"]) for kind, body in {(r.entity_type, r.body) for r in spark.read.parquet(f"{busy}/entity_rows.parquet").collect()}
             if body.startswith("{") and json.loads(body).get("applicable", True)
             for r in json.loads(body).get("positions", {"rows": []})["rows"] if r["assortment"]["meta"]["href"] == "https://host/hot"]
    units = lambda kind: sum(q for k, q in lines if k == kind)
    assert sum(r.covered_qty for r in rows) == min(units("demand"), units("supply"))
    assert all((r.profit is None) == (r.covered_qty < r.quantity) for r in rows)


def test_small_fractions_of_a_purchase_are_covered(spark, tmp_path):
    docs = [("supply", 1, 0, json.dumps({"id": "s", "positions": {"rows": [line("a", 1, 900)]}}))]
    docs += [("demand", 1, k, json.dumps({"id": f"d{k}", "positions": {"rows": [line("a", 0.333333333, 1500)]}})) for k in range(4)]
    spark.createDataFrame(docs, "entity_type STRING, run_id BIGINT, pos BIGINT, body STRING").write.parquet(f"{tmp_path}/entity_rows.parquet")
    rows = T.shipment_cost_fifo(spark, str(tmp_path)).orderBy("pos").collect()
    assert [(r.cost, r.profit) for r in rows] == [(3.0, 2.0)] * 3 + [(0.0, None)]


def test_no_documents(spark, busy, tmp_path):
    for name in ("entity_rows", "assortment", "scan_runs"):
        spark.read.parquet(f"{busy}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for fn, _ in CASES:
        assert fn(spark, str(tmp_path)).count() == 0
