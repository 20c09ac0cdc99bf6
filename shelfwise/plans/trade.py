"""Trade documents set against stock, purchases and partners.

Units and money are matched in order along each item or partner.  One of them
may hold a large share of all lines, so running sums are split over tasks
(:func:`running_within`), and they are kept in exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.links import clean_link_id
from shelfwise.operators import documents as D
from shelfwise.operators import runs as R
from shelfwise.operators.ordering import running_within
from shelfwise.operators.snapshots import completed_snapshots, run_snapshot
from shelfwise.plans import sql_parts as S
from shelfwise.plans.documents import DOCS_SQL
from shelfwise.sinks.writers import materialize
from shelfwise.sources.tables import Tables

EXACT = "decimal(28,9)"

# DuckDB restatement of posted documents and their lines.
POSTED_SQL = f"""
{DOCS_SQL},
posted AS (SELECT entity_type, pos, body, json_extract_string(body, '$.id') AS document_id,
                  try_strptime(json_extract_string(body, '$.moment'), '%Y-%m-%d %H:%M:%S.%g') AS moment
           FROM docs WHERE coalesce(TRY_CAST(json_extract(body, '$.applicable') AS BOOLEAN), true)),
raw_lines AS (
  SELECT p.*, CAST(g.i AS INTEGER) AS line_no, json_extract(body, '$.positions.rows[' || (g.i - 1) || ']') AS line
  FROM posted p, generate_series(1, CAST(json_array_length(json_extract(p.body, '$.positions.rows')) AS BIGINT)) AS g(i)
  WHERE json_type(json_extract(p.body, '$.positions.rows')) = 'ARRAY'),
lines AS (
  SELECT *, {S.link_id("json_extract_string(line, '$.assortment.meta.href')")} AS item_id,
         TRY_CAST(json_extract(line, '$.quantity') AS DOUBLE) AS quantity,
         TRY_CAST(json_extract(line, '$.quantity') AS DOUBLE) * TRY_CAST(json_extract(line, '$.price') AS DOUBLE) / 100.0
           * (1 - TRY_CAST(json_extract(line, '$.discount') AS DOUBLE) / 100.0) AS line_total
  FROM raw_lines)
"""


def _six(c: Column) -> Column:
    return F.round(c.cast("double"), 6)


def _in_turn() -> list[Column]:
    return [F.col("moment").asc_nulls_last(), F.col("pos").asc(), F.col("line_no").asc()]


# States in which a customer order waits for nothing more: shipped, cancelled.
CLOSED_STATES = ("Отгружен", "Отменён")


def order_fulfilment_plan(spark: SparkSession, root: str) -> DataFrame:
    """Current stock handed out to the lines of open customer orders, oldest order first."""
    t = Tables(spark, root)
    state = D.field(F.col("doc"), "state.name", "string")
    orders = D.posted_documents(t.entity_rows, "customerorder").where(state.isNull() | ~state.isin(*CLOSED_STATES))
    lines = (D.document_lines(orders, "pos", "moment").where("quantity > 0")
             .select("pos", "line_no", F.col("document_id").alias("order_id"), "item_id", "moment", "quantity",
                     F.col("quantity").cast(EXACT).alias("units")))
    stock = run_snapshot(t.assortment, R.latest_completed_run(t.scan_runs)).select(
        F.col("id").alias("item_id"), F.col("stock").try_cast(EXACT).alias("stock"))
    queue = running_within(lines, ["item_id"], _in_turn(), sums={"upto": "units"}).join(stock, "item_id", "left")
    left = F.coalesce("stock", F.lit(0)) - (F.col("upto") - F.col("units"))
    given = queue.withColumn("given", F.greatest(F.least(left, F.col("units")), F.lit(0)))
    lacking = _six(F.col("units") - F.col("given"))
    return given.select("pos", "line_no", "order_id", "item_id", "moment", "quantity",
                        _six(F.col("given")).alias("allocated"), lacking.alias("lacking"),
                        (F.max(lacking).over(Window.partitionBy("pos")) == 0).alias("order_ready"))


ORDER_FULFILMENT_PLAN_SQL = f"""
WITH {POSTED_SQL},
stock AS (SELECT id, greatest(coalesce(stock, 0), 0) AS stock FROM ({S.snapshot(S.LATEST_RUN)})),
l AS (SELECT pos, line_no, document_id AS order_id, item_id, moment, quantity,
             (coalesce(moment, TIMESTAMP '9999-01-01'), pos, line_no) AS turn
      FROM lines WHERE entity_type = 'customerorder' AND quantity > 0
        AND coalesce(json_extract_string(body, '$.state.name'), '') NOT IN ('Отгружен', 'Отменён')),
a AS (SELECT l.*, greatest(least(quantity, coalesce((SELECT stock FROM stock s WHERE s.id = l.item_id), 0)
               - coalesce((SELECT sum(e.quantity) FROM l e WHERE e.item_id = l.item_id AND e.turn < l.turn), 0)), 0) AS allocated
      FROM l)
SELECT pos, line_no, order_id, item_id, moment, quantity, round(allocated, 6) AS allocated,
       round(quantity - allocated, 6) AS lacking,
       NOT EXISTS (SELECT 1 FROM a b WHERE b.pos = a.pos AND round(b.quantity - b.allocated, 6) > 0) AS order_ready
FROM a
"""


def shipment_cost_fifo(spark: SparkSession, root: str) -> DataFrame:
    """Cost and profit of each shipment line from the purchases that it used up, first in, first out.

    An item's bought units stand in a row, and so do its shipped units.  A
    shipment line covers a stretch of that row; its cost is what was spent up
    to the stretch's end less what was spent up to its start.  Both ends look
    up the purchase they fall into by order, so no line is joined with all the
    purchases of its item.
    """
    lines = (D.document_lines(D.posted_documents(Tables(spark, root).entity_rows, "demand", "supply"), "pos", "moment")
             .where("item_id IS NOT NULL AND quantity > 0")
             .select("entity_type", "pos", "line_no", "item_id", "moment", "quantity", "line_total",
                     F.col("quantity").cast(EXACT).alias("units"),
                     F.coalesce("line_total", F.lit(0.0)).cast(EXACT).alias("paid")))
    rows = running_within(lines, ["entity_type", "item_id"], _in_turn(), sums={"end": "units", "spent": "paid"})
    # Back to the narrower type, which leaves room for the digits of differences.
    rows = rows.withColumns({c: F.col(c).cast(EXACT) for c in ("end", "spent")})
    start = F.col("end") - F.col("units")
    lot = F.struct(start.alias("start"), "end", (F.col("spent") - F.col("paid")).alias("spent"),
                   (F.coalesce("line_total", F.lit(0.0)) / F.col("quantity")).alias("unit_cost"))
    bought = F.col("entity_type") == "supply"
    edge = lambda at, sign: F.struct(at.alias("at"), F.lit(sign).alias("sign"))
    points = rows.select(
        "pos", "line_no", "item_id", "quantity", "line_total", "units", F.when(bought, lot).alias("lot"),
        F.explode(F.when(bought, F.array(edge(start, 0))).otherwise(F.array(edge(start, -1), edge(F.col("end"), 1)))).alias("edge"))
    # Where one purchase ends and the next starts, both give the same cost, so ties need no order.
    placed = running_within(points.select("*", "edge.*").drop("edge"), ["item_id"], ["at"], latest={"within": "lot"}).where("sign <> 0")
    upto = F.when(F.col("within").isNotNull(), F.least("at", "within.end"))
    # Negated, not multiplied: products of wide decimals lose digits.
    total = lambda c: F.coalesce(F.sum(F.when(F.col("sign") > 0, c).otherwise(-c)), F.lit(0))
    costs = placed.groupBy("pos", "line_no", "item_id", "quantity", "line_total", "units").agg(
        total(upto).alias("covered"),
        (total(F.col("within.spent")).cast("double")
         + total((upto - F.col("within.start")).cast("double") * F.col("within.unit_cost"))).alias("cost"))
    profit = F.when(_six(F.col("units") - F.col("covered")) <= 0, F.col("line_total") - F.col("cost"))
    return costs.select("pos", "line_no", "item_id", _six(F.col("quantity")).alias("quantity"), _six(F.col("covered")).alias("covered_qty"),
                        _six(F.col("cost")).alias("cost"), _six(F.col("line_total")).alias("revenue"), _six(profit).alias("profit"))


SHIPMENT_COST_FIFO_SQL = f"""
WITH {POSTED_SQL},
l AS (SELECT entity_type, pos, line_no, item_id, quantity, line_total,
             sum(quantity) OVER (PARTITION BY entity_type, item_id ORDER BY moment NULLS LAST, pos, line_no) AS upto
      FROM lines WHERE entity_type IN ('demand', 'supply') AND item_id IS NOT NULL AND quantity > 0),
shared AS (SELECT d.pos, d.line_no, least(d.upto, b.upto) - greatest(d.upto - d.quantity, b.upto - b.quantity) AS units,
                  coalesce(b.line_total, 0) / b.quantity AS unit_cost
           FROM l d JOIN l b ON b.item_id = d.item_id AND b.entity_type = 'supply' AND d.entity_type = 'demand'
             AND b.upto > d.upto - d.quantity AND d.upto > b.upto - b.quantity),
c AS (SELECT pos, line_no, sum(units) AS covered, sum(units * unit_cost) AS cost FROM shared GROUP BY pos, line_no)
SELECT l.pos, l.line_no, item_id, round(quantity, 6) AS quantity, round(coalesce(covered, 0), 6) AS covered_qty,
       round(coalesce(cost, 0), 6) AS cost, round(line_total, 6) AS revenue,
       CASE WHEN round(covered - quantity, 6) >= 0 THEN round(line_total - cost, 6) END AS profit
FROM l LEFT JOIN c ON c.pos = l.pos AND c.line_no = l.line_no WHERE entity_type = 'demand'
"""

# Documents that raise what a partner owes, and those that lower it.
OWED_TYPES = ("demand", "purchasereturn", "paymentout")
SETTLED_TYPES = ("supply", "salesreturn", "paymentin")


def counterparty_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each partner's shipments, purchases, returns and payments in order, with the running balance."""
    doc = F.col("doc")
    total = F.coalesce(D.field(doc, "sum", "double") / 100.0, F.lit(0.0))
    rows = D.posted_documents(Tables(spark, root).entity_rows, *OWED_TYPES, *SETTLED_TYPES).select(
        clean_link_id(D.field(doc, "agent.meta.href", "string")).alias("agent_id"), "entity_type", "pos", "moment",
        F.when(F.col("entity_type").isin(*OWED_TYPES), total).otherwise(F.lit(0.0) - total).alias("amount"))
    rows = rows.where("agent_id IS NOT NULL").withColumn("exact", F.col("amount").cast(EXACT))
    order = [F.col("moment").asc_nulls_last(), F.col("entity_type").asc(), F.col("pos").asc()]
    return running_within(rows, ["agent_id"], order, number="line_no", sums={"balance": "exact"}).select(
        "agent_id", "line_no", "entity_type", "pos", "moment", "amount", _six(F.col("balance")).alias("balance"))


COUNTERPARTY_STATEMENT_SQL = f"""
WITH {POSTED_SQL},
p AS (SELECT {S.clean_link_id("json_extract_string(body, '$.agent.meta.href')")} AS agent_id, entity_type, pos, moment,
             coalesce(TRY_CAST(json_extract(body, '$.sum') AS DOUBLE) / 100.0, 0)
               * CASE WHEN entity_type IN ('demand', 'purchasereturn', 'paymentout') THEN 1 ELSE -1 END AS amount
      FROM posted WHERE entity_type IN ('demand', 'purchasereturn', 'paymentout', 'supply', 'salesreturn', 'paymentin')
        AND json_extract_string(body, '$.agent.meta.href') IS NOT NULL)
SELECT agent_id, row_number() OVER o AS line_no, entity_type, pos, moment, amount, round(sum(amount) OVER o, 6) AS balance
FROM p WINDOW o AS (PARTITION BY agent_id ORDER BY moment NULLS LAST, entity_type, pos)
"""

# Documents that add to stock, and those that take from it.
INCOMING_TYPES = ("supply", "salesreturn")
OUTGOING_TYPES = ("demand", "purchasereturn")


def stock_unexplained_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of an item's stock from one completed scan to the next that its documents do not explain.

    Documents and readings stand in one order of time, and the units moved so
    far are summed along it; what was documented between two readings is the
    difference of their sums.
    """
    t = Tables(spark, root)
    readings = (completed_snapshots(t.assortment, t.scan_runs).where(~F.coalesce(F.col("variantsCount") > 0, F.lit(False)))
                .select("id", F.col("fetched_at").alias("at"), "run_id", F.coalesce("stock", F.lit(0.0)).alias("stock"),
                        F.lit(0).cast(EXACT).alias("moved")))
    units = F.coalesce("quantity", F.lit(0.0)).cast(EXACT)
    moves = (D.document_lines(D.posted_documents(t.entity_rows, *INCOMING_TYPES, *OUTGOING_TYPES), "moment")
             .where("item_id IS NOT NULL AND moment IS NOT NULL")
             .select(F.col("item_id").alias("id"), F.col("moment").alias("at"), F.lit(None).cast("long").alias("run_id"),
                     F.lit(None).cast("double").alias("stock"),
                     F.when(F.col("entity_type").isin(*INCOMING_TYPES), units).otherwise(-units).cast(EXACT).alias("moved")))
    # A document of the very moment of a reading belongs before it.
    timeline = running_within(readings.unionByName(moves), ["id"], [F.col("at").asc(), F.col("run_id").asc_nulls_first()],
                              sums={"upto": "moved"}).where("run_id IS NOT NULL")
    earlier = Window.partitionBy("id").orderBy("at", "run_id")
    changes = timeline.select(
        "run_id", "id", F.lag("at").over(earlier).alias("previous_read_at"), F.col("at").alias("read_at"),
        F.lag("stock").over(earlier).alias("stock_before"), F.col("stock").alias("stock_after"),
        _six(F.col("upto") - F.lag("upto").over(earlier)).alias("documented"))
    return (changes.where("previous_read_at IS NOT NULL")
            .withColumn("unexplained", _six(F.col("stock_after") - F.col("stock_before") - F.col("documented")))
            .where("unexplained <> 0"))


STOCK_UNEXPLAINED_CHANGES_SQL = f"""
WITH {POSTED_SQL},
r AS (SELECT run_id, id, fetched_at, coalesce(stock, 0) AS stock FROM ({S.COMPLETED_SNAPSHOTS}) WHERE NOT coalesce(variantsCount > 0, false)),
c AS (SELECT run_id, id, lag(fetched_at) OVER o AS previous_read_at, fetched_at AS read_at,
             lag(stock) OVER o AS stock_before, stock AS stock_after
      FROM r WINDOW o AS (PARTITION BY id ORDER BY fetched_at, run_id)),
m AS (SELECT item_id, moment, coalesce(quantity, 0) * CASE WHEN entity_type IN ('supply', 'salesreturn') THEN 1 ELSE -1 END AS units
      FROM lines WHERE entity_type IN ('supply', 'salesreturn', 'demand', 'purchasereturn')),
d AS (SELECT c.*, round(coalesce((SELECT sum(units) FROM m WHERE m.item_id = c.id AND m.moment > c.previous_read_at
                                    AND m.moment <= c.read_at), 0), 6) AS documented
      FROM c WHERE previous_read_at IS NOT NULL)
SELECT *, round(stock_after - stock_before - documented, 6) AS unexplained FROM d
WHERE round(stock_after - stock_before - documented, 6) <> 0
"""


def products_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products found in the same customer orders, and how much more often than by chance.

    Variants stand for their product.  Pairs are formed inside an order, whose
    size is that of one document, and counted before they are shuffled.
    """
    t = Tables(spark, root)
    lines = D.document_lines(D.posted_documents(t.entity_rows, "customerorder"), "pos").where("item_id IS NOT NULL")
    parents = (run_snapshot(t.assortment, R.latest_completed_run(t.scan_runs)).where(F.col("meta.type") == "variant")
               .select(F.col("id").alias("item_id"), clean_link_id(F.col("product.meta.href")).alias("parent_id")))
    baskets = materialize(lines.join(parents, "item_id", "left").groupBy("pos").agg(
        F.array_sort(F.collect_set(F.coalesce("parent_id", "item_id"))).alias("products")), "baskets")
    orders = baskets.count()
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").count()
    of = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("count").alias(f"orders_{side}"))
    pairs = (baskets.select("products", F.posexplode("products").alias("i", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (F.col("orders_both") * F.lit(float(orders)) / chance).alias("lift"))


PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH {POSTED_SQL},
v AS (SELECT id, {S.clean_link_id("product.meta.href")} AS parent_id FROM ({S.snapshot(S.LATEST_RUN)})
      WHERE meta.type = 'variant' AND product.meta.href IS NOT NULL),
b AS (SELECT DISTINCT l.pos, coalesce(v.parent_id, l.item_id) AS product FROM lines l LEFT JOIN v ON v.id = l.item_id
      WHERE l.entity_type = 'customerorder' AND l.item_id IS NOT NULL),
n AS (SELECT product, count(*) AS orders FROM b GROUP BY product),
p AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.pos = y.pos AND x.product < y.product GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, c.orders AS orders_b,
       orders_both * (SELECT count(DISTINCT pos) FROM b) / CAST(a.orders * c.orders AS DOUBLE) AS lift
FROM p JOIN n a ON a.product = product_a JOIN n c ON c.product = product_b
"""
