"""Data-quality checks over the landed scans and report inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.links import link_id
from shelfwise.functions.styles import mark_fill, mark_state
from shelfwise.functions.text import ean13_status, normalize_name
from shelfwise.operators import runs as R
from shelfwise.operators.aggregates import count_distinct_by, sorted_distinct_by
from shelfwise.operators.snapshots import completed_snapshots, run_snapshot
from shelfwise.plans import sql_parts as S
from shelfwise.sources.tables import Tables


def _latest(spark: SparkSession, root: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, root)
    return t, run_snapshot(t.assortment, R.latest_completed_run(t.scan_runs))


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0.0))


def _zero_long(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def overcommitted_items(spark: SparkSession, root: str) -> DataFrame:
    """Latest-run items whose reserve exceeds their stock (nulls as 0)."""
    _, snap = _latest(spark, root)
    z = _zero
    return (snap.where(z("reserve") > z("stock"))
            .select("id", "code", z("stock").alias("stock"), z("reserve").alias("reserve"),
                    z("inTransit").alias("in_transit"), (z("reserve") - z("stock")).alias("gap")))


OVERCOMMITTED_ITEMS_SQL = f"""
SELECT id, code, coalesce(stock, 0) AS stock, coalesce(reserve, 0) AS reserve,
       coalesce(inTransit, 0) AS in_transit, coalesce(reserve, 0) - coalesce(stock, 0) AS gap
FROM ({S.snapshot(S.LATEST_RUN)}) WHERE coalesce(reserve, 0) > coalesce(stock, 0)
"""


def duplicate_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per completed run, codes held by two or more items, with the item ids."""
    t = Tables(spark, root)
    from shelfwise.operators.snapshots import first_per_key
    rows = R.rows_of_runs(t.assortment, t.scan_runs).where(F.col("code").isNotNull())
    items = first_per_key(rows, ["run_id", "id"])
    return sorted_distinct_by(items, ["run_id", "code"], "id", "item_count", "ids")


DUPLICATE_CODES_SQL = f"""
WITH items AS (
  SELECT * FROM (SELECT a.*, row_number() OVER (PARTITION BY run_id, id ORDER BY {S.COPY_ORDER}) AS rn
                 FROM assortment a
                 WHERE code IS NOT NULL
                   AND run_id IN (SELECT run_id FROM scan_runs WHERE status = 'completed'))
  WHERE rn = 1)
SELECT run_id, code, count(DISTINCT id) AS item_count, list_sort(list(DISTINCT id)) AS ids
FROM items GROUP BY run_id, code HAVING count(DISTINCT id) >= 2
"""


def shared_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Barcode values (any symbology) found on two or more current items."""
    _, snap = _latest(spark, root)
    values = (snap.select("id", F.explode("barcodes").alias("m"))
              .select("id", F.explode(F.map_values("m")).alias("barcode"))
              .where(F.col("barcode").isNotNull() & (F.col("barcode") != "")))
    return count_distinct_by(values, ["barcode"], "id", "item_count").where(F.col("item_count") >= 2)


SHARED_BARCODES_SQL = f"""
WITH v AS (
  SELECT s.id, unnest(map_values(m)) AS barcode
  FROM ({S.snapshot(S.LATEST_RUN)}) s, unnest(s.barcodes) AS b(m))
SELECT barcode, count(DISTINCT id) AS item_count FROM v
WHERE barcode IS NOT NULL AND barcode <> ''
GROUP BY barcode HAVING count(DISTINCT id) >= 2
"""


def variant_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Latest-run products whose declared variant count is null or wrong."""
    _, snap = _latest(spark, root)
    present = count_distinct_by(
        snap.where(F.col("meta.type") == "variant")
        .select(link_id(F.col("product.meta.href")).alias("id"), F.col("id").alias("vid")),
        ["id"], "vid", "variants_present")
    return (snap.where(F.col("meta.type") == "product")
            .join(present, "id", "left")
            .select("id", F.col("variantsCount").alias("variants_count"),
                    F.coalesce("variants_present", F.lit(0)).alias("variants_present"))
            .where(F.col("variants_count").isNull()
                   | (F.col("variants_count") != F.col("variants_present"))))


VARIANT_COUNT_MISMATCH_SQL = f"""
WITH s AS ({S.snapshot(S.LATEST_RUN)}),
v AS (SELECT {S.link_id('product.meta.href')} AS pid, count(DISTINCT id) AS n
      FROM s WHERE meta.type = 'variant' GROUP BY 1)
SELECT s.id, s.variantsCount AS variants_count, coalesce(v.n, 0) AS variants_present
FROM s LEFT JOIN v ON v.pid = s.id
WHERE s.meta.type = 'product' AND (s.variantsCount IS NULL OR s.variantsCount <> coalesce(v.n, 0))
"""


def orphan_variants(spark: SparkSession, root: str) -> DataFrame:
    """Latest-run variants whose parent product is not in the same scan."""
    t, snap = _latest(spark, root)
    products = snap.where(F.col("meta.type") == "product").select(F.col("id").alias("parent_id"))
    collection = t.products.select(F.col("id").alias("parent_id"),
                                   F.col("archived").alias("parent_archived"),
                                   F.lit(True).alias("in_collection"))
    variants = (snap.where(F.col("meta.type") == "variant")
                .select("id", link_id(F.col("product.meta.href")).alias("parent_id")))
    keyed = variants.where(F.col("parent_id").isNotNull())
    orphans = keyed.join(products, "parent_id", "left_anti").join(collection, "parent_id", "left")
    unlinked = (variants.where(F.col("parent_id").isNull())
                .withColumn("in_collection", F.lit(None).cast("boolean"))
                .withColumn("parent_archived", F.lit(None).cast("boolean")))
    return (orphans.unionByName(unlinked)
            .select("id", "parent_id",
                    F.coalesce("in_collection", F.lit(False)).alias("in_collection"),
                    "parent_archived"))


ORPHAN_VARIANTS_SQL = f"""
WITH s AS ({S.snapshot(S.LATEST_RUN)}),
v AS (SELECT id, {S.link_id('product.meta.href')} AS parent_id FROM s WHERE meta.type = 'variant')
SELECT v.id, v.parent_id, (p.id IS NOT NULL) AS in_collection, p.archived AS parent_archived
FROM v LEFT JOIN products p ON p.id = v.parent_id
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.meta.type = 'product' AND s.id = v.parent_id)
"""


def archive_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Current assortment items that the product collection marks archived."""
    t, snap = _latest(spark, root)
    archived = t.products.where(F.col("archived")).select("id")
    return snap.join(archived, "id", "left_semi").select("id", "code", "name")


ARCHIVE_CONFLICTS_SQL = f"""
SELECT id, code, name FROM ({S.snapshot(S.LATEST_RUN)}) s
WHERE s.id IN (SELECT id FROM products WHERE archived)
"""


def name_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Normalised names shared by two or more current items."""
    _, snap = _latest(spark, root)
    names = snap.where(F.col("name").isNotNull()).select(
        "id", normalize_name(F.col("name")).alias("norm_name"))
    return count_distinct_by(names, ["norm_name"], "id", "item_count").where(F.col("item_count") >= 2)


# White space in the SQL normalisation: the Unicode White_Space characters.
_WS = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def norm_name_sql(col: str) -> str:
    return (f"replace(lower(regexp_replace(regexp_replace({col}, '{_WS}+', ' ', 'g'), "
            f"'^ | $', '', 'g')), 'ё', 'е')")


NAME_DUPLICATES_SQL = f"""
SELECT {norm_name_sql('name')} AS norm_name, count(DISTINCT id) AS item_count
FROM ({S.snapshot(S.LATEST_RUN)}) WHERE name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def ean13_check(spark: SparkSession, root: str) -> DataFrame:
    """Every EAN-13 entry of the current items with its validity status."""
    _, snap = _latest(spark, root)
    entries = snap.select("id", F.posexplode("barcodes").alias("i", "m"))
    return (entries.where(F.map_contains_key("m", F.lit("ean13")))
            .select("id", (F.col("i") + 1).cast("int").alias("entry_no"),
                    F.element_at("m", F.lit("ean13")).alias("ean13"))
            .withColumn("status", ean13_status(F.col("ean13"))))


def _ean13_status_sql(v: str) -> str:
    def d(i: int) -> str:
        return f"CAST(substr({v}, {i}, 1) AS INTEGER)"

    odd = " + ".join(d(i) for i in range(1, 13, 2))
    even = " + ".join(d(i) for i in range(2, 13, 2))
    return (f"CASE WHEN {v} IS NULL OR NOT regexp_full_match({v}, '[0-9]{{13}}') THEN 'malformed' "
            f"WHEN {d(13)} = (10 - ({odd} + 3 * ({even})) % 10) % 10 THEN 'valid' "
            f"ELSE 'bad_check_digit' END")


EAN13_CHECK_SQL = f"""
WITH e AS (
  SELECT s.id, CAST(g.i AS INTEGER) AS entry_no, s.barcodes[g.i] AS m
  FROM ({S.snapshot(S.LATEST_RUN)}) s, generate_series(1, len(s.barcodes)) AS g(i))
SELECT id, entry_no, m['ean13'] AS ean13, {_ean13_status_sql("m['ean13']")} AS status
FROM e WHERE map_contains(m, 'ean13')
"""


def negative_stock(spark: SparkSession, root: str) -> DataFrame:
    """(run, item) pairs with negative stock in any completed run."""
    t = Tables(spark, root)
    return (completed_snapshots(t.assortment, t.scan_runs)
            .where(F.col("stock") < 0).select("run_id", "id", "code", "stock"))


NEGATIVE_STOCK_SQL = f"""
SELECT run_id, id, code, stock FROM ({S.COMPLETED_SNAPSHOTS}) WHERE stock < 0
"""


def report_mark_check(spark: SparkSession, root: str) -> DataFrame:
    """State and fill colour of both manual flag columns of every mark row."""
    marks = Tables(spark, root).report_marks
    return (marks.select("code", "marked_at",
                         mark_state(F.col("in_placement_plan")).alias("placement_state"),
                         mark_state(F.col("photo_on_server")).alias("photo_state"))
            .select("code", "marked_at", "placement_state",
                    mark_fill(F.col("placement_state")).alias("placement_fill"),
                    "photo_state", mark_fill(F.col("photo_state")).alias("photo_fill")))


def _mark_state_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN ('', '-') THEN 'unset' WHEN {c} = 'Да' THEN 'yes' "
            f"WHEN {c} = 'Нет' THEN 'no' ELSE 'invalid' END")


def _mark_fill_sql(c: str) -> str:
    return f"CASE WHEN {c} = 'Да' THEN 'C6E0B4' WHEN {c} = 'Нет' THEN 'F4B084' END"


REPORT_MARK_CHECK_SQL = f"""
SELECT code, marked_at,
  {_mark_state_sql('in_placement_plan')} AS placement_state, {_mark_fill_sql('in_placement_plan')} AS placement_fill,
  {_mark_state_sql('photo_on_server')} AS photo_state, {_mark_fill_sql('photo_on_server')} AS photo_fill
FROM report_marks
"""


def scan_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run: row counts, repeats, late pages and whether it may be published."""
    t = Tables(spark, root)
    runs = t.scan_runs
    a = t.assortment.select("run_id", "id", "pos", "fetched_at")
    totals = a.groupBy("run_id").agg(F.count(F.lit(1)).alias("assortment_rows"))
    distinct_items = count_distinct_by(a, ["run_id"], "id", "distinct_items")
    distinct_pos = count_distinct_by(a, ["run_id"], "pos", "distinct_pos")
    twice = (a.where(F.col("id").isNotNull()).select("run_id", "id", "pos").distinct()
             .groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= 2).groupBy("run_id").agg(F.count(F.lit(1)).alias("items_read_twice")))
    late = (a.join(runs.select("run_id", "finished_at"), "run_id")
            .where(F.col("fetched_at") > F.col("finished_at"))
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("late_rows")))
    stock = t.stock_rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("stock_report_rows"))
    out = runs.select("run_id", "status")
    for part in (totals, distinct_items, distinct_pos, twice, late, stock):
        out = out.join(part, "run_id", "left")
    z = _zero_long
    return out.select(
        "run_id", "status", z("assortment_rows").alias("assortment_rows"),
        z("distinct_items").alias("distinct_items"),
        (z("assortment_rows") - z("distinct_pos")).alias("repeated_rows"),
        z("items_read_twice").alias("items_read_twice"), z("late_rows").alias("late_rows"),
        z("stock_report_rows").alias("stock_report_rows"),
        (F.col("status") == R.COMPLETED).alias("publishable"))


SCAN_RUN_AUDIT_SQL = """
SELECT r.run_id, r.status,
  (SELECT count(*) FROM assortment a WHERE a.run_id = r.run_id) AS assortment_rows,
  (SELECT count(DISTINCT id) FROM assortment a WHERE a.run_id = r.run_id) AS distinct_items,
  (SELECT count(*) - count(DISTINCT pos) FROM assortment a WHERE a.run_id = r.run_id) AS repeated_rows,
  (SELECT count(*) FROM (SELECT id FROM assortment a WHERE a.run_id = r.run_id AND id IS NOT NULL
                         GROUP BY id HAVING count(DISTINCT pos) >= 2)) AS items_read_twice,
  (SELECT count(*) FROM assortment a WHERE a.run_id = r.run_id AND a.fetched_at > r.finished_at) AS late_rows,
  (SELECT count(*) FROM stock_rows s WHERE s.run_id = r.run_id) AS stock_report_rows,
  r.status = 'completed' AS publishable
FROM scan_runs r
"""
