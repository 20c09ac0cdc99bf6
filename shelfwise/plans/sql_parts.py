"""Reusable DuckDB SQL fragments for the statements kept beside the queries.

They restate the contracts of the queries independently of the Spark code
(row_number windows, correlated EXISTS, list lambdas), over tables registered
as views under their own names.
"""

from __future__ import annotations

LATEST_RUN = "(SELECT max(run_id) FROM scan_runs WHERE status = 'completed')"
PREVIOUS_RUN = (
    "(SELECT max(run_id) FROM scan_runs WHERE status = 'completed' "
    f"AND run_id < {LATEST_RUN})"
)


def link_id(href: str) -> str:
    return f"regexp_extract({href}, '[^/]*$')"


def clean_link_id(href: str) -> str:
    return f"regexp_extract(split_part({href}, '?', 1), '[^/]*$')"


# Order among copies of one item read at the same position: latest updated
# and fetched_at, then larger stock and stockDays, then smaller code, name,
# article and pathName, nulls last.
COPY_ORDER = ("pos, a.updated DESC NULLS LAST, a.fetched_at DESC NULLS LAST, a.stock DESC NULLS LAST, "
              "a.stockDays DESC NULLS LAST, a.code ASC NULLS LAST, a.name ASC NULLS LAST, "
              "a.article ASC NULLS LAST, a.pathName ASC NULLS LAST")
STOCK_COPY_ORDER = ("a.fetched_at DESC NULLS LAST, a.stock DESC NULLS LAST, a.stockDays DESC NULLS LAST, "
                    "a.code ASC NULLS LAST, a.name ASC NULLS LAST")


def snapshot(run_expr: str, where: str | None = None) -> str:
    """One row per id of the run given by ``run_expr`` (smallest pos).

    ``where`` filters the run's rows before one row per id is taken.
    """
    cond = f" AND ({where})" if where else ""
    return (
        "SELECT * EXCLUDE (rn_) FROM (SELECT a.*, row_number() OVER "
        f"(PARTITION BY id ORDER BY {COPY_ORDER}) AS rn_ FROM assortment a "
        f"WHERE run_id = {run_expr}{cond}) WHERE rn_ = 1"
    )


COMPLETED_SNAPSHOTS = (
    "SELECT * EXCLUDE (rn_) FROM (SELECT a.*, row_number() OVER "
    f"(PARTITION BY run_id, id ORDER BY {COPY_ORDER}) AS rn_ FROM assortment a "
    "WHERE run_id IN (SELECT run_id FROM scan_runs WHERE status = 'completed')) "
    "WHERE rn_ = 1"
)


def price(prices: str, type_name: str) -> str:
    last = f"list_filter({prices}, lambda p: p.priceType.name = '{type_name}')[-1]"
    return f"(CASE WHEN {last} IS NULL THEN NULL ELSE coalesce({last}.value, 0) / 100.0 END)"


REPORT_PRICES = (
    ("price_retail", "Цена розница"),
    ("price_marketplace", "Цена маркетплейс"),
    ("price_small_wholesale", "Цена мелкий опт"),
    ("price_medium_wholesale", "Цена средний опт"),
)


def report_prices(prices: str) -> str:
    return ", ".join(f"{price(prices, t)} AS {c}" for c, t in REPORT_PRICES)


def ean13(barcodes: str) -> str:
    eans = f"list_filter({barcodes}, lambda m: map_contains(m, 'ean13'))"
    return (
        f"(CASE WHEN len({eans}) > 0 THEN array_to_string(list_transform({eans}, lambda m: m['ean13']), ',') "
        f"ELSE coalesce(array_to_string(map_keys({barcodes}[1]), ','), '') END)"
    )


def catalog_report(run_expr: str) -> str:
    """The catalog report of one run, with pos."""
    return f"""
    SELECT
      CASE WHEN s.meta.type = 'variant' THEN coalesce(p.ppath, '') ELSE coalesce(s.pathName, '') END AS path,
      s.name,
      coalesce(s.characteristics[1].value, 'base') AS category,
      s.code,
      CAST(NULL AS INTEGER) AS seq_no, '-' AS in_placement_plan, '-' AS photo_on_server,
      coalesce(s.stockDays, 0) AS stock_days, coalesce(s.stock, 0) AS stock,
      s.id,
      {ean13('s.barcodes')} AS ean13,
      {report_prices('s.salePrices')},
      s.pos
    FROM ({snapshot(run_expr, "a.variantsCount > 0 OR a.meta.type = 'variant'")}) s
    LEFT JOIN (SELECT id AS pid, pathName AS ppath
               FROM ({snapshot(run_expr, "a.variantsCount > 0 OR a.meta.type = 'variant'")})
               WHERE variantsCount > 0) p
      ON s.meta.type = 'variant' AND {link_id('s.product.meta.href')} = p.pid
    """


def change_report(cur_run: str, prev_run: str) -> str:
    """Labelled change report of two runs, restated with pairwise EXISTS."""
    return f"""
    WITH cur AS ({catalog_report(cur_run)}),
    prev AS (SELECT code, stock FROM ({catalog_report(prev_run)})),
    has_prev AS (SELECT {prev_run} IS NOT NULL AS hp)
    SELECT path, name, category, code, seq_no, in_placement_plan, photo_on_server,
           stock_days, stock, id, ean13, price_retail, price_marketplace,
           price_small_wholesale, price_medium_wholesale,
           CASE WHEN NOT (SELECT hp FROM has_prev) THEN ''
                WHEN c.code IS NULL OR NOT EXISTS (SELECT 1 FROM prev p WHERE p.code = c.code) THEN 'New'
                WHEN EXISTS (SELECT 1 FROM prev p, cur c2 WHERE p.code = c.code AND c2.code = c.code
                             AND p.stock <> c2.stock) THEN 'Stock Changed'
                ELSE '' END AS change
    FROM cur c
    UNION ALL
    SELECT NULL, NULL, NULL, p.code, NULL, NULL, NULL, NULL, p.stock, NULL, NULL,
           NULL, NULL, NULL, NULL, 'Disappeared'
    FROM prev p
    WHERE p.code IS NULL OR NOT EXISTS (SELECT 1 FROM cur c WHERE c.code = p.code)
    """
