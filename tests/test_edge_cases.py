"""Hand-built rows with known answers for the column functions and operators."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import (
    barcode_digits, ean13_status, ean13_summary, first_characteristic, first_sale_price, folder_path,
    named_characteristic, normalize_name, sale_price)
from shelfwise.functions.links import clean_link_id, link_id
from shelfwise.operators.diff import diff_appended, diff_key_presence, label_changes

CHARS = "array<struct<id: string, name: string, value: string>>"
PRICES = "array<struct<value: double, priceType: struct<id: string, name: string>>>"


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


def test_characteristics(spark):
    chars = [(None, "Цвет", "black"), (None, "Категория", "B")]
    assert one(spark, first_characteristic, chars, CHARS) == "black"
    assert one(spark, lambda c: named_characteristic(c, "Категория", "base"), chars, CHARS) == "B"
    no_value = [(None, "Категория", None)]
    assert one(spark, first_characteristic, no_value, CHARS) == "base"
    assert one(spark, lambda c: named_characteristic(c, "Категория", "base"), no_value, CHARS) is None
    assert one(spark, first_characteristic, [], CHARS) == "base"
    assert one(spark, lambda c: named_characteristic(c, "Категория", "dNf"), None, CHARS) == "dNf"


def test_prices(spark):
    twice = [(10000.0, (None, "Цена розница")), (25000.0, (None, "Цена розница"))]
    assert one(spark, lambda c: sale_price(c, "Цена розница"), twice, PRICES) == 250.0
    zero = [(0.0, (None, "Цена розница")), (None, (None, "Цена маркетплейс"))]
    assert one(spark, lambda c: sale_price(c, "Цена розница"), zero, PRICES) == 0.0
    assert one(spark, lambda c: sale_price(c, "Цена маркетплейс"), zero, PRICES) == 0.0
    assert one(spark, lambda c: sale_price(c, "Цена мелкий опт"), zero, PRICES) is None
    assert one(spark, lambda c: sale_price(c, "Цена розница"), [(5.0, None)], PRICES) is None
    assert one(spark, first_sale_price, [], PRICES) == 0.0
    assert one(spark, first_sale_price, None, PRICES) == 0.0


def test_barcodes(spark):
    ddl = "array<map<string, string>>"
    assert one(spark, ean13_summary, [{"ean13": "1"}, {"code128": "x"}, {"ean13": "2"}], ddl) == "1,2"
    assert one(spark, ean13_summary, [{"code128": "x"}], ddl) == "code128"
    assert one(spark, ean13_summary, [], ddl) == ""
    assert one(spark, ean13_summary, None, ddl) == ""
    # Made-up barcode text with a dash and an Arabic-Indic digit.
    assert one(spark, barcode_digits, [{"ean13": "4-6"}, {"code128": "x"}, {"ean13": "7٣"}], ddl) == "46, , 7"
    assert one(spark, barcode_digits, None, ddl) == ""


def test_ean13_status(spark):
    assert one(spark, ean13_status, "4006381333931", "string") == "valid"
    assert one(spark, ean13_status, "4006381333932", "string") == "bad_check_digit"
    for bad in ("400638133393", "40063813-3931", "٤006381333931", " 4006381333931", None):
        assert one(spark, ean13_status, bad, "string") == "malformed"


def test_paths_links_and_names(spark):
    ddl = "struct<name: string, pathName: string>"
    assert one(spark, folder_path, ("Tools", ""), ddl) == "/Tools"
    assert one(spark, folder_path, ("Tools", None), ddl) == "/Tools"
    assert one(spark, folder_path, None, ddl) == "/"
    assert one(spark, folder_path, ("c", "a/b"), ddl) == "a/b/c"
    assert one(spark, link_id, "https://h/entity/product/abc", "string") == "abc"
    assert one(spark, clean_link_id, "https://h/entity/product/abc?expand=x/y", "string") == "abc"
    assert one(spark, link_id, None, "string") is None
    assert one(spark, normalize_name, "  Ёлка  ЗЕЛЁНАЯ\t", "string") == "елка зеленая"


def _diff_rows(spark, rows):
    return spark.createDataFrame(rows, "code string, stock double")


def _labels(df):
    return sorted((r.code, r.stock, r.change) for r in df.collect())


def test_label_changes_cases(spark):
    prev = _diff_rows(spark, [("01", 1.0), ("02", 2.0), ("03", 3.0)])
    cur = _diff_rows(spark, [("01", 1.0), ("02", 5.0), ("04", 1.0)])
    assert _labels(label_changes(cur, prev)) == [
        ("01", 1.0, ""), ("02", 5.0, "Stock Changed"), ("03", 3.0, "Disappeared"), ("04", 1.0, "New")]
    assert {r.change for r in label_changes(cur, None).collect()} == {""}
    assert {r.change for r in label_changes(cur, prev.where("false")).collect()} == {"New"}
    nulls = _diff_rows(spark, [(None, 1.0)])
    assert sorted(r.change for r in label_changes(nulls, nulls).collect()) == ["Disappeared", "New"]
    dup = _diff_rows(spark, [("05", 1.0), ("05", 2.0)])
    assert {r.change for r in label_changes(dup, dup).collect()} == {"Stock Changed"}


def test_diff_appended_and_presence(spark):
    prev = _diff_rows(spark, [("01", 1.0), ("02", 2.0), ("03", 3.0)])
    cur = _diff_rows(spark, [("01", 1.0), ("02", 5.0), ("04", 1.0)])
    out = diff_appended(cur, prev).collect()
    assert len(out) == 6
    assert sorted(str(r.change) for r in out) == ["Disappeared", "New", "None", "None", "None", "Stock Changed"]
    changed = [r for r in out if r.change == "Stock Changed"][0]
    assert (changed.code, changed.stock, changed.stock_current, changed.stock_previous) == ("02", None, 5.0, 2.0)
    a = spark.createDataFrame([("p/x", "n1", 1), ("p/y", "n2", 2)], "path string, name string, pos int")
    b = spark.createDataFrame([("p/x", "n3", 5), ("p/z", "n4", 1)], "path string, name string, pos int")
    marks = {(r.path, r.presence) for r in diff_key_presence(a, b).collect()}
    assert marks == {("p/y", "added"), ("p/z", "removed")}


def _folders(spark, rows):
    def link(p):
        return None if p is None else ((f"https://h/entity/productfolder/{p}", "productfolder"),)
    data = [(i, (f"https://h/entity/productfolder/{i}", "productfolder"), n, "", link(p), False, None, pos)
            for pos, (i, n, p) in enumerate(rows)]
    ddl = ("id string, meta struct<href: string, type: string>, name string, pathName string, "
           "productFolder struct<meta: struct<href: string, type: string>>, archived boolean, "
           "updated timestamp_ntz, pos bigint")
    return spark.createDataFrame(data, ddl)


codes = st.sampled_from(["01", "02", "03", None, " 01"])
stocks = st.sampled_from([0.0, 1.0, 2.5])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(codes, stocks), max_size=6), st.lists(st.tuples(codes, stocks), max_size=6))
def test_label_changes_properties(spark, cur_rows, prev_rows):
    cur = _diff_rows(spark, cur_rows)
    prev = _diff_rows(spark, prev_rows)
    out = label_changes(cur, prev).collect()
    kept = sorted(((r.code, r.stock) for r in out if r.change != "Disappeared"), key=repr)
    assert kept == sorted(cur_rows, key=repr)
    gone = sorted(((r.code, r.stock) for r in out if r.change == "Disappeared"), key=repr)
    cur_codes = {c for c, _ in cur_rows if c is not None}
    assert gone == sorted([(c, s) for c, s in prev_rows if c is None or c not in cur_codes], key=repr)
    for r in out:
        if r.change == "Stock Changed":
            pairs = [(a, b) for c1, a in cur_rows for c2, b in prev_rows if c1 == c2 == r.code]
            assert any(a != b for a, b in pairs)
    if len({c for c, _ in cur_rows}) == len(cur_rows) and all(c is not None for c, _ in cur_rows):
        assert {r.change for r in label_changes(cur, cur).collect()} <= {""}


def test_folder_path_modes(spark):
    from shelfwise.functions.items import folder_path
    folders = spark.createDataFrame([(("Light", "Home"),), (("Tools", None),), (None,)], "f STRUCT<name: STRING, pathName: STRING>")
    found = folders.select(*[folder_path(F.col("f"), m) for m in ("full", "leaf", "strict")]).collect()
    assert [tuple(r) for r in found] == [("Home/Light", "Light", "Home/Light"), ("/Tools", "Tools", None), ("/", None, None)]
