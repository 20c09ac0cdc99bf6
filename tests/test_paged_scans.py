"""Scans of the stock report and of folders from saved pages, and the item filters."""

from __future__ import annotations

import json

import pytest

from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan, IsNotNull

from shelfwise.sources import paged
from shelfwise.sources.paged import (
    PagedReader, PageFailed, fetch_page, load_saved_scans, narrowed_query, scan_assortment, scan_folders, scan_stock_report)


def save_page(folder, rows):
    page = folder / "offset=0"
    page.mkdir(parents=True)
    (page / "page.json").write_text(json.dumps({"meta": {"size": len(rows), "offset": 0}, "rows": rows}), encoding="utf-8")
    return str(folder)


def test_stock_report_and_folders(spark, tmp_path):
    stock = save_page(tmp_path / "stock", [
        {"name": "Lamp", "code": "007", "stock": 2.5, "folder": {"name": "Light", "pathName": "Home"}}, {"name": "Loose"}])
    rows = scan_stock_report(spark, stock).select("pos", "code", "stock", "folder.pathName").collect()
    assert sorted(map(tuple, rows)) == [(0, "007", 2.5, "Home"), (1, None, None, None)]
    folders = save_page(tmp_path / "folders", [
        {"id": "b", "name": "Light", "pathName": "Home", "productFolder": {"meta": {"href": "https://host/a"}}}])
    assert scan_folders(spark, folders).select("id", "productFolder.meta.href").first() == ("b", "https://host/a")


def test_missing_saved_pages_fail(spark, tmp_path):
    (tmp_path / "page.json").write_text('{"meta": {"size": 3, "offset": 0}, "rows": [{"name": "Lamp"}]}', encoding="utf-8")
    with pytest.raises(PageFailed, match="from position 1 of 3"):
        scan_stock_report(spark, str(tmp_path))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scan_stock_report(spark, str(tmp_path / "none"))


class Answers:
    """Stands in for a service that answers with the given status codes, then with a page."""

    def __init__(self, *codes):
        self.codes = codes

    def get(self, offset, limit, attempt):
        if attempt < len(self.codes):
            return self.codes[attempt], None, 0.0
        return 200, {"rows": [offset]}, None


def test_pages_are_retried():
    assert fetch_page(Answers(429, 500), 7, 1000, retries=2, backoff=0.0) == {"rows": [7]}
    with pytest.raises(PageFailed, match="after 3 tries"):
        fetch_page(Answers(500, 500, 500), 0, 1000, retries=2, backoff=0.0)
    with pytest.raises(PageFailed, match="authentication"):
        fetch_page(Answers(401), 0, 1000, retries=2, backoff=0.0)


class UnevenPages:
    """Stands in for a service of 95 rows whose pages are of different lengths."""

    def __init__(self, options):
        pass

    def get(self, offset, limit, attempt):
        stop = min(95, offset + (limit if offset % 20 == 0 else 3))
        if offset == 40:
            stop = 47
        return 200, {"meta": {"size": 95}, "rows": list(range(offset, stop))}, None


def test_short_pages_within_a_range_lose_no_rows(monkeypatch):
    monkeypatch.setattr(PagedReader, "transport", UnevenPages)
    reader = PagedReader({"page_size": "10", "partitions": "3"})
    rows = [row for part in reader.partitions() for row in reader.read(part)]
    assert [row[2] for row in rows] == list(range(95)) == [int(row) for *_, row in rows]


def test_item_filters():
    assert narrowed_query("", False, None) == ""
    assert narrowed_query("expand=images", True, None) == "expand=images&filter=stockMode%3DpositiveOnly"
    both = "filter=stockMode%3DpositiveOnly%3BproductFolder%3Dhttps%3A%2F%2Fhost%2Fa"
    assert narrowed_query("filter=stockMode%3DpositiveOnly", True, "https://host/a") == both
    reader = PagedReader({"url": "https://host"})
    filters = [IsNotNull(("stock",)), GreaterThan(("stock",), 0.0), EqualTo(("folder_href",), "https://host/a")]
    assert list(reader.pushFilters(filters)) == filters and reader.options["query"] == both
    list((other := PagedReader({})).pushFilters([GreaterThan(("stock",), -1.0), GreaterThan(("pos",), 3)]))
    assert other.options["query"] == ""


def test_conditions_on_a_scan_reach_the_service(spark, monkeypatch):
    class Service:
        """Stands in for a service of 40 items, half of them in stock; it names the request in each item."""

        def __init__(self, options):
            self.query = options.get("query", "")

        def get(self, offset, limit, attempt):
            items = [{"name": self.query, "stock": i % 2, "productFolder": {"meta": {"href": f"https://host/{i % 4}"}}} for i in range(40)]
            if "positiveOnly" in self.query:
                items = [i for i in items if i["stock"] > 0]
            return 200, {"meta": {"size": len(items), "offset": offset}, "rows": items[offset:offset + limit]}, None

    class Reader(PagedReader):
        transport = Service

    class Source(paged.PagedCollectionSource):
        def reader(self, schema):
            return Reader(self.options)

    monkeypatch.setattr(paged, "PagedCollectionSource", Source)
    items = scan_assortment(spark, "https://host/items", page_size=7)
    assert items.count() == 40
    assert items.where("stock > 0").groupBy("name").count().collect() == [("filter=stockMode%3DpositiveOnly", 20)]
    found = items.where(F.col("folder_href") == "https://host/3").select("name", "productFolder.meta.href").distinct().collect()
    assert found == [("filter=productFolder%3Dhttps%3A%2F%2Fhost%2F3", "https://host/3")]


def test_a_page_of_another_offset_fails():
    class Stuck(PagedReader):
        class transport:
            def __init__(self, options):
                pass

            def get(self, offset, limit, attempt):
                return 200, {"meta": {"size": 4, "offset": 0}, "rows": [{}, {}]}, None

    reader = Stuck({"page_size": "2", "partitions": "1"})
    with pytest.raises(PageFailed, match="asked for offset 2"):
        list(reader.read(reader.partitions()[0]))


def save_pages(folder, rows, offsets, size=None):
    """Save ``rows`` as pages that begin at ``offsets``, each up to the next of the sorted ones."""
    folder.mkdir()
    stops = dict(zip(sorted(set(offsets)), [*sorted(set(offsets))[1:], len(rows)], strict=True))
    for i, at in enumerate(offsets):
        page = {"meta": {"size": size or len(rows), "offset": at}, "rows": rows[at:stops[at]]}
        (folder / f"page-{i}.json").write_text(json.dumps(page), encoding="utf-8")
    return str(folder)


def test_a_repeated_page_does_not_hide_a_missing_one(spark, tmp_path):
    rows = [{"meta": {"href": f"https://host/{i}?expand=x"}, "name": f"n{i}", "stock": i} for i in range(9)]
    assert scan_stock_report(spark, save_pages(tmp_path / "twice", rows, [0, 3, 3, 6])).count() == 9
    for name, kept, at in (("middle", [0, 0, 6], 3), ("first", [3, 6, 6], 0), ("last", [0, 3, 3], 6)):
        folder = tmp_path / name
        save_pages(folder, rows, [0, 3, 6])
        for i, offset in enumerate(kept):
            page = {"meta": {"size": 9, "offset": offset}, "rows": rows[offset:offset + 3]}
            (folder / f"page-{i}.json").write_text(json.dumps(page), encoding="utf-8")
        with pytest.raises(PageFailed, match=f"from position {at} of 9"):
            scan_stock_report(spark, str(folder))


def test_saved_collections_load_whatever_the_page_size(spark, tmp_path):
    stock = [{"meta": {"href": "https://host/7?a=b"}, "name": " Lamp", "stock": 1.5, "folder": {"name": "Light", "pathName": "Home"}},
             {"name": None, "stock": None, "folder": {"name": "Light"}}, {"name": "Loose"}, {"name": "Loose"}]
    folder = [{"meta": {"href": "https://host/9"}, "name": "Light", "pathName": "Home"}]
    expected = sorted([("stock", "7", " Lamp", 1.5, "Light", "Home/Light", "Home/Light"), ("stock", None, None, None, "Light", "/Light", None),
                       ("stock", None, "Loose", None, None, "/", None), ("stock", None, "Loose", None, None, "/", None),
                       ("folder", "9", "Light", None, None, None, None)], key=str)
    for name, offsets in (("one", [0]), ("many", [0, 1, 2, 3])):
        saved = {"stock": save_pages(tmp_path / f"stock-{name}", stock, offsets), "folder": save_pages(tmp_path / f"folder-{name}", folder, [0])}
        assert sorted(map(tuple, load_saved_scans(spark, saved).collect()), key=str) == expected
