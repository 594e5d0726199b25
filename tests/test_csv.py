"""CSV feeds: columns by name, damaged records set aside, line breaks kept."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from shoplake.schema import CLEAN_SCHEMAS
from shoplake.sources.raw import damaged_csv_records, read_clean_csv, read_raw_csv, write_tables_csv


def test_columns_go_by_header_name(spark, scratch_dir):
    path = Path(scratch_dir, "products.csv")
    # Made-up rows; the last two have too few and too many fields.
    path.write_text('category,product_name,product_id,cost_price,subcategory\n'
                    'Home," big\nlamp ",1,2.5,NULL\ndamaged\nHome,x,2,1.0,a,b\n')
    rows = read_raw_csv(spark, str(path), "products_raw")
    assert [tuple(r) for r in rows.collect()] == [(1, " big\nlamp ", "Home", None, 2.5)]
    assert rows.count() == 1
    damaged = damaged_csv_records(spark, str(path), "products_raw")
    assert sorted(r.record.strip() for r in damaged.collect()) == ["Home,x,2,1.0,a,b", "damaged"]
    assert damaged.count() == 2


def test_missing_column_is_an_error(spark, scratch_dir):
    path = Path(scratch_dir, "products.csv")
    path.write_text("product_id,product_name,category,subcategory\n1,lamp,Home,Light\n")
    with pytest.raises(ValueError, match="cost_price"):
        read_raw_csv(spark, str(path), "products_raw")


def test_cleaned_tables_keep_line_breaks(spark, scratch_dir):
    rows = {"customers": [(1, "Ann\nLee", "a@b.co", True, dt.datetime(2024, 1, 2), "VIP")],
            "products": [(1, 'a "big" lamp', "Home", None, 2.5)], "orders": [], "order_items": []}
    tables = {name: spark.createDataFrame(rows[name], schema) for name, schema in CLEAN_SCHEMAS.items()}
    write_tables_csv(tables, scratch_dir)
    back = read_clean_csv(spark, scratch_dir)
    for name, expected in rows.items():
        assert [tuple(r) for r in back[name].collect()] == expected, name


def test_files_may_order_their_columns_differently(spark, scratch_dir):
    # Made-up files; the second one has the columns in reverse order.
    Path(scratch_dir, "a b.csv").write_text("product_id,product_name,category,subcategory,cost_price\n1, NULL ,Home,NULL,2.5\n")
    Path(scratch_dir, "c.csv").write_text("cost_price,subcategory,category,product_name,product_id\n1.5,Light,Home,lamp,2\ndamaged\n")
    rows = read_raw_csv(spark, scratch_dir, "products_raw").collect()
    assert sorted(map(tuple, rows)) == [(1, " NULL ", "Home", None, 2.5), (2, "lamp", "Home", "Light", 1.5)]
    assert damaged_csv_records(spark, scratch_dir, "products_raw").count() == 1
