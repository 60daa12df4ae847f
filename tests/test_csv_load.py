"""Loading tables from CSV exports. The files and their contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from marketlens.sources.csv_files import load_csv, read_csv_table
from marketlens.sources.schema import SCHEMAS

CUSTOMERS = 'a,b,c,d,e\n0001,p1,01234," São\n""Paulo"", centro ",SP\n0002,,"",x,\n0001,p1,01234," São\n""Paulo"", centro ",SP\n'
ORDERS = "h,h,h,h,h,h,h,h\no1,0001,delivered,2021-03-04 05:06:07,,2021-03-05 00:00:00.250000,,\n"
ITEMS = "h,h,h,h,h,h,h\no1,1,p,s,2021-03-09 00:00:00,12.5,0.125\n"
PAYMENTS = "h,h,h,h,h\no1,1,voucher,1,1234567.89\n"


def exports(folder, **changed: str) -> dict[str, str]:
    texts = dict(zip(SCHEMAS, (CUSTOMERS, ORDERS, ITEMS, PAYMENTS))) | changed
    paths = {}
    for table, text in texts.items():
        os.makedirs(folder / table, exist_ok=True)
        (folder / table / "part-1.csv").write_text(text, encoding="utf-8")
        paths[table] = str(folder / table)
    return paths


def test_four_typed_tables(spark, tmp_path):
    m = load_csv(spark, exports(tmp_path), str(tmp_path / "out"))
    city = ' São\n"Paulo", centro '
    twice = ("0001", "p1", "01234", city, "SP")
    assert sorted(tuple(r) for r in m.customers.collect()) == [twice, twice, ("0002", None, "", "x", None)]
    bought, sent = dt.datetime(2021, 3, 4, 5, 6, 7), dt.datetime(2021, 3, 5, 0, 0, 0, 250000)
    assert [tuple(r) for r in m.orders.collect()] == [("o1", "0001", "delivered", bought, None, sent, None, None)]
    assert tuple(m.order_items.first())[-2:] == (Decimal("12.50"), Decimal("0.13"))
    assert m.order_payments.first().payment_value == Decimal("1234567.89")
    for table, schema in SCHEMAS.items():
        assert getattr(m, table).schema == schema


@pytest.mark.parametrize(
    "record",
    ["o1,1,voucher,1", "o1,1,voucher,1,2.00,x", "o1,one,voucher,1,2.00", "o1,1,voucher,1,two"],
)
def test_a_malformed_record_leaves_its_table_unwritten(spark, tmp_path, record):
    paths = exports(tmp_path, order_payments=PAYMENTS + record + "\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_csv(spark, paths, str(tmp_path / "out"))
    assert sorted(n for n in os.listdir(tmp_path / "out") if n[0] != ".") == ["customers", "order_items", "orders"]
    # The width is checked even if a single column is read.
    if record.count(",") != 4:
        with pytest.raises(Exception, match="(?i)malformed"):
            read_csv_table(spark, paths["order_payments"], "order_payments").select("order_id").collect()
    load_csv(spark, exports(tmp_path), str(tmp_path / "out"))
    assert os.path.exists(tmp_path / "out" / "order_payments" / "_SUCCESS")


def test_an_impossible_time_fails(spark, tmp_path):
    paths = exports(tmp_path, orders=ORDERS.replace("2021-03-04", "2021-02-30"))
    with pytest.raises(Exception, match="(?i)malformed"):
        load_csv(spark, paths, str(tmp_path / "out"))
