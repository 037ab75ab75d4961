"""Small made-up base tables for unit tests (invented rows, not real customers or orders)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, RETURNS, Tables

D = Decimal


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def customer(cid, name="Test Person", gender="Male", age=30, city="Testville", state="Teststate",
             segment="Consumer"):
    return (cid, name, None, gender, age, city, state, "India", segment, None)


def product(pid, name=None, category="Books", sub_category="Novels", brand="Acme", cost="10.00",
            price="20.00"):
    return (pid, name or f"Product {pid}", category, sub_category, brand,
            None if cost is None else D(cost), None if price is None else D(price))


def order(oid, cid, date="2023-05-01", ship=None, mode="First Class", region="North"):
    return (oid, cid, None if date is None else day(date), None if ship is None else day(ship), mode, region)


def item(iid, oid, pid, qty=1, price="20.00", disc="0.00"):
    return (iid, oid, pid, qty, None if price is None else D(price), None if disc is None else D(disc))


def ret(rid, oid, date="2023-06-01", reason="Damaged"):
    return (rid, oid, None if date is None else day(date), reason)


def tables(spark, customers, products, orders, items, returns=()) -> Tables:
    return Tables(
        customers=spark.createDataFrame(list(customers), CUSTOMERS),
        products=spark.createDataFrame(list(products), PRODUCTS),
        orders=spark.createDataFrame(list(orders), ORDERS),
        items=spark.createDataFrame(list(items), ORDER_ITEMS),
        returns=spark.createDataFrame(list(returns), RETURNS),
    )
