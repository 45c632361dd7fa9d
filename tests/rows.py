"""Builders for small source tables in tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stratum.sources.schemas import SOURCE_SCHEMAS

UTC = dt.timezone.utc


def ts(day: int, month: int = 1, year: int = 2024, hour: int = 0) -> dt.datetime:
    return dt.datetime(year, month, day, hour, tzinfo=UTC)


def day(d: int, month: int = 1, year: int = 2024) -> dt.date:
    return dt.date(year, month, d)


def money(x) -> Decimal:
    return Decimal(str(x))


def source_df(spark, table: str, rows: list[dict]):
    """A DataFrame typed like ``src_<table>``; columns missing from a row are NULL."""
    schema = SOURCE_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def header(order_id: int, customer_id=1, total_due=100, flag=True, order_day=day(5), modified=None, landed=None,
           **extra) -> dict:
    row = {
        "SalesOrderID": order_id, "RevisionNumber": 1, "OrderDate": dt.datetime.combine(order_day, dt.time(), UTC),
        "Status": 5, "OnlineOrderFlag": flag, "SalesOrderNumber": f"SO{order_id}", "CustomerID": customer_id,
        "ShipToAddressID": 1, "BillToAddressID": 1, "ShipMethod": "CARGO", "SubTotal": money(total_due),
        "TaxAmt": money(0), "Freight": money(0), "TotalDue": money(total_due), "rowguid": f"h-{order_id}",
        "ModifiedDate": modified or dt.datetime.combine(order_day, dt.time(), UTC),
        "ingest_date": landed or order_day + dt.timedelta(days=1),
    }
    row.update(extra)
    return row


def line(line_id: int, order_id: int, product_id=1, qty=1, price=10, discount=0, total=None, modified=None,
         landed=None, **extra) -> dict:
    total = total if total is not None else money(price) * qty * (1 - money(discount))
    row = {
        "SalesOrderDetailID": line_id, "SalesOrderID": order_id, "OrderQty": qty, "ProductID": product_id,
        "UnitPrice": money(price), "UnitPriceDiscount": money(discount), "LineTotal": money(total),
        "rowguid": f"l-{line_id}", "ModifiedDate": modified or ts(5), "ingest_date": landed or day(6),
    }
    row.update(extra)
    return row
