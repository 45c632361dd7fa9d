"""Type-2 history of the seven operational tables the marts read.

Each snapshot tracks the listed columns of one source. ``ModifiedDate`` and
``rowguid`` are not tracked, so a row that is only touched opens no version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.history import (
    SCD_COLUMNS, change_feed_by_ranges, scd2_as_of, scd2_current, scd2_replay, scd2_superseded,
)
from stratum.operators.latest import latest_per_key
from stratum.plans import sqlparts
from stratum.session import materialize
from stratum.sources.schemas import LANDED_COL, SOURCE_KEYS

# Tracked (compared) columns per snapshot, in output order.
SNAPSHOT_COLUMNS: dict[str, list[str]] = {
    "address": ["AddressLine1", "AddressLine2", "City", "StateProvince", "CountryRegion", "PostalCode"],
    "customer": [
        "NameStyle", "Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName", "SalesPerson",
        "EmailAddress", "Phone", "PasswordHash", "PasswordSalt",
    ],
    "customeraddress": ["AddressType"],
    "product": [
        "Name", "ProductNumber", "Color", "StandardCost", "ListPrice", "Size", "Weight", "ProductCategoryID",
        "ProductModelID", "SellStartDate", "SellEndDate", "DiscontinuedDate", "ThumbNailPhoto",
        "ThumbnailPhotoFileName",
    ],
    "productmodel": ["Name", "CatalogDescription"],
    "salesorderheader": [
        "RevisionNumber", "OrderDate", "DueDate", "ShipDate", "Status", "OnlineOrderFlag", "SalesOrderNumber",
        "PurchaseOrderNumber", "AccountNumber", "CustomerID", "ShipToAddressID", "BillToAddressID", "ShipMethod",
        "CreditCardApprovalCode", "SubTotal", "TaxAmt", "Freight", "TotalDue", "Comment",
    ],
    "salesorderdetail": ["SalesOrderID", "OrderQty", "ProductID", "UnitPrice", "UnitPriceDiscount", "LineTotal"],
}

SNAPSHOT_TABLES = list(SNAPSHOT_COLUMNS)


def snapshot_keys(table: str) -> list[str]:
    return list(SOURCE_KEYS[table])


def snapshot_columns(table: str, exclude: list[str] | None = None) -> list[str]:
    """Tracked columns of a snapshot, minus ``exclude`` (e.g. password columns)."""
    drop = set(exclude or [])
    return [c for c in SNAPSHOT_COLUMNS[table] if c not in drop]


def snapshot_history(src: DataFrame, table: str, run_hour: int = 2, exclude: list[str] | None = None) -> DataFrame:
    """History of ``table`` replayed over its landed extracts, one run per landing day."""
    return scd2_replay(src, snapshot_keys(table), snapshot_columns(table, exclude), run_hour=run_hour)


def current_rows(history: DataFrame, table: str) -> DataFrame:
    """Open versions with key and tracked columns."""
    return scd2_current(history).select(*snapshot_keys(table), *snapshot_columns(table))


def superseded_rows(history: DataFrame) -> DataFrame:
    return scd2_superseded(history)


def rows_as_of(history: DataFrame, table: str, ts: dt.datetime | str) -> DataFrame:
    """The table as it stood at instant ``ts`` (UTC)."""
    return scd2_as_of(history, F.to_timestamp(F.lit(str(ts)))).select(
        *snapshot_keys(table), *snapshot_columns(table)
    )


def state_at(src: DataFrame, table: str, day: dt.date | str) -> DataFrame:
    """Per key, the latest row among rows landed on or before ``day``, tracked columns only."""
    landed = src.filter(F.col(LANDED_COL) <= F.to_date(F.lit(str(day))))
    keys = snapshot_keys(table)
    return latest_per_key(landed, keys).select(*keys, *snapshot_columns(table))


def table_change_feed(src: DataFrame, table: str, day1, day2) -> DataFrame:
    """Inserts, deletes and update images between the states at two landing days.

    Both states are stored first, as they are read for checksums and again where these differ.
    """
    before, after = (materialize(state_at(src, table, day)) for day in (day1, day2))
    return change_feed_by_ranges(before, after, snapshot_keys(table), snapshot_columns(table))


__all__ = [
    "SNAPSHOT_COLUMNS", "SNAPSHOT_TABLES", "SCD_COLUMNS", "snapshot_history", "current_rows",
    "superseded_rows", "rows_as_of", "state_at", "table_change_feed",
]


# ---------------------------------------------------------------- expected results (DuckDB)

def snapshot_history_sql(table: str) -> str:
    return sqlparts.history_sql(table, snapshot_columns(table))


ADDRESS_SNAPSHOT_SQL = snapshot_history_sql("address")
CUSTOMER_SNAPSHOT_SQL = snapshot_history_sql("customer")
CUSTOMERADDRESS_SNAPSHOT_SQL = snapshot_history_sql("customeraddress")
PRODUCT_SNAPSHOT_SQL = snapshot_history_sql("product")
PRODUCTMODEL_SNAPSHOT_SQL = snapshot_history_sql("productmodel")
SALESORDERHEADER_SNAPSHOT_SQL = snapshot_history_sql("salesorderheader")
SALESORDERDETAIL_SNAPSHOT_SQL = snapshot_history_sql("salesorderdetail")

_PRODUCT_COLS = ", ".join(["ProductID", *SNAPSHOT_COLUMNS["product"]])

CURRENT_PRODUCTS_SQL = f"SELECT {_PRODUCT_COLS} FROM ({PRODUCT_SNAPSHOT_SQL}) WHERE dbt_valid_to IS NULL"

SUPERSEDED_VERSIONS_SQL = f"SELECT * FROM ({PRODUCT_SNAPSHOT_SQL}) WHERE dbt_valid_to IS NOT NULL"

SNAPSHOT_AS_OF_SQL = f"""
SELECT {_PRODUCT_COLS} FROM ({PRODUCT_SNAPSHOT_SQL})
WHERE dbt_valid_from <= TIMESTAMP '2024-06-30 12:00:00'
  AND (dbt_valid_to IS NULL OR dbt_valid_to > TIMESTAMP '2024-06-30 12:00:00')
"""


def _state_sql(day: str) -> str:
    ties = "".join(f", {c} DESC NULLS LAST" for c in sqlparts.tiebreak_columns("product"))
    vals = ", ".join(sqlparts.utc(c) + f" AS {c}" if c.endswith("Date") else c for c in SNAPSHOT_COLUMNS["product"])
    return f"""SELECT ProductID, {vals} FROM (
  SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY ModifiedDate DESC NULLS LAST,
                               ingest_date DESC NULLS LAST{ties}) AS _rn
  FROM src_product WHERE ingest_date <= DATE '{day}') WHERE _rn = 1"""


def _change_feed_sql(d1: str, d2: str) -> str:
    cols = SNAPSHOT_COLUMNS["product"]
    differ = " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in cols)
    b_cols = ", ".join(f"b.{c}" for c in cols)
    a_cols = ", ".join(f"a.{c}" for c in cols)
    return f"""
WITH b AS ({_state_sql(d1)}), a AS ({_state_sql(d2)})
SELECT 'insert' AS _change_type, a.ProductID, {a_cols} FROM a WHERE a.ProductID NOT IN (SELECT ProductID FROM b)
UNION ALL
SELECT 'delete', b.ProductID, {b_cols} FROM b WHERE b.ProductID NOT IN (SELECT ProductID FROM a)
UNION ALL
SELECT 'update_preimage', b.ProductID, {b_cols} FROM b JOIN a ON a.ProductID = b.ProductID WHERE {differ}
UNION ALL
SELECT 'update_postimage', a.ProductID, {a_cols} FROM b JOIN a ON a.ProductID = b.ProductID WHERE {differ}
"""


CHANGE_FEED_SQL = _change_feed_sql("2024-12-31", "2025-12-31")
