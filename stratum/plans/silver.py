"""Silver layer: one cleaned, typed row per natural key, rebuilt whole each run.

Each model picks the latest version of every key first and applies NULL
filters afterwards, so a key whose newest version lacks a required value is
dropped rather than falling back to an older version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.keys import run_timestamp
from stratum.functions.text import blank_to_null, join_present, trim_lower, trim_spaces
from stratum.operators.clean import require_not_null
from stratum.operators.latest import latest_per_key
from stratum.plans import sqlparts


def _loaded_at(loaded_at) -> Column:
    return run_timestamp(loaded_at).alias("_loaded_at")


# Source columns the customer and product models read: the password columns
# and the product photo are never loaded, not even to settle ties.
CUSTOMER_SOURCE_COLUMNS = [
    "CustomerID", "NameStyle", "Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName",
    "SalesPerson", "EmailAddress", "Phone", "ModifiedDate", "ingest_date",
]
PRODUCT_SOURCE_COLUMNS = [
    "ProductID", "Name", "ProductNumber", "Color", "StandardCost", "ListPrice", "Size", "Weight",
    "ProductCategoryID", "ProductModelID", "SellStartDate", "SellEndDate", "DiscontinuedDate", "ModifiedDate",
    "ingest_date",
]


def silver_customer(customer: DataFrame, loaded_at=None) -> DataFrame:
    """Latest customer row, trimmed text, lower-case e-mail and a display FullName.

    Blank name parts stay ''. FullName joins the non-blank trimmed first, middle
    and last names with one space, '' when none are present.
    """
    source = customer.select(*CUSTOMER_SOURCE_COLUMNS)
    latest = require_not_null(latest_per_key(source, ["CustomerID"]), ["CustomerID"])
    trimmed = ["Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName", "SalesPerson"]
    return latest.select(
        "CustomerID",
        F.col("NameStyle").cast("boolean").alias("NameStyle"),
        *[trim_spaces(c).alias(c) for c in trimmed],
        trim_lower("EmailAddress").alias("EmailAddress"),
        trim_spaces("Phone").alias("Phone"),
        join_present(" ", "FirstName", "MiddleName", "LastName").alias("FullName"),
        F.col("ModifiedDate").cast("timestamp").alias("ModifiedDate"),
        _loaded_at(loaded_at),
    )


def silver_product(product: DataFrame, loaded_at=None) -> DataFrame:
    """Latest product row with a name; blank colour and size become NULL; typed prices and dates."""
    source = product.select(*PRODUCT_SOURCE_COLUMNS)
    latest = require_not_null(latest_per_key(source, ["ProductID"]), ["ProductID", "Name"])
    return latest.select(
        "ProductID",
        trim_spaces("Name").alias("Name"),
        trim_spaces("ProductNumber").alias("ProductNumber"),
        blank_to_null("Color").alias("Color"),
        F.col("StandardCost").cast("decimal(19,4)").alias("StandardCost"),
        F.col("ListPrice").cast("decimal(19,4)").alias("ListPrice"),
        blank_to_null("Size").alias("Size"),
        F.col("Weight").cast("decimal(8,2)").alias("Weight"),
        "ProductCategoryID",
        "ProductModelID",
        F.to_date("SellStartDate").alias("SellStartDate"),
        F.to_date("SellEndDate").alias("SellEndDate"),
        F.to_date("DiscontinuedDate").alias("DiscontinuedDate"),
        F.col("ModifiedDate").cast("timestamp").alias("ModifiedDate"),
        _loaded_at(loaded_at),
    )


def _header_exprs() -> dict[str, Column]:
    """Cleaned and typed header columns, by output name."""
    return {
        "RevisionNumber": F.col("RevisionNumber").cast("int"),
        "OrderDate": F.to_date("OrderDate"),
        "DueDate": F.to_date("DueDate"),
        "ShipDate": F.to_date("ShipDate"),
        "Status": F.col("Status").cast("tinyint"),
        "OnlineOrderFlag": F.col("OnlineOrderFlag").cast("boolean"),
        "SalesOrderNumber": trim_spaces("SalesOrderNumber"),
        "PurchaseOrderNumber": blank_to_null("PurchaseOrderNumber"),
        "AccountNumber": blank_to_null("AccountNumber"),
        "CustomerID": F.col("CustomerID"),
        "ShipToAddressID": F.col("ShipToAddressID"),
        "BillToAddressID": F.col("BillToAddressID"),
        "ShipMethod": trim_spaces("ShipMethod"),
        "SubTotal": F.col("SubTotal").cast("decimal(19,4)"),
        "TaxAmt": F.col("TaxAmt").cast("decimal(19,4)"),
        "Freight": F.col("Freight").cast("decimal(19,4)"),
        "TotalDue": F.col("TotalDue").cast("decimal(19,4)"),
        "Comment": blank_to_null("Comment"),
        "ModifiedDate": F.col("ModifiedDate").cast("timestamp"),
    }


def _line_exprs() -> dict[str, Column]:
    """Typed order-line columns, by output name; LineTotal is kept as the source computed it."""
    return {
        "OrderQty": F.col("OrderQty").cast("int"),
        "ProductID": F.col("ProductID"),
        "UnitPrice": F.col("UnitPrice").cast("decimal(19,4)"),
        "UnitPriceDiscount": F.col("UnitPriceDiscount").cast("decimal(5,4)"),
        "LineTotal": F.col("LineTotal").cast("decimal(38,6)"),
    }


HEADER_COLUMNS = [
    "RevisionNumber", "OrderDate", "DueDate", "ShipDate", "Status", "OnlineOrderFlag", "SalesOrderNumber",
    "PurchaseOrderNumber", "AccountNumber", "CustomerID", "ShipToAddressID", "BillToAddressID", "ShipMethod",
    "SubTotal", "TaxAmt", "Freight", "TotalDue", "Comment", "ModifiedDate",
]
LINE_COLUMNS = ["OrderQty", "ProductID", "UnitPrice", "UnitPriceDiscount", "LineTotal"]


def header_source_columns(columns) -> list[str]:
    """Header source columns needed for the given silver columns (key, customer, change and landing always)."""
    wanted = set(columns) | {"CustomerID"}
    return ["SalesOrderID", *[c for c in HEADER_COLUMNS if c in wanted and c != "ModifiedDate"],
            "ModifiedDate", "ingest_date"]


def line_source_columns(columns) -> list[str]:
    wanted = set(columns)
    return ["SalesOrderDetailID", "SalesOrderID", *[c for c in LINE_COLUMNS if c in wanted],
            "ModifiedDate", "ingest_date"]


def silver_order_headers(header: DataFrame, columns=None) -> DataFrame:
    """Latest header per order with a known customer, cleaned and typed.

    Only the columns asked for (all by default) are read, so the latest-row
    window, which orders by every column it sees, does not force a full scan.
    """
    cols = [c for c in HEADER_COLUMNS if columns is None or c in columns or c == "CustomerID"]
    source = header.select(*header_source_columns(cols))
    latest = require_not_null(latest_per_key(source, ["SalesOrderID"]), ["SalesOrderID", "CustomerID"])
    exprs = _header_exprs()
    return latest.select("SalesOrderID", *[exprs[c].alias(c) for c in cols])


def silver_order_lines(detail: DataFrame, columns=None) -> DataFrame:
    """Latest version of each order line, typed (only the columns asked for)."""
    cols = [c for c in LINE_COLUMNS if columns is None or c in columns]
    source = detail.select(*line_source_columns(cols))
    latest = require_not_null(latest_per_key(source, ["SalesOrderDetailID"]), ["SalesOrderDetailID"])
    exprs = _line_exprs()
    return latest.select("SalesOrderDetailID", "SalesOrderID", *[exprs[c].alias(c) for c in cols])


SILVER_SALESORDER_COLUMNS = [
    "SalesOrderDetailID", "SalesOrderID", "SalesOrderNumber", "CustomerID", "OrderDate", "DueDate",
    "ShipDate", "Status", "OnlineOrderFlag", "PurchaseOrderNumber", "AccountNumber", "ShipToAddressID",
    "BillToAddressID", "ShipMethod", "SubTotal", "TaxAmt", "Freight", "TotalDue", "Comment", "ProductID",
    "OrderQty", "UnitPrice", "UnitPriceDiscount", "LineTotal", "ModifiedDate", "_loaded_at",
]


def silver_salesorder(header: DataFrame, detail: DataFrame, loaded_at=None, columns=None) -> DataFrame:
    """One row per current order line joined to the current header of its order.

    Inner join: lines of unknown orders and orders without lines drop out.
    Header values repeat on every line of the order. ``columns`` limits the
    output (and what is read) to a subset of the silver columns, for models
    that need only a few; rows and values are those of the full table.
    """
    out = [c for c in SILVER_SALESORDER_COLUMNS if columns is None or c in columns]
    header_cols = [c for c in out if c in HEADER_COLUMNS]
    line_cols = [c for c in out if c in LINE_COLUMNS]
    headers = silver_order_headers(header, header_cols)
    lines = silver_order_lines(detail, line_cols)
    joined = lines.join(headers, "SalesOrderID", "inner")
    return joined.withColumn("_loaded_at", run_timestamp(loaded_at)).select(*out)


# Expected results in DuckDB over the source views (used by the tests).
SILVER_CUSTOMER_SQL = sqlparts.SILVER_CUSTOMER_SQL
SILVER_PRODUCT_SQL = sqlparts.SILVER_PRODUCT_SQL
SILVER_SALESORDER_SQL = sqlparts.silver_salesorder_sql()
