"""Declared schemas and keys of the eight operational source tables.

Every landed extract row carries the source columns plus ``ingest_date``, the
day its extract file landed. Reads always use these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()
_DATE = T.DateType()
_STR = T.StringType()
_LONG = T.LongType()
_SHORT = T.ShortType()
_MONEY = T.DecimalType(19, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customer": _schema(
        ("CustomerID", _LONG), ("NameStyle", T.BooleanType()), ("Title", _STR), ("FirstName", _STR),
        ("MiddleName", _STR), ("LastName", _STR), ("Suffix", _STR), ("CompanyName", _STR),
        ("SalesPerson", _STR), ("EmailAddress", _STR), ("Phone", _STR), ("PasswordHash", _STR),
        ("PasswordSalt", _STR), ("rowguid", _STR), ("ModifiedDate", _TS), ("ingest_date", _DATE),
    ),
    "address": _schema(
        ("AddressID", _LONG), ("AddressLine1", _STR), ("AddressLine2", _STR), ("City", _STR),
        ("StateProvince", _STR), ("CountryRegion", _STR), ("PostalCode", _STR), ("rowguid", _STR),
        ("ModifiedDate", _TS), ("ingest_date", _DATE),
    ),
    "customeraddress": _schema(
        ("CustomerID", _LONG), ("AddressID", _LONG), ("AddressType", _STR), ("rowguid", _STR),
        ("ModifiedDate", _TS), ("ingest_date", _DATE),
    ),
    "product": _schema(
        ("ProductID", _LONG), ("Name", _STR), ("ProductNumber", _STR), ("Color", _STR),
        ("StandardCost", _MONEY), ("ListPrice", _MONEY), ("Size", _STR), ("Weight", T.DecimalType(8, 2)),
        ("ProductCategoryID", _LONG), ("ProductModelID", _LONG), ("SellStartDate", _TS),
        ("SellEndDate", _TS), ("DiscontinuedDate", _TS), ("ThumbNailPhoto", T.BinaryType()),
        ("ThumbnailPhotoFileName", _STR), ("rowguid", _STR), ("ModifiedDate", _TS), ("ingest_date", _DATE),
    ),
    "productmodel": _schema(
        ("ProductModelID", _LONG), ("Name", _STR), ("CatalogDescription", _STR), ("rowguid", _STR),
        ("ModifiedDate", _TS), ("ingest_date", _DATE),
    ),
    "productcategory": _schema(
        ("ProductCategoryID", _LONG), ("ParentProductCategoryID", _LONG), ("Name", _STR), ("rowguid", _STR),
        ("ModifiedDate", _TS), ("ingest_date", _DATE),
    ),
    "salesorderheader": _schema(
        ("SalesOrderID", _LONG), ("RevisionNumber", _SHORT), ("OrderDate", _TS), ("DueDate", _TS),
        ("ShipDate", _TS), ("Status", _SHORT), ("OnlineOrderFlag", T.BooleanType()),
        ("SalesOrderNumber", _STR), ("PurchaseOrderNumber", _STR), ("AccountNumber", _STR),
        ("CustomerID", _LONG), ("ShipToAddressID", _LONG), ("BillToAddressID", _LONG), ("ShipMethod", _STR),
        ("CreditCardApprovalCode", _STR), ("SubTotal", _MONEY), ("TaxAmt", _MONEY), ("Freight", _MONEY),
        ("TotalDue", _MONEY), ("Comment", _STR), ("rowguid", _STR), ("ModifiedDate", _TS),
        ("ingest_date", _DATE),
    ),
    "salesorderdetail": _schema(
        ("SalesOrderDetailID", _LONG), ("SalesOrderID", _LONG), ("OrderQty", _SHORT), ("ProductID", _LONG),
        ("UnitPrice", _MONEY), ("UnitPriceDiscount", T.DecimalType(5, 4)), ("LineTotal", T.DecimalType(38, 6)),
        ("rowguid", _STR), ("ModifiedDate", _TS), ("ingest_date", _DATE),
    ),
}

# Natural key of each source. The customer-address link is keyed by the pair,
# since one customer may hold several addresses.
SOURCE_KEYS: dict[str, list[str]] = {
    "customer": ["CustomerID"],
    "address": ["AddressID"],
    "customeraddress": ["CustomerID", "AddressID"],
    "product": ["ProductID"],
    "productmodel": ["ProductModelID"],
    "productcategory": ["ProductCategoryID"],
    "salesorderheader": ["SalesOrderID"],
    "salesorderdetail": ["SalesOrderDetailID"],
}

# Load order of the daily ingest: parents before children.
LOAD_ORDER = [
    "customer", "address", "customeraddress", "product", "productmodel",
    "productcategory", "salesorderheader", "salesorderdetail",
]

# Columns the source declares as required (not NULL), per table.
SOURCE_REQUIRED: dict[str, list[str]] = {
    "customer": ["CustomerID", "EmailAddress"],
    "address": ["AddressID", "City", "CountryRegion"],
    "customeraddress": ["CustomerID", "AddressID", "AddressType"],
    "product": ["ProductID", "Name", "StandardCost", "ListPrice"],
    "productmodel": ["ProductModelID", "Name"],
    "productcategory": ["ProductCategoryID", "Name"],
    "salesorderheader": ["SalesOrderID", "OrderDate", "CustomerID", "TotalDue"],
    "salesorderdetail": ["SalesOrderDetailID", "SalesOrderID", "ProductID", "OrderQty"],
}

LANDED_COL = "ingest_date"
CHANGED_COL = "ModifiedDate"


def source_columns(table: str) -> list[str]:
    """Source columns of a table, without the landing day."""
    return [f.name for f in SOURCE_SCHEMAS[table].fields if f.name != LANDED_COL]
