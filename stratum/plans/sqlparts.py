"""Shared pieces of the DuckDB statements that state what the warehouse queries return.

The statements read the landed source tables as views named ``src_<table>``.
They are written independently of the Spark plans (windows and joins in
plain SQL) and serve as the expected results in tests. Money is handled as
exact decimals; means of decimals are rounded half away from zero with
integer arithmetic, because DuckDB's decimal division yields doubles.
"""

from __future__ import annotations

from stratum.sources.schemas import CHANGED_COL, LANDED_COL, SOURCE_KEYS, SOURCE_SCHEMAS

RUN_TS_SQL = "TIMESTAMP '2026-01-01 02:00:00'"


def tiebreak_columns(table: str) -> list[str]:
    keys = set(SOURCE_KEYS[table])
    return [f.name for f in SOURCE_SCHEMAS[table].fields
            if f.name not in keys and f.name not in (CHANGED_COL, LANDED_COL, "rowguid")]


def latest_sql(table: str, columns: list[str] | None = None) -> str:
    """SELECT of the latest row per key of ``src_<table>``: newest change, NULL dates last, later landing, greatest values.

    With ``columns``, only those source columns (plus key, change and landing
    columns) are read, and ties are settled on them.
    """
    keys = ", ".join(SOURCE_KEYS[table])
    ties_on = tiebreak_columns(table) if columns is None else [c for c in tiebreak_columns(table) if c in columns]
    ties = "".join(f", {c} DESC NULLS LAST" for c in ties_on)
    source = f"src_{table}"
    if columns is not None:
        keep = [f.name for f in SOURCE_SCHEMAS[table].fields
                if f.name in columns or f.name in SOURCE_KEYS[table] or f.name in (CHANGED_COL, LANDED_COL)]
        source = f"(SELECT {', '.join(keep)} FROM src_{table})"
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
        f"ORDER BY {CHANGED_COL} DESC NULLS LAST, {LANDED_COL} DESC NULLS LAST{ties}) AS _rn "
        f"FROM {source}) WHERE _rn = 1"
    )


def utc(col: str) -> str:
    """A timestamp with time zone as a plain UTC timestamp."""
    return f"({col} AT TIME ZONE 'UTC')"


def utc_date(col: str) -> str:
    return f"CAST({col} AT TIME ZONE 'UTC' AS DATE)"


def trim_sql(col: str) -> str:
    return f"trim({col}, ' ')"


def blank_null_sql(col: str) -> str:
    return f"nullif(trim({col}, ' '), '')"


def round2(expr: str, places: int = 2) -> str:
    return f"CAST(round({expr}, {places}) AS DECIMAL(38,{places}))"


def mean_round_sql(total: str, count: str, scale: int = 4, places: int = 2) -> str:
    """round(total / count, places), half away from zero, for a decimal ``total`` with ``scale`` places."""
    units = f"CAST(({total}) * {10 ** scale} AS HUGEINT)"
    step = 10 ** (scale - places)
    n = f"CAST(({count}) AS HUGEINT)"
    num = f"(2 * abs({units}) + {n} * {step})"
    q = f"sign({units}) * ({num} // (2 * {n} * {step}))"
    return f"CASE WHEN ({count}) = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) / {10 ** places} AS DECIMAL(38,{places})) END"


_HEADER_SQL_EXPRS = {
    "OrderDate": utc_date("OrderDate"), "DueDate": utc_date("DueDate"), "ShipDate": utc_date("ShipDate"),
    "Status": "CAST(Status AS TINYINT)", "OnlineOrderFlag": "OnlineOrderFlag",
    "SalesOrderNumber": trim_sql("SalesOrderNumber"), "PurchaseOrderNumber": blank_null_sql("PurchaseOrderNumber"),
    "AccountNumber": blank_null_sql("AccountNumber"), "CustomerID": "CustomerID",
    "ShipToAddressID": "ShipToAddressID", "BillToAddressID": "BillToAddressID", "ShipMethod": trim_sql("ShipMethod"),
    "SubTotal": "SubTotal", "TaxAmt": "TaxAmt", "Freight": "Freight", "TotalDue": "TotalDue",
    "Comment": blank_null_sql("Comment"), "ModifiedDate": utc("ModifiedDate"),
}
_LINE_SQL_EXPRS = {
    "ProductID": "ProductID", "OrderQty": "CAST(OrderQty AS INTEGER)", "UnitPrice": "UnitPrice",
    "UnitPriceDiscount": "UnitPriceDiscount", "LineTotal": "LineTotal",
}
_SALES_ORDER = [
    "SalesOrderDetailID", "SalesOrderID", "SalesOrderNumber", "CustomerID", "OrderDate", "DueDate",
    "ShipDate", "Status", "OnlineOrderFlag", "PurchaseOrderNumber", "AccountNumber", "ShipToAddressID",
    "BillToAddressID", "ShipMethod", "SubTotal", "TaxAmt", "Freight", "TotalDue", "Comment", "ProductID",
    "OrderQty", "UnitPrice", "UnitPriceDiscount", "LineTotal", "ModifiedDate", "_loaded_at",
]


def silver_salesorder_sql(columns: list[str] | None = None) -> str:
    """The silver order lines (all columns, or the listed ones) as a DuckDB statement."""
    out = [c for c in _SALES_ORDER if columns is None or c in columns]
    h_cols = [c for c in _HEADER_SQL_EXPRS if c in out or c == "CustomerID"]
    l_cols = [c for c in _LINE_SQL_EXPRS if c in out]
    header = (f"SELECT SalesOrderID, {', '.join(f'{_HEADER_SQL_EXPRS[c]} AS {c}' for c in h_cols)} "
              f"FROM ({latest_sql('salesorderheader', h_cols)}) WHERE CustomerID IS NOT NULL")
    line_list = "".join(f", {_LINE_SQL_EXPRS[c]} AS {c}" for c in l_cols)
    lines = f"SELECT SalesOrderDetailID, SalesOrderID{line_list} FROM ({latest_sql('salesorderdetail', ['SalesOrderID', *l_cols])})"
    pick = {c: f"h.{c}" for c in h_cols}
    pick.update({c: f"d.{c}" for c in l_cols})
    pick.update({"SalesOrderDetailID": "d.SalesOrderDetailID", "SalesOrderID": "d.SalesOrderID",
                 "_loaded_at": f"{RUN_TS_SQL} AS _loaded_at"})
    select = ", ".join(pick[c] for c in out)
    return f"SELECT {select} FROM ({lines}) d JOIN ({header}) h ON d.SalesOrderID = h.SalesOrderID"


SILVER_SALESORDER_SQL = silver_salesorder_sql()

SILVER_CUSTOMER_SQL = f"""
SELECT CustomerID, NameStyle, {trim_sql('Title')} AS Title, {trim_sql('FirstName')} AS FirstName,
       {trim_sql('MiddleName')} AS MiddleName, {trim_sql('LastName')} AS LastName, {trim_sql('Suffix')} AS Suffix,
       {trim_sql('CompanyName')} AS CompanyName, {trim_sql('SalesPerson')} AS SalesPerson,
       lower({trim_sql('EmailAddress')}) AS EmailAddress, {trim_sql('Phone')} AS Phone,
       concat_ws(' ', {blank_null_sql('FirstName')}, {blank_null_sql('MiddleName')}, {blank_null_sql('LastName')})
           AS FullName,
       {utc('ModifiedDate')} AS ModifiedDate, {RUN_TS_SQL} AS _loaded_at
FROM ({latest_sql('customer', ['NameStyle', 'Title', 'FirstName', 'MiddleName', 'LastName', 'Suffix',
                                 'CompanyName', 'SalesPerson', 'EmailAddress', 'Phone'])})
"""

SILVER_PRODUCT_SQL = f"""
SELECT ProductID, {trim_sql('Name')} AS Name, {trim_sql('ProductNumber')} AS ProductNumber,
       {blank_null_sql('Color')} AS Color, StandardCost, ListPrice, {blank_null_sql('Size')} AS Size, Weight,
       ProductCategoryID, ProductModelID, {utc_date('SellStartDate')} AS SellStartDate,
       {utc_date('SellEndDate')} AS SellEndDate, {utc_date('DiscontinuedDate')} AS DiscontinuedDate,
       {utc('ModifiedDate')} AS ModifiedDate, {RUN_TS_SQL} AS _loaded_at
FROM ({latest_sql('product', ['Name', 'ProductNumber', 'Color', 'StandardCost', 'ListPrice', 'Size', 'Weight',
                               'ProductCategoryID', 'ProductModelID', 'SellStartDate', 'SellEndDate',
                               'DiscontinuedDate'])}) WHERE Name IS NOT NULL
"""


def history_sql(table: str, compared: list[str], run_hour: int = 2) -> str:
    """Type-2 history from one snapshot run per landing day, by joining each day to all earlier rows."""
    keys = SOURCE_KEYS[table]
    k = ", ".join(keys)
    kq = " AND ".join(f"a.{c} = b.{c}" for c in keys)
    vals = ", ".join(compared)
    ties = "".join(f", b.{c} DESC NULLS LAST" for c in compared)
    changed = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in compared)
    lags = ", ".join(f"lag({c}) OVER (PARTITION BY {k} ORDER BY run_day) AS prev_{c}" for c in compared)
    key_str = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in keys)
    types = {f.name: f.dataType.typeName() for f in SOURCE_SCHEMAS[table].fields}
    out_vals = ", ".join(utc(c) + f" AS {c}" if types[c] == "timestamp" else c for c in compared)
    return f"""
WITH days AS (SELECT DISTINCT {k}, ingest_date AS run_day FROM src_{table}),
state AS (
  SELECT * FROM (
    SELECT a.run_day, b.*, row_number() OVER (PARTITION BY {", ".join("a." + c for c in keys)}, a.run_day
        ORDER BY b.ModifiedDate DESC NULLS LAST, b.ingest_date DESC NULLS LAST{ties}) AS _rn
    FROM days a JOIN src_{table} b ON {kq} AND b.ingest_date <= a.run_day) WHERE _rn = 1),
flagged AS (SELECT {k}, {vals}, run_day, {lags}, row_number() OVER (PARTITION BY {k} ORDER BY run_day) AS _n
            FROM state),
versions AS (SELECT {k}, {vals}, CAST(run_day AS TIMESTAMP) + INTERVAL {run_hour} HOUR AS dbt_valid_from
             FROM flagged WHERE _n = 1 OR {changed})
SELECT {k}, {out_vals},
       md5({key_str} || '|' || strftime(dbt_valid_from, '%Y-%m-%d %H:%M:%S')) AS dbt_scd_id,
       dbt_valid_from AS dbt_updated_at, dbt_valid_from,
       lead(dbt_valid_from) OVER (PARTITION BY {k} ORDER BY dbt_valid_from) AS dbt_valid_to
FROM versions
"""
