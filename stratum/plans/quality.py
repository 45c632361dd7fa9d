"""Warehouse data tests: uniqueness, completeness, accepted values, freshness,
referential integrity, reconciliation and landing diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.money import round_money
from stratum.operators.checks import (
    check_accepted_values, check_unique, count_nulls, freshness, orphans, row_count, union_all,
)
from stratum.operators.latest import latest_per_key
from stratum.plans import sqlparts
from stratum.plans.gold import SEGMENT_LABELS
from stratum.sources.schemas import LOAD_ORDER, SOURCE_KEYS, SOURCE_REQUIRED

# One row per key is required of these built tables.
UNIQUE_RULES: dict[str, list[str]] = {
    "silver_customer": ["CustomerID"],
    "silver_product": ["ProductID"],
    "silver_salesorder": ["SalesOrderDetailID"],
    "gold_sales_summary": ["order_month"],
    "gold_customer_lifetime_value": ["CustomerID"],
    "gold_product_performance": ["ProductID"],
}

# Required (not NULL) columns of the silver tables.
SILVER_REQUIRED: dict[str, list[str]] = {
    "silver_customer": ["CustomerID", "EmailAddress", "FullName", "ModifiedDate"],
    "silver_product": ["ProductID", "Name", "StandardCost", "ListPrice", "SellStartDate"],
    "silver_salesorder": [
        "SalesOrderID", "CustomerID", "OrderDate", "ProductID", "OrderQty", "UnitPrice", "LineTotal", "TotalDue",
    ],
}

def raw_name(table: str) -> str:
    return f"src_{table}"


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys in each built table that must hold one row per key (empty = pass)."""
    return union_all([check_unique(tables[n], cols, n) for n, cols in UNIQUE_RULES.items() if n in tables])


def check_not_null(sources: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for every declared required column, raw sources and silver tables."""
    parts = [count_nulls(sources[t], SOURCE_REQUIRED[t], raw_name(t)) for t in LOAD_ORDER if t in sources]
    parts += [count_nulls(silver[n], cols, n) for n, cols in SILVER_REQUIRED.items() if n in silver]
    return union_all(parts)


def check_accepted_segments(clv: DataFrame) -> DataFrame:
    """Customers whose segment label is not one of the seven accepted labels (empty = pass)."""
    return check_accepted_values(clv, "customer_segment", SEGMENT_LABELS, ["CustomerID"])


def source_freshness(sources: dict[str, DataFrame], as_of: dt.datetime | str) -> DataFrame:
    """Age in hours of the newest change per source, with pass, warn or error."""
    return union_all([freshness(sources[t], t, as_of) for t in LOAD_ORDER if t in sources])


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, repeats included."""
    return union_all([row_count(df, name) for name, df in tables.items()])


def data_quality_report(
    sources: dict[str, DataFrame],
    built: dict[str, DataFrame],
    as_of: dt.datetime | str,
    layers: list[str] | None = None,
) -> DataFrame:
    """Every declared test as one row: table_name, column_name, test, failures, status.

    ``layers`` limits the report to 'source', 'silver' and/or 'gold' rules.
    """
    layers = layers or ["source", "silver", "gold"]
    parts = []
    if "source" in layers:
        nn = union_all([count_nulls(sources[t], SOURCE_REQUIRED[t], raw_name(t)) for t in LOAD_ORDER if t in sources])
        parts.append(nn.select("table_name", "column_name", F.lit("not_null").alias("test"),
                               F.col("null_count").alias("failures")))
        fresh = source_freshness(sources, as_of)
        parts.append(fresh.select(
            F.concat(F.lit("src_"), F.col("table_name")).alias("table_name"),
            F.lit("ModifiedDate").alias("column_name"),
            F.lit("freshness").alias("test"),
            F.when(F.col("status") == "pass", 0).otherwise(1).cast("bigint").alias("failures"),
            F.col("status").alias("_status"),
        ))
    for layer in ("silver", "gold"):
        if layer not in layers:
            continue
        for name, cols in UNIQUE_RULES.items():
            if name.startswith(layer) and name in built:
                dupes = check_unique(built[name], cols, name).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(dupes.select(F.lit(name).alias("table_name"), F.lit("|".join(cols)).alias("column_name"),
                                          F.lit("unique").alias("test"), "failures"))
        if layer == "silver":
            silver = {n: built[n] for n in SILVER_REQUIRED if n in built}
            if silver:
                nn = union_all([count_nulls(silver[n], SILVER_REQUIRED[n], n) for n in silver])
                parts.append(nn.select("table_name", "column_name", F.lit("not_null").alias("test"),
                                       F.col("null_count").alias("failures")))
        if layer == "gold" and "gold_customer_lifetime_value" in built:
            bad = check_accepted_segments(built["gold_customer_lifetime_value"]).agg(
                F.count(F.lit(1)).alias("failures"))
            parts.append(bad.select(F.lit("gold_customer_lifetime_value").alias("table_name"),
                                    F.lit("customer_segment").alias("column_name"),
                                    F.lit("accepted_values").alias("test"), "failures"))
    report = union_all([p if "_status" in p.columns else p.withColumn("_status", F.lit(None).cast("string"))
                        for p in parts])
    return report.select(
        "table_name", "column_name", "test", F.col("failures").cast("bigint").alias("failures"),
        F.coalesce(F.col("_status"), F.when(F.col("failures") == 0, "pass").otherwise("fail")).alias("status"),
    )


# Silver columns the reconciliation reads.
RECONCILIATION_INPUT = ["SalesOrderID", "SubTotal", "LineTotal"]

# Child reference -> parent key, per relation.
RELATIONS = [
    ("line_order", "salesorderdetail", "SalesOrderID", "salesorderheader", "SalesOrderID"),
    ("line_product", "salesorderdetail", "ProductID", "product", "ProductID"),
    ("order_customer", "salesorderheader", "CustomerID", "customer", "CustomerID"),
    ("order_ship_address", "salesorderheader", "ShipToAddressID", "address", "AddressID"),
    ("order_bill_address", "salesorderheader", "BillToAddressID", "address", "AddressID"),
    ("link_customer", "customeraddress", "CustomerID", "customer", "CustomerID"),
    ("link_address", "customeraddress", "AddressID", "address", "AddressID"),
    ("product_model", "product", "ProductModelID", "productmodel", "ProductModelID"),
    ("product_category", "product", "ProductCategoryID", "productcategory", "ProductCategoryID"),
]


def referential_integrity_check(sources: dict[str, DataFrame]) -> DataFrame:
    """Orphan references per relation over the latest row of each key.

    A child's reference is read from its latest row, deduplicated on just the
    key, the reference and the version columns; a parent key exists if any
    row of it exists, so the parent side is a distinct key list (a hash
    aggregate), not a window.
    """
    parts = []
    for rel, child, ref, parent, key in RELATIONS:
        keys = SOURCE_KEYS[child]
        narrow = sources[child].select(*dict.fromkeys([*keys, ref, "ModifiedDate", "ingest_date"]))
        parts.append(orphans(latest_per_key(narrow, keys), ref, sources[parent].select(key).distinct(), key, rel))
    return union_all(parts)


def order_total_reconciliation(sales: DataFrame) -> DataFrame:
    """Orders whose SubTotal differs from the sum of their line totals (rounded to 4 places)."""
    per_order = sales.groupBy("SalesOrderID", "SubTotal").agg(F.sum("LineTotal").alias("_line_sum"))
    line_sum = round_money("_line_sum", 4)
    return (
        per_order.select("SalesOrderID", F.col("SubTotal").alias("sub_total"), line_sum.alias("line_sum"))
        .filter(F.col("sub_total") != F.col("line_sum"))
        .withColumn("difference", (F.col("sub_total") - F.col("line_sum")).cast("decimal(38,4)"))
    )


def late_arrival_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and landing day: rows, rows landing more than a day after their change, worst delay."""
    parts = []
    for t in LOAD_ORDER:
        if t not in sources:
            continue
        gap = F.datediff(F.col("ingest_date"), F.to_date("ModifiedDate"))
        parts.append(
            sources[t].groupBy("ingest_date").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(gap > 1).alias("late_rows"),
                F.max(F.when(gap > 1, gap)).alias("max_delay_days"),
                F.count_if(F.col("ModifiedDate").isNull()).alias("undated_rows"),
            ).select(F.lit(t).alias("table_name"), "ingest_date", "rows", "late_rows", "max_delay_days",
                     "undated_rows")
        )
    return union_all(parts)


def duplicate_extract_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source: rows, exact repeats, rows landed again on another day, keys and multi-version keys.

    Rows are grouped once by every column except the landing day, counting
    rows and distinct landing days per group: distinct rows are the sum of
    those day counts and distinct rows ignoring the day are the groups. A
    single distinct aggregate is planned with one shuffle on the grouping
    columns. Keys and their versions take one more aggregate per table.
    """
    parts = []
    for t in LOAD_ORDER:
        if t not in sources:
            continue
        df = sources[t]
        no_day = [c for c in df.columns if c != "ingest_date"]
        rows = df.groupBy(*no_day).agg(
            F.count(F.lit(1)).alias("n"),
            F.countDistinct(F.struct("ingest_date")).alias("days"),
        ).agg(
            F.sum("n").alias("rows"),
            F.sum("days").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_undated"),
        )
        versions = df.groupBy(*SOURCE_KEYS[t]).agg(
            F.countDistinct(F.struct("ModifiedDate")).alias("v")
        ).agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("v") > 1).alias("multi_version_keys"))
        parts.append(rows.select(
            F.lit(t).alias("table_name"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            F.col("distinct_undated").cast("bigint").alias("distinct_undated"),
            F.lit(None).cast("bigint").alias("keys"),
            F.lit(None).cast("bigint").alias("multi_version_keys"),
        ))
        parts.append(versions.select(
            F.lit(t).alias("table_name"),
            *[F.lit(None).cast("bigint").alias(c) for c in ("rows", "distinct_rows", "distinct_undated")],
            F.col("keys").cast("bigint"), F.col("multi_version_keys").cast("bigint"),
        ))
    wide = union_all(parts).groupBy("table_name").agg(
        *[F.max(c).alias(c) for c in ("rows", "distinct_rows", "distinct_undated", "keys", "multi_version_keys")]
    )
    return wide.select(
        "table_name",
        "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("distinct_undated")).alias("relanded"),
        "keys",
        "multi_version_keys",
    )


# ---------------------------------------------------------------- expected results (DuckDB)

_BUILT_SQL = {
    "silver_customer": sqlparts.SILVER_CUSTOMER_SQL,
    "silver_product": sqlparts.SILVER_PRODUCT_SQL,
    "silver_salesorder": sqlparts.SILVER_SALESORDER_SQL,
}


def _unique_sql() -> str:
    from stratum.plans import gold

    built = dict(_BUILT_SQL, gold_sales_summary=gold.GOLD_SALES_SUMMARY_SQL,
                 gold_customer_lifetime_value=gold.GOLD_CUSTOMER_LIFETIME_VALUE_SQL,
                 gold_product_performance=gold.GOLD_PRODUCT_PERFORMANCE_SQL)
    parts = []
    for name, cols in UNIQUE_RULES.items():
        key = cols[0]
        parts.append(f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS row_count "
                     f"FROM ({built[name]}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_KEYS_SQL = _unique_sql()


def _not_null_sql() -> str:
    parts = []
    for t in LOAD_ORDER:
        for c in SOURCE_REQUIRED[t]:
            parts.append(f"SELECT 'src_{t}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM src_{t}")
    for name, cols in SILVER_REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{name}', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM ({_BUILT_SQL[name]})")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()


def _accepted_sql() -> str:
    from stratum.plans import gold

    labels = ", ".join(f"'{label}'" for label in SEGMENT_LABELS)
    return (f"SELECT CustomerID, customer_segment FROM ({gold.GOLD_CUSTOMER_LIFETIME_VALUE_SQL}) "
            f"WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ({labels})")


CHECK_ACCEPTED_SEGMENTS_SQL = _accepted_sql()


def _freshness_sql(as_of: str = "2026-01-01 00:00:00") -> str:
    parts = []
    for t in LOAD_ORDER:
        parts.append(f"""SELECT '{t}' AS table_name, m AS max_modified,
  (epoch_us(TIMESTAMP '{as_of}') - epoch_us(m)) / 3600000000.0 AS age_hours,
  CASE WHEN m IS NULL THEN 'error'
       WHEN (epoch_us(TIMESTAMP '{as_of}') - epoch_us(m)) / 3600000000.0 > 48 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '{as_of}') - epoch_us(m)) / 3600000000.0 > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max({sqlparts.utc('ModifiedDate')}) AS m FROM src_{t})""")
    return "\nUNION ALL\n".join(parts)


SOURCE_FRESHNESS_SQL = _freshness_sql()

_LATEST = {t: sqlparts.latest_sql(t) for t in LOAD_ORDER}


def _integrity_sql() -> str:
    parts = []
    for rel, child, ref, parent, key in RELATIONS:
        parts.append(f"SELECT '{rel}' AS relation, count(*) AS orphan_count "
                     f"FROM ({sqlparts.latest_sql(child, [ref])}) c "
                     f"WHERE c.{ref} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM ({_LATEST[parent]}) p WHERE p.{key} = c.{ref})")
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_INTEGRITY_CHECK_SQL = _integrity_sql()

ORDER_TOTAL_RECONCILIATION_SQL = f"""
SELECT SalesOrderID, sub_total, line_sum, CAST(sub_total - line_sum AS DECIMAL(38,4)) AS difference
FROM (SELECT SalesOrderID, SubTotal AS sub_total, CAST(round(sum(LineTotal), 4) AS DECIMAL(38,4)) AS line_sum
      FROM ({sqlparts.silver_salesorder_sql(RECONCILIATION_INPUT)}) GROUP BY SalesOrderID, SubTotal)
WHERE sub_total <> line_sum
"""


def _late_sql() -> str:
    gap = f"date_diff('day', {sqlparts.utc_date('ModifiedDate')}, ingest_date)"
    parts = [f"""SELECT '{t}' AS table_name, ingest_date, count(*) AS rows,
  count(*) FILTER (WHERE {gap} > 1) AS late_rows,
  CAST(max(CASE WHEN {gap} > 1 THEN {gap} END) AS INTEGER) AS max_delay_days,
  count(*) FILTER (WHERE ModifiedDate IS NULL) AS undated_rows
FROM src_{t} GROUP BY ingest_date""" for t in LOAD_ORDER]
    return "\nUNION ALL\n".join(parts)


LATE_ARRIVAL_REPORT_SQL = _late_sql()


def _duplicates_sql() -> str:
    from stratum.sources.schemas import SOURCE_SCHEMAS

    parts = []
    for t in LOAD_ORDER:
        cols = [f.name for f in SOURCE_SCHEMAS[t].fields]
        no_day = ", ".join(c for c in cols if c != "ingest_date")
        keys = ", ".join(SOURCE_KEYS[t])
        parts.append(f"""SELECT '{t}' AS table_name, r AS rows, r - d AS exact_repeats, r - u - (r - d) AS relanded,
  k AS keys, mv AS multi_version_keys
FROM (SELECT (SELECT count(*) FROM src_{t}) AS r,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM src_{t})) AS d,
             (SELECT count(*) FROM (SELECT DISTINCT {no_day} FROM src_{t})) AS u,
             (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM src_{t})) AS k,
             (SELECT count(*) FROM (SELECT {keys} FROM src_{t} GROUP BY {keys}
                HAVING count(DISTINCT ModifiedDate) + max(CASE WHEN ModifiedDate IS NULL THEN 1 ELSE 0 END) > 1))
               AS mv)""")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_EXTRACT_REPORT_SQL = _duplicates_sql()


def _row_count_sql() -> str:
    from stratum.plans import gold, marts

    built = dict(_BUILT_SQL, gold_sales_summary=gold.GOLD_SALES_SUMMARY_SQL,
                 gold_customer_lifetime_value=gold.GOLD_CUSTOMER_LIFETIME_VALUE_SQL,
                 gold_product_performance=gold.GOLD_PRODUCT_PERFORMANCE_SQL,
                 dim_customer=marts.DIM_CUSTOMER_SQL, dim_product=marts.DIM_PRODUCT_SQL)
    parts = [f"SELECT 'src_{t}' AS table_name, count(*) AS row_count FROM src_{t}" for t in LOAD_ORDER]
    parts += [f"SELECT '{n}', count(*) FROM ({sql})" for n, sql in built.items()]
    return "\nUNION ALL\n".join(parts)


ROW_COUNT_AUDIT_SQL = _row_count_sql()
