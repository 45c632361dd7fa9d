"""The tests declared for the bronze views, gold tables and marts."""

from __future__ import annotations

from stratum.operators.rules import Rules
from stratum.plans.gold import SEGMENT_LABELS

DECLARED_TESTS: dict[str, Rules] = {
    "bronze_customer": Rules(["CustomerID", "EmailAddress", "_loaded_at"], ["CustomerID"]),
    "bronze_product": Rules(["ProductID", "Name", "_loaded_at"], ["ProductID"]),
    "bronze_salesorderheader": Rules(["SalesOrderID", "CustomerID", "OrderDate", "_loaded_at"], ["SalesOrderID"]),
    "bronze_salesorderdetail": Rules(["SalesOrderDetailID", "SalesOrderID", "_loaded_at"], ["SalesOrderDetailID"]),
    "bronze_address": Rules(["AddressID", "_loaded_at"], ["AddressID"]),
    "bronze_customeraddress": Rules(["CustomerID", "AddressID", "_loaded_at"]),
    "bronze_productmodel": Rules(["ProductModelID", "_loaded_at"], ["ProductModelID"]),
    "gold_sales_summary": Rules(
        ["order_month", "order_year", "order_month_num", "total_orders", "unique_customers", "total_units_sold", "total_revenue"],
        ["order_month"]),
    "gold_customer_lifetime_value": Rules(
        ["CustomerID", "FullName", "order_count", "total_revenue", "customer_segment"], ["CustomerID"],
        {"customer_segment": SEGMENT_LABELS}),
    "gold_product_performance": Rules(["ProductID", "product_name"], ["ProductID"]),
    "dim_customer": Rules(["customer_sk", "CustomerID", "AddressID"], ["customer_sk"]),
    "dim_product": Rules(["product_sk", "product_name", "SellStartDate"], ["product_sk"]),
    "fact_sales": Rules(
        ["SalesOrderDetailID", "SalesOrderID", "OrderQty", "ProductID", "UnitPrice", "LineTotal", "Name", "ProductNumber",
         "StandardCost", "ListPrice", "SellStartDate", "OrderDate", "CustomerID", "SubTotal", "TaxAmt", "Freight", "TotalDue"],
        ["SalesOrderDetailID"]),
}
