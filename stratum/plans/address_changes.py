"""How often customers changed the addresses that their orders ship to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.plans import snapshots


def customer_address_history_report(links: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per customer: changes of the ship-to addresses, the instant of the latest one, and addresses now.

    ``links`` and ``addresses`` are type-2 histories. An address ships to a customer while a version of their
    link says so and a version of the address is valid. Such stretches begin with +1 and end with -1; what is left
    of an address version's sum at an instant changed then. The first change of a customer only opens the set.
    """
    start, end = F.greatest("dbt_valid_from", "from"), F.least("dbt_valid_to", "to")  # an open end is NULL and loses
    versions = addresses.select("AddressID", F.col("dbt_valid_from").alias("from"), F.col("dbt_valid_to").alias("to"))
    shipping = (links.where(F.lower(F.trim("AddressType")) == "shipping").join(versions, "AddressID")
                .select("CustomerID", "AddressID", "from", start.alias("start"), end.alias("end")).where("end is null or start < end"))
    events = shipping.select("CustomerID", "AddressID", "from", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))))
    # Stretches without an end keep an event without an instant, which counts the present addresses.
    steps = events.groupBy("CustomerID", "AddressID", "from", "at").agg(F.sum("step").alias("step")).where("step <> 0")
    found = steps.groupBy("CustomerID").agg(
        (F.count_distinct("at") - 1).alias("changes"), F.max("at").alias("latest"), (-F.sum(F.when(F.col("at").isNull(), F.col("step")))).alias("now"))
    return links.select("CustomerID").distinct().join(found, "CustomerID", "left").select(
        "CustomerID", F.coalesce("changes", F.lit(0)).alias("address_changes"), F.when(F.col("changes") > 0, F.col("latest")).alias("last_changed_at"),
        F.coalesce("now", F.lit(0)).cast("bigint").alias("current_addresses"))


# Expected results in DuckDB: the whole set of addresses before and at every instant at which anything changed.
CUSTOMER_ADDRESS_HISTORY_REPORT_SQL = f"""
WITH l AS ({snapshots.CUSTOMERADDRESS_SNAPSHOT_SQL}), a AS ({snapshots.ADDRESS_SNAPSHOT_SQL}),
t AS (SELECT dbt_valid_from AS t FROM l UNION SELECT dbt_valid_from FROM a),
s AS (SELECT l.CustomerID, t, list(concat_ws('|', a.AddressID, coalesce(AddressLine1, '~'), coalesce(AddressLine2, '~'), coalesce(City, '~'),
    coalesce(StateProvince, '~'), coalesce(CountryRegion, '~'), coalesce(PostalCode, '~')) ORDER BY a.AddressID) AS held
  FROM l JOIN a ON l.AddressID = a.AddressID AND lower(trim(AddressType)) = 'shipping'
  JOIN t ON l.dbt_valid_from <= t AND (l.dbt_valid_to IS NULL OR t < l.dbt_valid_to)
    AND a.dbt_valid_from <= t AND (a.dbt_valid_to IS NULL OR t < a.dbt_valid_to) GROUP BY l.CustomerID, t),
c AS (SELECT DISTINCT CustomerID FROM l),
g AS (SELECT CustomerID, t, coalesce(held, []) AS held, lag(coalesce(held, [])) OVER (PARTITION BY CustomerID ORDER BY t) AS old
  FROM c CROSS JOIN t LEFT JOIN s USING (CustomerID, t))
SELECT CustomerID, greatest(count(*) FILTER (WHERE held <> coalesce(old, [])) - 1, 0) AS address_changes,
  CASE WHEN count(*) FILTER (WHERE held <> coalesce(old, [])) > 1 THEN max(t) FILTER (WHERE held <> coalesce(old, [])) END AS last_changed_at,
  CAST(len(arg_max(held, t)) AS BIGINT) AS current_addresses FROM g GROUP BY CustomerID"""
