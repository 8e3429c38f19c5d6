"""What a complete order costs at each address, and where it is cheapest."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Products of a typical order, with their quantities.
BASKET = {"Hamburguesa Clásica": 1, "Combo Mediano Dorado": 1, "Nuggets 6 pzas": 1, "Refresco de Cola 500ml": 1}
#: Totals this close are equally cheap.
SAME_TOTAL = 0.005


def _latest(amount: str, only: Column | None = None) -> Column:
    """Aggregate: ``at`` and ``amount`` of the latest known amount, of equally late ones the highest."""
    value = F.col(amount)
    known = (F.abs(value) < float("inf")) if only is None else (F.abs(value) < float("inf")) & only
    return F.max(F.when(known, F.struct(F.col("scrape_timestamp").alias("at"), value.alias("amount"))))


def order_cost_by_address(obs: DataFrame, basket: Mapping[str, int] = BASKET) -> DataFrame:
    """Cost of ``basket`` per platform and address where all its products have a price.

    Each product counts with its latest price there. Fees are charged once for the
    order, each the latest known for any product, or 0 if none is known. All comes from
    one grouping with partial aggregation, so busy addresses add no skew. An empty
    basket is an error."""
    if not basket:
        raise ValueError("the basket is empty")
    items = {f"_item{k}": name for k, name in enumerate(basket)}
    rows = obs.where(F.col("scrape_success") & F.col("platform").isNotNull())
    latest = rows.groupBy("platform", "address_label").agg(
        *[_latest("product_price", F.col("product_name") == name).alias(item) for item, name in items.items()],
        _latest("delivery_fee").alias("_delivery"),
        _latest("service_fee").alias("_service"),
    )
    fee = lambda c: F.coalesce(F.col(f"{c}.amount"), F.lit(0.0))
    oldest = F.array_min(F.array(*[F.col(f"{item}.at") for item in items]))
    orders = latest.dropna(subset=list(items)).select(
        "platform",
        "address_label",
        reduce(add, [F.col(f"{item}.amount") * basket[name] for item, name in items.items()]).alias("items_cost"),
        fee("_delivery").alias("delivery_fee"),
        fee("_service").alias("service_fee"),
        oldest.alias("oldest_price_at"),
    )
    orders = orders.withColumn("order_total", F.col("items_cost") + F.col("delivery_fee") + F.col("service_fee"))
    lowest = F.min("order_total").over(Window.partitionBy("address_label"))
    return orders.withColumn("is_cheapest", F.col("order_total") <= lowest + SAME_TOTAL).select(
        "platform", "address_label", "items_cost", "delivery_fee", "service_fee", "order_total", "is_cheapest", "oldest_price_at"
    )


# Reference SQL (DuckDB) with the default basket.
ORDER_COST_BY_ADDRESS_SQL = f"""
WITH r AS (SELECT * REPLACE (CASE WHEN isfinite(product_price) THEN product_price END AS product_price,
                             CASE WHEN isfinite(delivery_fee) THEN delivery_fee END AS delivery_fee,
                             CASE WHEN isfinite(service_fee) THEN service_fee END AS service_fee)
           FROM observations WHERE scrape_success AND platform IS NOT NULL),
p AS (SELECT platform, address_label, product_name, product_price AS price, scrape_timestamp AS t FROM r
      WHERE product_price IS NOT NULL AND product_name IN ({", ".join(f"'{name}'" for name in BASKET)})
      QUALIFY row_number() OVER (PARTITION BY platform, address_label, product_name ORDER BY t DESC, price DESC) = 1),
i AS (SELECT platform, address_label, sum(price) AS items_cost, min(t) AS oldest_price_at FROM p
      GROUP BY ALL HAVING count(*) = {len(BASKET)}),
d AS (SELECT platform, address_label, delivery_fee FROM r WHERE delivery_fee IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY platform, address_label ORDER BY scrape_timestamp DESC, delivery_fee DESC) = 1),
s AS (SELECT platform, address_label, service_fee FROM r WHERE service_fee IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY platform, address_label ORDER BY scrape_timestamp DESC, service_fee DESC) = 1),
o AS (SELECT platform, address_label, items_cost, coalesce(delivery_fee, 0) AS delivery_fee,
             coalesce(service_fee, 0) AS service_fee, oldest_price_at
      FROM i LEFT JOIN d USING (platform, address_label) LEFT JOIN s USING (platform, address_label))
SELECT platform, address_label, items_cost, delivery_fee, service_fee, items_cost + delivery_fee + service_fee AS order_total,
       order_total <= min(items_cost + delivery_fee + service_fee) OVER (PARTITION BY address_label) + 0.005 AS is_cheapest,
       oldest_price_at
FROM o
"""
