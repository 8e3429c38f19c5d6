"""How the platforms' prices for the same product and address relate over time.

Both operators match rows by time without comparing all pairs: the last rival price
comes from a running window, and price changes meet in time slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebench.operators.monitoring import PRICE_CHANGE_HISTORY_SQL, price_change_history

PLACE = ("address_label", "product_name")


def price_against_last_rival_price(obs: DataFrame, focal: str, period: str = "month") -> DataFrame:
    """Every price of the focal platform next to the one each rival had last shown there.

    Checks at the same time count as one, with the highest price; a rival's check at
    the same moment counts as earlier. Series are cut into calendar periods, each of
    which starts with the last rival price of the periods before, so no task has to
    read a busy series whole."""
    price = F.col("product_price")
    known = obs.where(F.col("scrape_success") & F.col("platform").isNotNull() & (price > 0) & (price < float("inf")))
    checks = known.groupBy("platform", *PLACE, "scrape_timestamp").agg(F.max(price).alias("product_price"))
    rival_price = F.struct(F.col("scrape_timestamp").alias("checked_at"), F.col("product_price").alias("price"))
    rivals = checks.where(F.col("platform") != focal).select(
        *PLACE, F.col("platform").alias("rival_platform"), "scrape_timestamp", F.lit(None).cast("double").alias("product_price"),
        rival_price.alias("rival"),
    )
    met = rivals.select(*PLACE, "rival_platform").distinct()
    own = checks.where(F.col("platform") == focal).drop("platform")
    same_place = [own[c].eqNullSafe(met[c]) for c in PLACE]
    asked = own.join(met, same_place).select(
        *[own[c] for c in PLACE], "rival_platform", "scrape_timestamp", "product_price", F.lit(None).cast(rivals.schema["rival"].dataType).alias("rival")
    )
    rows = rivals.unionByName(asked).withColumn("period", F.date_trunc(period, "scrape_timestamp"))
    series = [*PLACE, "rival_platform"]
    before = Window.partitionBy(*series).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*series, "period").agg(F.max("rival").alias("end"))
    starts = ends.select(*series, "period", F.last("end", ignorenulls=True).over(before).alias("start"))
    rows, starts = rows.alias("r"), starts.alias("s")
    joined = rows.join(starts, [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*series, "period"]]).select("r.*", "start")
    so_far = Window.partitionBy(*series, "period").orderBy("scrape_timestamp", F.col("product_price").isNotNull())
    last = F.coalesce(F.last("rival", ignorenulls=True).over(so_far), "start")
    return (
        joined.withColumn("last", last)
        .where(price.isNotNull() & F.col("last").isNotNull())
        .select(
            *PLACE, "scrape_timestamp", "product_price", "rival_platform",
            F.col("last.price").alias("rival_price"), F.col("last.checked_at").alias("rival_checked_at"),
            ((price - F.col("last.price")) / F.col("last.price") * 100).alias("gap_pct"),
        )
    )


def price_change_followers(obs: DataFrame, window_hours: int = 168) -> DataFrame:
    """How often each platform's price changes were followed by the same move of another
    within ``window_hours``, and how fast; ``preceded`` counts the same move just before
    and so tells what chance alone would give.

    Changes meet in time slots as long as the window, each in its own and both next ones."""
    history = price_change_history(obs)
    in_time = Window.partitionBy("platform", *PLACE).orderBy("valid_from")
    moved = history.withColumn("before", F.lag("product_price").over(in_time)).where(F.col("before").isNotNull())
    at = F.unix_micros("valid_from")
    width = window_hours * 3_600_000_000
    changes = moved.select("platform", *PLACE, (F.col("product_price") > F.col("before")).alias("up"), at.alias("at"))
    changes = changes.withColumn("slot", F.floor(F.col("at") / F.lit(width)))
    lead = changes.alias("l")
    near = changes.withColumn("slot", F.explode(F.array(*[F.col("slot") + k for k in (-1, 0, 1)]))).alias("f")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}")) for c in PLACE]
    lag = F.col("f.at") - F.col("l.at")
    met = lead.join(near, [F.col("l.slot") == F.col("f.slot"), F.col("l.up") == F.col("f.up"), *same, F.col("l.platform") != F.col("f.platform"), F.abs(lag) <= width])
    # One row for each change of the leader and each platform that moved near it.
    near_by = met.groupBy(F.col("l.platform").alias("leader"), F.col("f.platform").alias("follower"), *[F.col(f"l.{c}").alias(c) for c in PLACE], "l.at").agg(
        F.min(F.when(lag > 0, lag)).alias("lag"), F.max((lag < 0).cast("int")).alias("preceded")
    )
    pairs = near_by.groupBy("leader", "follower").agg(
        F.count("lag").alias("followed"), F.sum("preceded").alias("preceded"), F.percentile("lag", 0.5).alias("lag")
    )
    # How many changes the follower could have followed: those where it has prices too.
    counts = history.groupBy("platform", *PLACE).agg((F.count(F.lit(1)) - 1).alias("changes"))
    first, second = counts.alias("l"), counts.alias("f")
    shared = first.join(second, [*same, F.col("l.platform") != F.col("f.platform")])
    total = shared.groupBy(F.col("l.platform").alias("leader"), F.col("f.platform").alias("follower")).agg(F.sum("l.changes").alias("changes"))
    return total.where("changes > 0").join(pairs, ["leader", "follower"], "left").select(
        "leader", "follower", "changes",
        F.coalesce("followed", F.lit(0)).alias("followed"), F.coalesce("preceded", F.lit(0)).alias("preceded"),
        (F.col("lag") / 3_600_000_000).alias("median_lag_hours"),
    )


# Reference SQL (DuckDB) with the default parameters.
PRICE_AGAINST_LAST_RIVAL_PRICE_SQL = """
WITH c AS (SELECT platform, address_label, product_name, scrape_timestamp AS t, max(product_price) AS p FROM observations
           WHERE scrape_success AND platform IS NOT NULL AND isfinite(product_price) AND product_price > 0 GROUP BY ALL)
SELECT f.address_label, f.product_name, f.t AS scrape_timestamp, f.p AS product_price, r.platform AS rival_platform,
       arg_max(r.p, r.t) AS rival_price, max(r.t) AS rival_checked_at,
       (f.p - arg_max(r.p, r.t)) / arg_max(r.p, r.t) * 100 AS gap_pct
FROM c f JOIN c r ON r.address_label = f.address_label AND r.product_name = f.product_name AND r.t <= f.t
WHERE f.platform = 'Prontito' AND r.platform <> 'Prontito'
GROUP BY f.address_label, f.product_name, f.t, f.p, r.platform
"""
PRICE_CHANGE_FOLLOWERS_SQL = f"""
WITH h AS ({PRICE_CHANGE_HISTORY_SQL}),
m AS (SELECT *, product_price > lag(product_price) OVER s AS up FROM h
      WINDOW s AS (PARTITION BY platform, address_label, product_name ORDER BY valid_from)),
k AS (SELECT DISTINCT platform, address_label, product_name FROM h),
e AS (SELECT l.platform AS leader, k.platform AS follower, l.valid_from, l.address_label, l.product_name,
             min(date_diff('microsecond', l.valid_from, f.valid_from)) FILTER (WHERE f.valid_from > l.valid_from) AS lag,
             coalesce(bool_or(f.valid_from < l.valid_from), false) AS preceded
      FROM m l JOIN k ON k.address_label = l.address_label AND k.product_name = l.product_name AND k.platform <> l.platform
      LEFT JOIN m f ON f.platform = k.platform AND f.address_label = l.address_label AND f.product_name = l.product_name
                   AND f.up = l.up AND abs(date_diff('microsecond', l.valid_from, f.valid_from)) <= 168 * 3600000000
      WHERE l.up IS NOT NULL GROUP BY ALL)
SELECT leader, follower, count(*) AS changes, count(lag) AS followed, count(*) FILTER (WHERE preceded) AS preceded,
       median(lag) / 3600000000 AS median_lag_hours
FROM e GROUP BY ALL
"""
