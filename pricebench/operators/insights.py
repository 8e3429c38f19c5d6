"""Threshold rules that turn the comparisons into ranked findings.

The rules read small aggregates only. One pass over the observations builds
``measure_cells``: sums and counts of every measure per platform, product,
city and zone (and per scope, such as a city, when findings are wanted per
scope). Its size is bounded by the dimensions, not by the number of rows, so
everything after the first shuffle works on a few thousand rows.

From the cells each rule is evaluated for *every* platform as the focal one
at once: what the rivals of a focal platform amount to is the scope total
minus the focal platform's own share (pooled sums, or sums of rounded
per-platform means). No rule pairs platforms with each other, so asking for
one focal platform, each platform in turn, or each city costs the same single
scan. Means of rounded means are summed as integer hundredths (or tenths) so
that the sums are exact and do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricebench.functions import clean_double, normalize_zone, round_decimal, round_half_even, safe_pct
from pricebench.functions.numeric import exact_amount
from pricebench.operators.compare import SIMILAR_PRICE_BAND, price_position
from pricebench.operators.observations import successful
from pricebench.schema import DEFAULT_FOCAL, INSIGHT_COLUMNS

# Rule thresholds (all strict): minutes, percent, points, percent, percent.
ETA_GAP_MINUTES = 3.0
FEE_GAP_PCT = 5.0
PROMO_GAP_POINTS = 5.0
CITY_SPREAD_PCT = 10.0
TOTAL_COST_GAP_PCT = 3.0

# Rule identifiers in rule order; ties in priority keep this order.
RULE_ORDER = (
    "price_position",
    "delivery_time",
    "fee_structure",
    "promotion",
    "city_spread",
    "total_cost",
    "zone_fee",
)
PRIORITY_ORDER = ("high", "medium", "low")
DEFAULT_TOP_K = 5


def _mean(s: str, n: str) -> Column:
    return F.when(F.col(n) > 0, F.col(s) / F.col(n))


def _units(value: Column, places: int) -> Column:
    """A value rounded half to even at ``places``, as an exact integer count of 10^-places."""
    return F.rint(value.cast("double") * F.lit(float(10**places))).cast("bigint")


_MEASURES = ("price", "fee", "svc", "total", "eta")


def measure_cells(obs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Counts and exact decimal sums over successful rows, per scope, platform,
    product, city and zone (null platforms kept: they are rivals in the
    pooled position). Its size follows the dimensions, not the row count."""
    price = clean_double("product_price")
    fee = clean_double("delivery_fee")
    measured = {
        "price": price,
        "fee": fee,
        "svc": F.when(fee.isNotNull(), clean_double("service_fee")),
        "total": clean_double("total_final_price"),
        "eta": F.col("estimated_delivery_minutes"),
    }
    values = {m: exact_amount(v) for m, v in measured.items()}
    keys = list(dict.fromkeys([*scope, "platform", "product_name", "city"]))
    return (
        successful(obs)
        .groupBy(*keys, normalize_zone("zone_type").alias("zone"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("active_promotions").alias("n_promo"),
            *[a for m, v in values.items() for a in (F.count(v).alias(f"n_{m}"), F.sum(v).alias(f"s_{m}"))],
        )
    )


def platform_profile(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One wide row per scope and platform (null platform included) with every
    value a rule reads: pooled counts and sums, rounded means of the
    comparison tables, and per-product, per-city and per-zone summaries.

    Cells are rolled up to (platform), (platform, product), (platform, city)
    and (platform, zone) in one grouping-sets pass, then folded into one row
    per platform with conditional aggregates: two small shuffles in all.
    """
    scope = list(scope)
    sets = {
        "platform": [*scope, "platform"],
        "product": [*scope, "platform", "product_name"],
        "city": list(dict.fromkeys([*scope, "platform", "city"])),
        "zone": [*scope, "platform", "zone"],
    }
    keys = list(dict.fromkeys(k for ks in sets.values() for k in ks))
    sums = [c for c in cells.columns if c.startswith(("n_", "s_"))]
    rolled = cells.groupingSets(
        [[F.col(k) for k in ks] for ks in dict.fromkeys(tuple(v) for v in sets.values())], *keys
    ).agg(F.grouping_id(*keys).alias("_gid"), *[F.sum(c).alias(c) for c in sums])

    def is_set(name: str) -> Column:
        bits = 0
        for i, k in enumerate(keys):
            if k not in sets[name]:
                bits |= 1 << (len(keys) - 1 - i)
        return F.col("_gid") == F.lit(bits)

    def at(name: str, value: Column) -> Column:
        return F.when(is_set(name), value)

    city_u = _units(_mean("s_price", "n_price"), 2)
    product_u = _units(_mean("s_total", "n_total"), 2)
    city_ok = is_set("city") & (F.col("n_price") > 0)
    product_ok = is_set("product") & (F.col("n_total") > 0)
    return rolled.groupBy(*scope, "platform").agg(
        *[F.max(at("platform", F.col(c))).alias(c) for c in sums],
        F.count(F.when(city_ok, F.lit(1))).alias("n_cities"),
        F.sum(F.when(city_ok, city_u)).alias("s_city_u"),
        F.min(F.when(city_ok, F.struct((-city_u).alias("k"), F.col("city").alias("city")))).alias("hi"),
        F.min(F.when(city_ok, F.struct(city_u.alias("k"), F.col("city").alias("city")))).alias("lo"),
        F.count(F.when(product_ok, F.lit(1))).alias("n_cells"),
        F.sum(F.when(product_ok, product_u)).alias("s_cell_u"),
        F.max(F.when(is_set("zone") & (F.col("zone") == "popular"), _mean("s_fee", "n_fee"))).alias("m_popular"),
        F.max(F.when(is_set("zone") & (F.col("zone") == "wealthy"), _mean("s_fee", "n_fee"))).alias("m_wealthy"),
    )


def _rule(rule_id, outcome, category, priority, focal_value, benchmark_value, gap, subject=None, other=None):
    none = F.lit(None).cast("string")
    return F.struct(
        F.lit(rule_id).alias("rule_id"),
        F.col(outcome).cast("string").alias("outcome"),
        F.lit(category).alias("category"),
        priority.cast("string").alias("priority"),
        F.col(focal_value).cast("double").alias("focal_value"),
        F.col(benchmark_value).cast("double").alias("benchmark_value"),
        F.col(gap).cast("double").alias("gap"),
        (subject if subject is not None else none).alias("subject"),
        (other if other is not None else none).alias("other_subject"),
    )


def _evaluate_rules(profile: DataFrame, scope: Sequence[str]) -> DataFrame:
    """The seven rules as an array of structs per profile row (the focal platform).

    Built in stages so each expression stays small: per-platform values, then
    totals over the scope (windows), then each rule's values, then the structs.
    """
    c = F.col
    named = c("platform").isNotNull()
    has_fee = named & (c("n_fee") > 0)
    has_rows = named & (c("n_rows") > 0)
    values = profile.select(
        "*",
        _mean("s_price", "n_price").alias("f_price"),
        F.when(named & (c("n_eta") > 0), round_decimal(_mean("s_eta", "n_eta"), 1)).alias("eta"),
        has_fee.alias("has_fee"),
        F.when(has_fee, _units(_mean("s_fee", "n_fee"), 2)).alias("fee_u"),
        F.when(has_fee, F.coalesce(_units(_mean("s_svc", "n_svc"), 2), F.lit(0).cast("bigint"))).alias("svc_u"),
        has_rows.alias("has_rows"),
        F.when(has_rows, _units(c("n_promo") / c("n_rows") * F.lit(100.0), 1)).alias("rate_u"),
        F.when(named, c("n_cells")).alias("named_cells"),
        F.when(named, c("s_cell_u")).alias("named_cell_u"),
    )
    w = Window.partitionBy(*scope)
    ordered = Window.partitionBy(*scope).orderBy(c("eta").asc_nulls_last(), c("platform").asc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = values.select(
        "*",
        *[F.sum(x).over(w).alias(f"t_{x}") for x in ("n_rows", "n_price", "s_price", "fee_u", "svc_u", "rate_u",
                                                      "named_cells", "named_cell_u")],
        F.sum(c("has_fee").cast("int")).over(w).alias("t_has_fee"),
        F.sum(c("has_rows").cast("int")).over(w).alias("t_has_rows"),
        F.nth_value("platform", 1).over(ordered).alias("p1"),
        F.nth_value("eta", 1).over(ordered).alias("e1"),
        F.nth_value("platform", 2).over(ordered).alias("p2"),
        F.nth_value("eta", 2).over(ordered).alias("e2"),
    )
    # Rival values: the scope total minus the focal platform's own share.
    rivals = totals.select(
        "*",
        F.when(c("t_n_price") - c("n_price") > 0,
               (c("t_s_price") - c("s_price")) / (c("t_n_price") - c("n_price"))).alias("r_price"),
        ((c("n_rows") > 0) & (c("t_n_rows") - c("n_rows") > 0)).alias("computed"),
        F.when(c("p1") == c("platform"), c("p2")).otherwise(c("p1")).alias("rival"),
        F.when(c("p1") == c("platform"), c("e2")).otherwise(c("e1")).alias("r_eta"),
        (c("t_has_fee") - F.lit(1)).alias("k_fee"),
        (c("t_has_rows") - F.lit(1)).alias("k_rows"),
        (c("t_named_cells") - c("n_cells")).alias("o_cells"),
    )
    measured = rivals.select(
        "*",
        safe_pct(c("f_price").cast("double") - c("r_price").cast("double"), c("r_price").cast("double")).alias("gap1"),
        round_decimal(c("f_price"), 2).alias("f1"),
        round_decimal(c("r_price"), 2).alias("b1"),
        (c("eta") - c("r_eta")).alias("gap2"),
        (c("fee_u") / F.lit(100.0) + c("svc_u") / F.lit(100.0)).alias("f3"),
        F.when(c("has_fee") & (c("k_fee") > 0),
               (c("t_fee_u") - c("fee_u")) / c("k_fee") / F.lit(100.0)
               + (c("t_svc_u") - c("svc_u")) / c("k_fee") / F.lit(100.0)).alias("b3"),
        (c("rate_u") / F.lit(10.0)).alias("f4"),
        F.when(c("has_rows") & (c("k_rows") > 0),
               (c("t_rate_u") - c("rate_u")) / c("k_rows") / F.lit(10.0)).alias("b4"),
        (-c("hi.k") / F.lit(100.0)).alias("f5"),
        (c("lo.k") / F.lit(100.0)).alias("b5"),
        (c("s_city_u") / c("n_cities") / F.lit(100.0)).alias("m5"),
        F.when(c("n_cells") > 0, c("s_cell_u") / c("n_cells") / F.lit(100.0)).alias("f6"),
        F.when(c("o_cells") > 0, (c("t_named_cell_u") - c("s_cell_u")) / c("o_cells") / F.lit(100.0)).alias("b6"),
        round_decimal(c("m_popular"), 2).alias("f7"),
        round_decimal(c("m_wealthy"), 2).alias("b7"),
    )
    gaps = measured.select(
        "*",
        round_half_even(c("gap1"), 1).alias("g1"),
        F.when(c("computed"), price_position(c("gap1"), SIMILAR_PRICE_BAND)).alias("o1"),
        F.when(c("gap2") > ETA_GAP_MINUTES, "slower").when(c("gap2") < -ETA_GAP_MINUTES, "faster").alias("o2"),
        F.when(c("b3") > 0, (c("f3") - c("b3")) / c("b3") * F.lit(100.0)).otherwise(F.lit(0.0)).alias("g3"),
        (c("f4") - c("b4")).alias("g4"),
        (F.try_divide(c("f5") - c("b5"), F.nullif(c("m5"), F.lit(0.0))) * F.lit(100.0)).alias("g5"),
        safe_pct(c("f6") - c("b6"), c("b6")).alias("g6"),
        (c("f7") - c("b7")).alias("g7"),
    )
    outcomes = gaps.select(
        "*",
        F.when(c("b3").isNull(), None).when(c("g3") > FEE_GAP_PCT, "higher").when(c("g3") < -FEE_GAP_PCT, "lower")
        .alias("o3"),
        F.when(c("f4") < c("b4") - PROMO_GAP_POINTS, "fewer").when(c("f4") > c("b4") + PROMO_GAP_POINTS, "more")
        .alias("o4"),
        F.when((c("n_cities") >= 2) & (c("g5") > CITY_SPREAD_PCT), "wide").alias("o5"),
        F.when(F.abs(c("g6")) > TOTAL_COST_GAP_PCT, F.when(c("g6") > 0, "higher").otherwise("lower")).alias("o6"),
        F.when(c("g7") > 0, "popular_higher").alias("o7"),
    )
    structs = [
        _rule("price_position", "o1", "pricing", F.when(c("o1") == "more_expensive", "high").otherwise("medium"),
              "f1", "b1", "g1"),
        _rule("delivery_time", "o2", "operations", F.when(c("o2") == "slower", "high").otherwise("medium"),
              "eta", "r_eta", "gap2", subject=F.when(c("r_eta").isNotNull(), c("rival"))),
        _rule("fee_structure", "o3", "pricing", F.when(c("o3") == "higher", "high").otherwise("medium"),
              "f3", "b3", "g3"),
        _rule("promotion", "o4", "marketing", F.when(c("o4") == "fewer", "medium").otherwise("low"), "f4", "b4", "g4"),
        _rule("city_spread", "o5", "strategy", F.lit("medium"), "f5", "b5", "g5", c("hi.city"), c("lo.city")),
        _rule("total_cost", "o6", "strategy", F.lit("high"), "f6", "b6", "g6"),
        _rule("zone_fee", "o7", "operations", F.lit("high"), "f7", "b7", "g7", F.lit("popular"), F.lit("wealthy")),
    ]
    return outcomes.select(*scope, F.col("platform").alias("focal"), F.array(*structs).alias("rules"))


def all_rules(obs: DataFrame, scope: Sequence[str] = (), focal: str | None = None) -> DataFrame:
    """Every rule's finding per scope, for every platform as focal (or only ``focal``).

    Columns: scope..., focal, rule_id, outcome, category, priority,
    focal_value, benchmark_value, gap, subject, other_subject, rule_order.

    A linear plan: one scan into cells, a grouping-sets roll-up and a fold
    into one profile row per platform, windows over each scope, and the
    seven rules as an exploded array of structs, so there are no per-rule
    branches and no self-joins. A rival's value is the scope total minus the
    focal platform's share; sums are exact decimals or integer units, so these
    leave-one-out values equal direct computations.
    """
    scope = list(scope)
    evaluated = _evaluate_rules(platform_profile(measure_cells(obs, scope), scope), scope)
    rules = evaluated.select(*scope, "focal", F.posexplode("rules").alias("rule_index", "r"))
    out = rules.where(F.col("focal").isNotNull() & F.col("r.outcome").isNotNull()).select(
        *scope, "focal", *[F.col(f"r.{c}").alias(c) for c in INSIGHT_COLUMNS],
        (F.col("rule_index") + F.lit(1)).cast("int").alias("rule_order"),
    )
    if focal is not None:
        out = out.where(F.col("focal") == F.lit(focal))
    return out


def rule_for(obs: DataFrame, rule_id: str, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """One rule's finding (zero or one row) for one focal platform."""
    return all_rules(obs, focal=focal).where(F.col("rule_id") == F.lit(rule_id)).select(*INSIGHT_COLUMNS)


def rank_insights(rules: DataFrame, partition: Sequence[str], k: int = DEFAULT_TOP_K) -> DataFrame:
    """Sorts findings by priority (high, medium, low, other), ties in rule order,
    keeps the first k of each partition and numbers them from 1."""
    prio = F.array_position(F.array(*[F.lit(p) for p in PRIORITY_ORDER]), F.col("priority"))
    prio = F.when(F.coalesce(prio, F.lit(0)) == 0, F.lit(len(PRIORITY_ORDER) + 1)).otherwise(prio)
    w = Window.partitionBy(*partition).orderBy(prio.asc(), F.col("rule_order").asc())
    ranked = rules.withColumn("insight_number", F.row_number().over(w))
    return ranked.where(F.col("insight_number") <= k).select(
        *partition, "insight_number", *INSIGHT_COLUMNS
    )


def top_insights(obs: DataFrame, focal: str = DEFAULT_FOCAL, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k most important findings for the focal platform, ranked and numbered."""
    return rank_insights(all_rules(obs, focal=focal), ["focal"], k).drop("focal")


def insights_for_every_focal(obs: DataFrame, platforms: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Ranked findings with each listed platform, enabled or not, as focal in turn.

    The fixed platform list is broadcast for a semi-join; the rules themselves
    are evaluated for all platforms in the same single pass.
    """
    names = F.broadcast(platforms.select(F.col("name").alias("focal")).distinct())
    rules = all_rules(obs).join(names, "focal", "left_semi")
    return rank_insights(rules, ["focal"], k)


def insights_by_city(obs: DataFrame, focal: str = DEFAULT_FOCAL, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Ranked findings for the focal platform computed within each city."""
    rules = all_rules(obs.where(F.col("city").isNotNull()), ["city"], focal=focal)
    return rank_insights(rules, ["city", "focal"], k).drop("focal")


def _rule_sql(focal: str = DEFAULT_FOCAL) -> dict[str, str]:
    """Reference SQL (DuckDB dialect) for each rule, written directly from the
    comparison tables rather than by leave-one-out sums."""
    from pricebench.operators import compare as C

    q = focal.replace("'", "''")
    cols = "rule_id, outcome, category, priority, focal_value, benchmark_value, gap, subject, other_subject"
    price_position = f"""
SELECT 'price_position' AS rule_id, price_position AS outcome, 'pricing' AS category,
       CASE WHEN price_position = 'more_expensive' THEN 'high' ELSE 'medium' END AS priority,
       focal_avg_product_price AS focal_value, competitor_avg_product_price AS benchmark_value,
       price_difference_pct AS gap, NULL::VARCHAR AS subject, NULL::VARCHAR AS other_subject
FROM ({C.COMPETITIVE_POSITION_SQL.replace("'Prontito'", f"'{q}'")})
WHERE status = 'computed' AND price_position IS NOT NULL"""
    delivery_time = f"""
WITH t AS ({C.DELIVERY_TIME_COMPARISON_SQL}),
f AS (SELECT mean_delivery_minutes AS f FROM t WHERE platform = '{q}'),
r AS (SELECT platform AS subject, mean_delivery_minutes AS r FROM t WHERE platform <> '{q}'
      ORDER BY mean_delivery_minutes, platform LIMIT 1)
SELECT 'delivery_time' AS rule_id, CASE WHEN f - r > 3 THEN 'slower' ELSE 'faster' END AS outcome,
       'operations' AS category, CASE WHEN f - r > 3 THEN 'high' ELSE 'medium' END AS priority,
       f AS focal_value, r AS benchmark_value, f - r AS gap, subject, NULL::VARCHAR AS other_subject
FROM f, r WHERE f - r > 3 OR f - r < -3"""
    fee_structure = f"""
WITH t AS ({C.DELIVERY_FEE_COMPARISON_SQL}),
f AS (SELECT mean_delivery_fee + coalesce(mean_service_fee, 0) AS f FROM t WHERE platform = '{q}'),
r AS (SELECT sum(round_even(mean_delivery_fee * 100, 0)) / count(*) / 100
             + sum(round_even(coalesce(mean_service_fee, 0) * 100, 0)) / count(*) / 100 AS r,
             count(*) AS n
      FROM t WHERE platform <> '{q}'),
g AS (SELECT f, r, CASE WHEN r > 0 THEN (f - r) / r * 100 ELSE 0 END AS gap FROM f, r WHERE n > 0)
SELECT 'fee_structure' AS rule_id, CASE WHEN gap > 5 THEN 'higher' ELSE 'lower' END AS outcome,
       'pricing' AS category, CASE WHEN gap > 5 THEN 'high' ELSE 'medium' END AS priority,
       f AS focal_value, r AS benchmark_value, gap, NULL::VARCHAR AS subject, NULL::VARCHAR AS other_subject
FROM g WHERE gap > 5 OR gap < -5"""
    promotion = f"""
WITH t AS ({C.PROMOTION_SUMMARY_SQL}),
f AS (SELECT promotion_rate_pct AS f FROM t WHERE platform = '{q}'),
r AS (SELECT sum(round_even(promotion_rate_pct * 10, 0)) / count(*) / 10 AS r, count(*) AS n
      FROM t WHERE platform <> '{q}')
SELECT 'promotion' AS rule_id, CASE WHEN f < r - 5 THEN 'fewer' ELSE 'more' END AS outcome,
       'marketing' AS category, CASE WHEN f < r - 5 THEN 'medium' ELSE 'low' END AS priority,
       f AS focal_value, r AS benchmark_value, f - r AS gap, NULL::VARCHAR AS subject, NULL::VARCHAR AS other_subject
FROM f, r WHERE n > 0 AND (f < r - 5 OR f > r + 5)"""
    city_spread = f"""
WITH g AS ({C.GEOGRAPHIC_COMPARISON_SQL}),
c AS (SELECT city, mean_product_price AS v FROM g WHERE platform = '{q}' AND mean_product_price IS NOT NULL),
s AS (SELECT max(v) AS hi, min(v) AS lo, sum(round_even(v * 100, 0)) / count(*) / 100 AS m, count(*) AS n FROM c)
SELECT 'city_spread' AS rule_id, 'wide' AS outcome, 'strategy' AS category, 'medium' AS priority,
       hi AS focal_value, lo AS benchmark_value, (hi - lo) / m * 100 AS gap,
       (SELECT city FROM c ORDER BY v DESC, city LIMIT 1) AS subject,
       (SELECT city FROM c ORDER BY v ASC, city LIMIT 1) AS other_subject
FROM s WHERE n >= 2 AND m <> 0 AND (hi - lo) / m * 100 > 10"""
    total_cost = f"""
WITH t AS ({C.TOTAL_COST_COMPARISON_SQL}),
f AS (SELECT sum(round_even(mean_total_price * 100, 0)) / count(*) / 100 AS f, count(*) AS nf
      FROM t WHERE platform = '{q}'),
r AS (SELECT sum(round_even(mean_total_price * 100, 0)) / count(*) / 100 AS r, count(*) AS nr
      FROM t WHERE platform <> '{q}'),
g AS (SELECT f, r, (f - r) / nullif(r, 0) * 100 AS gap FROM f, r WHERE nf > 0 AND nr > 0)
SELECT 'total_cost' AS rule_id, CASE WHEN gap > 0 THEN 'higher' ELSE 'lower' END AS outcome,
       'strategy' AS category, 'high' AS priority, f AS focal_value, r AS benchmark_value, gap,
       NULL::VARCHAR AS subject, NULL::VARCHAR AS other_subject
FROM g WHERE abs(gap) > 3"""
    zone_fee = f"""
WITH z AS ({C.ZONE_COMPARISON_SQL}),
p AS (SELECT mean_delivery_fee AS p FROM z WHERE platform = '{q}' AND zone_type = 'popular'),
w AS (SELECT mean_delivery_fee AS w FROM z WHERE platform = '{q}' AND zone_type = 'wealthy')
SELECT 'zone_fee' AS rule_id, 'popular_higher' AS outcome, 'operations' AS category, 'high' AS priority,
       p AS focal_value, w AS benchmark_value, p - w AS gap, 'popular' AS subject, 'wealthy' AS other_subject
FROM p, w WHERE p IS NOT NULL AND w IS NOT NULL AND p - w > 0"""
    rules = {
        "price_position": price_position,
        "delivery_time": delivery_time,
        "fee_structure": fee_structure,
        "promotion": promotion,
        "city_spread": city_spread,
        "total_cost": total_cost,
        "zone_fee": zone_fee,
    }
    union = "\nUNION ALL\n".join(
        f"SELECT {cols}, {i + 1} AS rule_order FROM ({sql})" for i, sql in enumerate(rules.values())
    )
    top = f"""
SELECT CAST(n AS INTEGER) AS insight_number, {cols} FROM (
  SELECT *, row_number() OVER (ORDER BY CASE priority WHEN 'high' THEN 1 WHEN 'medium' THEN 2
                                        WHEN 'low' THEN 3 ELSE 4 END, rule_order) AS n
  FROM ({union})) WHERE n <= 5"""
    rules["top_insights"] = top
    return rules


RULE_SQL = _rule_sql()
PRICE_POSITION_INSIGHT_SQL = RULE_SQL["price_position"]
DELIVERY_TIME_INSIGHT_SQL = RULE_SQL["delivery_time"]
FEE_STRUCTURE_INSIGHT_SQL = RULE_SQL["fee_structure"]
PROMOTION_INSIGHT_SQL = RULE_SQL["promotion"]
CITY_SPREAD_INSIGHT_SQL = RULE_SQL["city_spread"]
TOTAL_COST_INSIGHT_SQL = RULE_SQL["total_cost"]
ZONE_FEE_INSIGHT_SQL = RULE_SQL["zone_fee"]
TOP_INSIGHTS_SQL = RULE_SQL["top_insights"]
