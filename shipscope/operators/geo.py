"""Geography and routes: on-time rates by origin and destination state, routes, hub corridors,
transit-month lateness, regions, and the map extract.

State labels are small per-row expressions; every breakdown is one aggregate over item rows, and
the item rows meet sellers and customers through size-checked joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.functions.delivery import (
    ARRIVAL,
    CARRIER,
    ESTIMATE,
    PURCHASE,
    STATE_REGIONS,
    delivered,
    late_flag,
    on_time,
    region_of,
    route,
)
from shipscope.functions.time import days_fraction, days_trunc, in_month, month_start
from shipscope.operators.facts import enrich_items, orders_with_customer, with_points
from shipscope.operators.stats import rate_by
from shipscope.session import scratch_path
from shipscope.sources.extracts import through_extract, write_csv_extract
from shipscope.sources.tables import Tables


ALL_STATES = tuple(sorted(state for states in STATE_REGIONS.values() for state in states))


def _delivered_items(t: Tables, month: str | None = None, need_carrier: bool = False) -> DataFrame:
    """Items of delivered orders with purchase and arrival, with seller and customer places."""
    cond = delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull()
    if month is not None:
        cond = cond & in_month(PURCHASE, month)
    if need_carrier:
        cond = cond & F.col(CARRIER).isNotNull()
    orders = orders_with_customer(t).where(cond)
    return enrich_items(orders.join(t.items, "order_id"), t, products=False, distance=False)


def _transit_month() -> F.Column:
    """Month of the hand-over plus 12 hours for each whole day of transit (mid-transit)."""
    half_days = days_trunc(ARRIVAL, CARRIER) * 12
    return month_start(F.timestamp_add("HOUR", half_days, F.col(CARRIER)))


def otd_by_state(spark: SparkSession, path: str, side: str = "origin", month: str = "2018-03") -> DataFrame:
    """Item rows and on-time rate per seller (origin) or customer (destination) state in one
    purchase month."""
    col = {"origin": "seller_state", "destination": "customer_state"}[side]
    rows = _delivered_items(Tables.at(spark, path), month)
    return rate_by(rows, [F.col(col).alias("state")], on_time()).select(
        F.lit(side).alias("side"), "state", "rows", "on_time", "otd"
    )


def origin_otd_by_month(spark: SparkSession, path: str, state: str = "SP") -> DataFrame:
    """Monthly item rows and on-time rate for sellers in one origin state."""
    rows = _delivered_items(Tables.at(spark, path)).where(F.col("seller_state") == state)
    return rate_by(rows, [month_start(PURCHASE).alias("month")], on_time()).select("month", "rows", "on_time", "otd")


def otd_by_route(spark: SparkSession, path: str, month: str = "2018-03", more_than: int = 40) -> DataFrame:
    """On-time rate and item rows per seller-state-to-customer-state route in one month."""
    rows = _delivered_items(Tables.at(spark, path), month)
    return rate_by(rows, [route().alias("route")], on_time(), more_than=more_than).select("route", "rows", "on_time", "otd")


# Seller-to-customer distance bands in km, left-closed: lower edge, upper edge (None: open).
DISTANCE_BANDS = [(0, 100), (100, 300), (300, 600), (600, 1000), (1000, 2000), (2000, None)]


def distance_band(distance: str = "distance") -> F.Column:
    """The label of a distance's band, such as '100-300'; NULL for an unknown distance."""
    band = F.when(F.lit(False), "")
    for low, high in DISTANCE_BANDS:
        inside = F.col(distance) >= low if high is None else (F.col(distance) >= low) & (F.col(distance) < high)
        band = band.when(inside, f"{low}+" if high is None else f"{low}-{high}")
    return band


def freight_share_by_lane(spark: SparkSession, path: str) -> DataFrame:
    """Freight as a share of item price, and mean delivery days, per route and distance band of
    delivered items: whether customers on slow lanes also pay more. Sums are divided, so dear items
    weigh more; unknown states and distances are groups of their own."""
    t = Tables.at(spark, path)
    orders = orders_with_customer(t).where(delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull())
    priced = t.items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    rows = enrich_items(orders.join(priced, "order_id"), t, products=False)
    lane = F.concat(F.coalesce("seller_state", F.lit("")), F.coalesce("customer_state", F.lit("")))
    return (
        rows.groupBy(lane.alias("route"), distance_band().alias("distance_band"))
        .agg(
            F.count("*").alias("items"),
            F.sum("price").cast("decimal(28,2)").alias("price"),
            F.sum("freight_value").cast("decimal(28,2)").alias("freight"),
            F.avg(days_fraction(ARRIVAL, PURCHASE)).alias("delivery_days"),
        )
        .withColumn("freight_pct", F.try_divide(100 * F.col("freight").cast("double"), F.col("price").cast("double")))
        .select("route", "distance_band", "items", "price", "freight", "freight_pct", "delivery_days")
    )


def route_distance_bands(spark: SparkSession, path: str, more_than: int = 0) -> DataFrame:
    """On-time rate and item rows per seller-state-to-customer-state route and distance band,
    delivered items with a known distance: separates the effect of distance from that of the
    route (a long route with short hauls, a short route with long ones)."""
    t = Tables.at(spark, path)
    orders = orders_with_customer(t).where(delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull())
    rows = enrich_items(orders.join(t.items, "order_id"), t, products=False).where(F.col("distance").isNotNull())
    return rate_by(rows, [route().alias("route"), distance_band().alias("distance_band")], on_time(), more_than=more_than).select(
        "route", "distance_band", "rows", "on_time", "otd"
    )


def category_lane_matrix(spark: SparkSession, path: str, more_than: int = 0) -> DataFrame:
    """On-time rate and item rows per product category and seller-state-to-customer-state
    route, delivered items: tells lanes that are slow for every category from categories
    (bulky goods) that are slow on every lane. Groups kept above ``more_than`` rows."""
    t = Tables.at(spark, path)
    orders = orders_with_customer(t).where(delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull())
    rows = enrich_items(orders.join(t.items, "order_id"), t, distance=False)
    return rate_by(rows, ["category", route().alias("route")], on_time(), more_than=more_than).select(
        "category", "route", "rows", "on_time", "otd"
    )


def outbound_volume(spark: SparkSession, path: str) -> DataFrame:
    """Item rows leaving each seller state over all orders (item-less orders count as '_OUTBOUND')."""
    t = Tables.at(spark, path)
    rows = t.orders.select("order_id").join(t.items.select("order_id", "seller_id"), "order_id", "left")
    rows = rows.join(t.seller_dim.select("seller_id", "seller_state"), "seller_id", "left")
    label = F.concat_ws("", F.col("seller_state"), F.lit("_OUTBOUND"))
    return rows.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def inbound_outbound_lateness(spark: SparkSession, path: str, month: str = "2018-03") -> DataFrame:
    """Per '<state>_OUTBOUND' and '<state>_INBOUND' label in one month (any status): rows, late
    rate, and the most frequent counterpart state among late, on-time and all rows.

    Each item is emitted twice with ``inline`` in a single scan; the modes are map-side partial
    aggregates of value counts per label.
    """
    t = Tables.at(spark, path)
    orders = orders_with_customer(t).where(in_month(PURCHASE, month))
    rows = enrich_items(orders.join(t.items, "order_id", "left"), t, products=False, distance=False)
    rows = rows.withColumn("late", late_flag())
    both = rows.select(
        "late",
        F.inline(
            F.array(
                F.struct(
                    F.concat_ws("", F.col("seller_state"), F.lit("_OUTBOUND")).alias("label"),
                    F.col("customer_state").alias("counterpart"),
                ),
                F.struct(
                    F.concat_ws("", F.col("customer_state"), F.lit("_INBOUND")).alias("label"),
                    F.col("seller_state").alias("counterpart"),
                ),
            )
        ),
    )
    return both.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("late").alias("late_rate"),
        F.mode(F.when(F.col("late") == 1, F.col("counterpart")), deterministic=True).alias("top_counterpart_late"),
        F.mode(F.when(F.col("late") == 0, F.col("counterpart")), deterministic=True).alias("top_counterpart_on_time"),
        F.mode("counterpart", deterministic=True).alias("top_counterpart"),
    )


def corridor_late_rate(spark: SparkSession, path: str, hub: str = "SP") -> DataFrame:
    """Monthly late rate and item rows for non-hub to non-hub, hub to non-hub and non-hub to hub
    routes, over delivered items with arrival and estimate."""
    t = Tables.at(spark, path)
    orders = orders_with_customer(t).where(delivered() & F.col(ARRIVAL).isNotNull() & F.col(ESTIMATE).isNotNull())
    rows = enrich_items(orders.join(t.items, "order_id"), t, products=False, distance=False).where(
        F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull()
    )
    s_hub = F.col("seller_state") == hub
    c_hub = F.col("customer_state") == hub
    corridor = (
        F.when(~s_hub & ~c_hub, "other_to_other").when(s_hub & ~c_hub, "hub_to_other").when(~s_hub & c_hub, "other_to_hub")
    )
    return (
        rows.withColumn("corridor", corridor)
        .where(F.col("corridor").isNotNull())
        .groupBy("corridor", month_start(PURCHASE).alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(late_flag()).alias("late_rate"))
    )


def state_transit_matrix(spark: SparkSession, path: str, min_n: int = 1) -> DataFrame:
    """Late fraction per (mid-transit month, customer state) cell with at least ``min_n`` rows,
    in long form (pivot it on customer_state to draw the matrix)."""
    rows = _delivered_items(Tables.at(spark, path), need_carrier=True).where(F.col("customer_state").isNotNull())
    return (
        rows.groupBy(_transit_month().alias("transit_month"), "customer_state")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(late_flag()).alias("late_rate"))
        .where(F.col("rows") >= min_n)
    )


def state_transit_columns(
    spark: SparkSession, path: str, min_n: int = 1, states: Sequence[str] = ALL_STATES
) -> DataFrame:
    """``state_transit_matrix`` as a table with a row per mid-transit month and a column per state, the
    late fraction in each cell; NULL where a state has fewer than ``min_n`` rows.

    The columns are those of ``states``, whether they occur or not, so the result always has one shape.
    """
    cells = state_transit_matrix(spark, path, min_n)
    return cells.groupBy("transit_month").pivot("customer_state", list(states)).agg(F.first("late_rate"))


def lane_late_trend_frame(t: Tables, hub: str = "SP", min_transit: int = 300, min_purchase: int = 50) -> DataFrame:
    rows = _delivered_items(t).withColumn("late", late_flag())
    both_hub = (F.col("seller_state") == hub) & (F.col("customer_state") == hub)
    transit = (
        rows.where(both_hub & F.col(CARRIER).isNotNull())
        .groupBy(F.lit("hub_hub_transit").alias("lane"), _transit_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("late").alias("late_rate"))
        .where(F.col("rows") >= min_transit)
    )
    lane = F.when(both_hub, "hub_hub").when(
        (F.col("customer_state") == hub) & F.col("seller_state").isNotNull() & (F.col("seller_state") != hub), "other_hub"
    )
    purchase = (
        rows.withColumn("lane", lane)
        .where(F.col("lane").isNotNull())
        .groupBy("lane", month_start(PURCHASE).alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("late").alias("late_rate"))
        .where(F.col("rows") >= min_purchase)
    )
    return transit.unionByName(purchase)


def lane_late_trend(spark: SparkSession, path: str, hub: str = "SP", min_transit: int = 300, min_purchase: int = 50) -> DataFrame:
    """Monthly late fraction of the hub-to-hub lane by mid-transit month, and of the hub-to-hub
    and other-to-hub lanes by purchase month."""
    return lane_late_trend_frame(Tables.at(spark, path), hub, min_transit, min_purchase)


def late_rate_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Late rate of delivered items by the destination's region (27 states in six regions)."""
    rows = _delivered_items(Tables.at(spark, path))
    return rows.groupBy(region_of("customer_state").alias("region")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(late_flag()).alias("late_rate")
    )


def late_map_points(
    spark: SparkSession, path: str, origin: str | None = "SP", extract_path: str | None = None
) -> DataFrame:
    """Map extract: each delivered item from ``origin`` sellers (all when None) with the
    customer's zip point, purchase time and late flag. A CSV copy for the map tool
    is written beside the Parquet extract."""
    t = Tables.at(spark, path)
    rows = _delivered_items(t)
    if origin is not None:
        rows = rows.where(F.col("seller_state") == origin)
    rows = with_points(rows, t, "customer_zip_code_prefix", "latitude", "longitude")
    out = rows.select("order_id", "order_item_id", "customer_state", "latitude", "longitude", PURCHASE, late_flag().alias("late"))
    target = (extract_path or scratch_path(spark, "late-map")).rstrip("/")
    result = through_extract(spark, out, f"{target}/parquet", "late-map")
    write_csv_extract(result, f"{target}/csv")
    return result


def daily_transit_load(spark: SparkSession, path: str) -> DataFrame:
    """Items on the road per destination state and calendar day, those handed over and those arrived
    that day, and the percentage that ends late: congestion beside lateness.

    An item is on the road from its hand-over day to its arrival day. Items are counted on those two
    days only; running sums per state give the load, and days without an event carry it on.
    """
    t = Tables.at(spark, path)
    orders = orders_with_customer(t).where(F.col(CARRIER) <= F.col(ARRIVAL))
    late = late_flag().cast("bigint")
    event = lambda day, came, went: F.struct(
        F.to_date(day).alias("day"), F.lit(came).alias("came"), F.lit(went).alias("went"), late.alias("late")
    )
    items = orders.join(t.items.select("order_id"), "order_id")
    events = items.select("customer_state", F.inline(F.array(event(CARRIER, 1, 0), event(ARRIVAL, 0, 1))))
    per_day = events.groupBy("customer_state", "day").agg(
        F.sum("came").alias("handed_over"),
        F.sum("went").alias("arrived"),
        F.sum(F.col("came") * F.col("late")).alias("late_came"),
        F.sum(F.col("went") * F.col("late")).alias("late_went"),
    )
    days = Window.partitionBy("customer_state").orderBy("day")
    upto = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = per_day.select(
        "*",
        F.sum(F.col("handed_over") - F.col("arrived")).over(upto).alias("after"),
        F.sum(F.col("late_came") - F.col("late_went")).over(upto).alias("late_after"),
        F.coalesce(F.date_sub(F.lead("day").over(days), 1), "day").alias("until"),
    )
    filled = left.withColumn("on", F.explode(F.sequence("day", "until")))
    same = F.col("on") == F.col("day")
    now = lambda count: F.when(same, F.col(count)).otherwise(0)
    return (
        filled.select(
            "customer_state",
            F.col("on").alias("day"),
            (F.col("after") + now("arrived")).alias("in_transit"),
            now("handed_over").alias("handed_over"),
            now("arrived").alias("arrived"),
            (F.col("late_after") + now("late_went")).alias("late"),
        )
        .where("in_transit > 0")
        .withColumn("late_pct", F.lit(100.0) * F.col("late") / F.col("in_transit"))
        .drop("late")
    )
