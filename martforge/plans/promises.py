"""How many days to promise for a new order so that about nine in ten arrive in time.

Past deliveries give the number of days that nine in ten kept to, and how that
differs by distance, by the customer's state and by seller.  A group gets a
factor of its own only where its deliveries differ by more than chance explains.
The factors are stored; new orders are promised from them without learning again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import ntz
from martforge.operators.order_reports import shipment_distances
from martforge.operators.staging import stg_customers
from martforge.session import job_folder

IN_TIME = 0.9
#: Purchases of the last days before learning, some of whose parcels are still on their way, would look too fast.
SETTLED_DAYS = 60
#: Standard errors by which a group's share of deliveries in time must differ from IN_TIME.
CLEARLY = 2.5
KINDS = ("distance", "state", "seller")


def order_traits(latest_orders: DataFrame, stg_order_items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """(order_id, customer's state, groups), all known at purchase; ``latest_orders`` are landed orders, one row each.

    ``groups`` are the (kind, name) that an order belongs to: its distance in
    steps that double, its customer's state and each of its sellers.
    """
    parts = shipment_distances(latest_orders, stg_order_items, customers, sellers, geolocation).groupBy("order_id").agg(
        F.max("distance_km").alias("km"), F.collect_set("seller_id").alias("sellers"))
    states = stg_customers(customers).select("customer_id", F.col("customer_state").alias("state"))

    def group(kind, name):
        return F.when(name.isNotNull(), F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name")))

    groups = F.concat(
        F.array(group("distance", F.floor(F.log2(F.col("km") + 1))), group("state", F.col("state"))),
        F.transform(F.coalesce("sellers", F.array().cast("array<string>")), lambda s: group("seller", s)))
    return latest_orders.select("order_id", "customer_id").join(states, "customer_id", "left").join(parts, "order_id", "left").select(
        "order_id", F.array_compact(groups).alias("groups"))


def learn(latest_orders: DataFrame, traits: DataFrame, now: str) -> DataFrame:
    """(kind, name, factor) from what had arrived by ``now``; kind 'all' holds the days themselves.

    Groups are looked at one kind after another, each by what those before leave
    unexplained.  Without any past delivery there are no rows.
    """
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    past = latest_orders.where((bought < ntz(now) - F.expr(f"INTERVAL {SETTLED_DAYS} DAYS")) & (arrived < ntz(now)) & (arrived > bought))
    days = F.timestamp_diff("SECOND", bought, arrived) / 86400
    usual = past.agg(F.percentile_approx(days, IN_TIME, 10_000).alias("factor")).where("factor IS NOT NULL")
    learned = _stored(usual.select(F.lit("all").alias("kind"), F.lit("").alias("name"), "factor"), "usual-days")
    rows = _stored(past.select("order_id", days.alias("days")).join(traits, "order_id"), "past-deliveries")
    for kind in KINDS:
        ratio = F.col("days") / F.col("promised_days")
        each = promised(rows, learned).join(rows, "order_id").select(ratio.alias("ratio"), F.explode("groups").alias("g")).where(F.col("g.kind") == kind)
        found = each.groupBy("g.kind", "g.name").agg(
            F.percentile_approx("ratio", IN_TIME, 10_000).alias("factor"), F.avg((F.col("ratio") <= 1).cast("int")).alias("share"), F.count("*").alias("n"))
        chance = F.sqrt(IN_TIME * (1 - IN_TIME) / F.col("n"))
        clear = found.where(F.abs(F.col("share") - IN_TIME) > CLEARLY * chance)
        learned = _stored(learned.unionByName(clear.select("kind", "name", "factor")), "delivery-factors")
    return learned


def promised(traits: DataFrame, learned: DataFrame) -> DataFrame:
    """(order_id, promised_days) for each order; of several sellers the slowest counts."""
    usual = learned.where("kind = 'all'").select(F.col("factor").alias("usual"))
    factors = learned.where("kind <> 'all'")
    groups = traits.select("order_id", F.explode("groups").alias("g")).select("order_id", "g.*")
    slowest = groups.join(factors, ["kind", "name"], "left").groupBy("order_id", "kind").agg(F.max(F.coalesce("factor", F.lit(1.0))).alias("factor"))
    product = slowest.groupBy("order_id").agg(F.exp(F.sum(F.log("factor"))).alias("factor"))
    return traits.select("order_id").join(product, "order_id", "left").crossJoin(F.broadcast(usual)).select(  # usual: one row
        "order_id", (F.col("usual") * F.coalesce("factor", F.lit(1.0))).alias("promised_days"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
