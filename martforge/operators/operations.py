"""Reports for those who run the shop: each day at a glance, rows that never reach a fact, words of bad reviews."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = r"(?:\p{L}\p{M}*|\p{Nd})+"


def daily_operations(latest_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """One row per calendar day from the first purchase to the last: orders, their value, and parcels under way.

    ``latest_orders`` are staged orders, one row each.  A parcel is under way
    from the day the carrier got it until the day before it arrived; without a
    delivery time only while its order is 'shipped'.  Each parcel becomes two
    events, one up and one down, so days are summed up and never joined by range.
    """
    values = stg_order_items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("value"))
    o = latest_orders.join(values, "order_id", "left").select(
        F.to_date("order_purchase_ts").alias("bought"), "value",
        F.to_date("order_delivered_carrier_ts").alias("sent"), F.to_date("order_delivered_customer_ts").alias("arrived"),
        F.to_date("order_estimated_delivery_ts").alias("due"), (F.col("order_status") == "shipped").alias("shipped"))
    under_way = F.col("sent").isNotNull() & F.coalesce(F.col("arrived") > F.col("sent"), F.col("arrived").isNull() & F.col("shipped"))
    late_from = F.when(F.col("due").isNotNull(), F.greatest("sent", "due"))
    late = under_way & late_from.isNotNull() & (F.col("arrived").isNull() | (F.col("arrived") > late_from))

    def event(when: Column, day: Column, orders: int = 0, value: Column | None = None, moving: int = 0, overdue: int = 0) -> Column:
        return F.when(when & day.isNotNull(), F.struct(
            day.alias("day"), F.lit(orders).alias("orders"), (F.lit(None) if value is None else value).cast("decimal(28,2)").alias("value"),
            F.lit(moving).alias("moving"), F.lit(overdue).alias("overdue")))

    events = F.array_compact(F.array(
        event(F.lit(True), F.col("bought"), orders=1, value=F.col("value")),
        event(under_way, F.col("sent"), moving=1), event(under_way, F.col("arrived"), moving=-1),
        event(late, late_from, overdue=1), event(late, F.col("arrived"), overdue=-1)))
    days = o.select(F.explode(events).alias("e")).groupBy("e.day").agg(*[F.sum(f"e.{c}").alias(c) for c in ("orders", "value", "moving", "overdue")])

    ends = o.agg(F.min("bought").alias("first"), F.max("bought").alias("last"))
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("day"), F.lit(True).alias("listed"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row for each day, whatever the number of orders
    running = calendar.join(days, "day", "full").select(
        "day", "listed", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("value", F.lit(0)).cast("decimal(28,2)").alias("order_value"),
        F.coalesce(F.sum("moving").over(so_far), F.lit(0)).alias("in_transit"), F.coalesce(F.sum("overdue").over(so_far), F.lit(0)).alias("overdue"))
    return running.where("listed").select(
        F.col("day").alias("calendar_date"), "orders", "order_value",
        F.sum("order_value").over(Window.orderBy("day").rowsBetween(-27, 0)).cast("decimal(28,2)").alias("value_28d"), "in_transit", "overdue")


def _reasons(*named: tuple[str, Column]) -> Column:
    return F.concat_ws("; ", *[F.when(applies, name) for name, applies in named])


def rows_missing_from_facts(orders: DataFrame, order_items: DataFrame, order_payments: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Landed lines, payments and reviews that no fact holds, with the reasons and the money involved.

    Payments and reviews of unknown orders stay in their facts; lines don't.
    Signs are those of the landed amounts, before any rounding.
    """
    def listed(rows: DataFrame, table: str, record: str, reasons: Column, amount: Column) -> DataFrame:
        found = rows.select(
            F.lit(table).alias("table_name"), "order_id", F.col(record).cast("string").alias("record_id"),
            reasons.alias("reasons"), amount.cast("decimal(18,4)").alias("amount"))
        return found.where("reasons <> ''")

    known = orders.select("order_id").distinct().withColumn("known", F.lit(True))
    price, value, score = F.col("price"), F.col("payment_value"), F.col("review_score")
    lines = listed(
        order_items.join(known, "order_id", "left"), "order_items", "order_item_id",
        _reasons(("price missing", price.isNull()), ("price negative", price < 0), ("order unknown", F.col("known").isNull())), price)
    payments = listed(order_payments, "order_payments", "payment_sequential", _reasons(("value missing", value.isNull()), ("value negative", value < 0)), value)
    valid = F.coalesce(score.try_cast("int").between(1, 5), F.lit(False))
    reviews = listed(order_reviews, "order_reviews", "review_id", _reasons(("score missing", score.isNull()), ("score invalid", score.isNotNull() & ~valid)), F.lit(None))
    return lines.unionByName(payments).unionByName(reviews)


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Letters and their accents as one character where there is one, which no built-in function does."""
    return text.str.normalize("NFC")


def review_words(stg_order_reviews: DataFrame) -> DataFrame:
    """Per word: reviews that have it, those of them scored 1 or 2, and how much more often than in all reviews that is.

    A word is a run of letters and digits, whatever its case.  Each review
    counts once per word; reviews without title and message don't count.
    """
    said = stg_order_reviews.where("review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL")
    said = said.select((F.col("review_score") <= 2).alias("low"), F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message")).alias("text"))
    words = said.select("low", F.explode(F.array_distinct(F.regexp_extract_all(_composed("text"), F.lit(WORD), F.lit(0)))).alias("word"))
    each = words.groupBy("word").agg(F.count("*").alias("reviews"), F.count_if("low").alias("low_reviews"))
    total = said.agg(F.count("*").alias("n"), F.count_if("low").alias("l"))
    lift = F.when(F.col("l") > 0, (F.col("low_reviews") / F.col("reviews")) / (F.col("l") / F.col("n")))
    return each.crossJoin(F.broadcast(total)).select("word", "reviews", "low_reviews", lift.alias("low_lift"))  # total: one row
