"""What every order still owes, and how many orders stood in which status on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import MONEY, money, utc_day


def _total(column: str):
    return F.coalesce(F.col(column), F.lit(0)).cast(MONEY).alias(column)


def payment_settlement(orders: DataFrame, payments: DataFrame, refunds: DataFrame, links: DataFrame) -> DataFrame:
    """One row per order: amounts collected, refunded and still open, and refunds that no payment backs.

    ``links`` pairs refunds with the transactions that paid them. A refund is backed when one of these
    returned money. Only amounts in the order's own currency count, where no currency equals no currency.
    """
    paid = payments.groupBy("order_id", "currency_code").agg(
        F.sum("collected_amount").alias("collected_amount"), F.sum("successful_refund_amount").alias("refunded_amount"))
    returned = payments.where("successful_refund_amount > 0").select(F.col("payment_transaction_id").alias("transaction_id"))
    backed = links.join(returned, "transaction_id", "left_semi").select("refund_id")
    unbacked = refunds.join(backed, "refund_id", "left_anti").groupBy("order_id", "currency_code").agg(
        F.sum("total_refunded_amount").alias("unbacked_refund_amount"))

    def same_order(side: str):
        return F.expr(f"o.order_id = {side}.order_id and o.currency_code <=> {side}.currency_code")

    sums = orders.alias("o").join(paid.alias("p"), same_order("p"), "left").join(unbacked.alias("u"), same_order("u"), "left").select(
        "o.order_id", "o.currency_code", "o.current_total_amount",
        _total("collected_amount"), _total("refunded_amount"), _total("unbacked_refund_amount"))
    still_open = F.col("current_total_amount") - (F.col("collected_amount") - F.col("refunded_amount"))
    return sums.withColumn("open_amount", still_open.cast(MONEY)).withColumn(
        "settled", F.coalesce((F.col("open_amount") == 0) & (F.col("unbacked_refund_amount") == 0), F.lit(False)))


def order_status_history(parsed: DataFrame) -> DataFrame:
    """Orders and their worth per payment and shipping status at the end of every UTC day.

    An order stands in its latest state until a later one replaces it. Orders are not repeated for every
    day: each change takes an order out of one status and puts it into another, and the changes of a
    status are summed up over time.
    """
    state = F.struct(F.upper("o.displayFinancialStatus").alias("financial_status"),
                     F.upper("o.displayFulfillmentStatus").alias("fulfillment_status"),
                     money("o.currentTotalPriceSet.shopMoney.amount").alias("amount"))
    last = parsed.groupBy(F.col("o.id").alias("order_id"), utc_day("order_clock").alias("day")).agg(
        F.max_by(state, F.struct("order_clock", "extracted_at")).alias("state"))
    before = F.lag("state").over(Window.partitionBy("order_id").orderBy("day"))
    moves = last.withColumn("before", before).select("day", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("state").alias("at")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("at"))
    )).alias("move")).where("move.at is not null").select("day", "move.sign", "move.at.*")
    status = ["financial_status", "fulfillment_status"]
    changes = moves.groupBy("day", *status).agg(
        F.sum("sign").alias("orders"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("known"),
        F.sum(F.col("amount") * F.col("sign")).alias("amount"))

    # From here on there is one row per day and status.
    so_far = Window.partitionBy(*status).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    until = F.date_sub(F.lead("day").over(Window.partitionBy(*status).orderBy("day")), 1)
    end = F.max("day").over(Window.partitionBy())
    held = changes.select(
        *status, "day", F.coalesce(until, end).alias("until"), F.sum("orders").over(so_far).alias("order_count"),
        F.sum("known").over(so_far).alias("known"), F.sum("amount").over(so_far).alias("amount"))
    return held.where("order_count > 0").select(
        F.explode(F.sequence("day", "until")).alias("snapshot_day"), *status, "order_count",
        F.when(F.col("known") > 0, F.col("amount")).cast(MONEY).alias("total_amount"))
