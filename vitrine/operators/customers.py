"""Recency, frequency and revenue scores of paying customers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import summed
from vitrine.functions.quantiles import exact_quantiles
from vitrine.functions.time import date_of_key

SCORES = 5


def customer_scores(fct_orders: DataFrame) -> DataFrame:
    """Scores from 1 to 5 per customer and currency, among all customers of that currency.

    Orders with recognized revenue, a date and a customer count.  A score is 1 plus the
    number of fifths of the customers that lie strictly below, so equal customers score
    alike.  That is the number of quintiles which a value exceeds, and only these
    quintiles, a few per currency, meet the customers again.
    """
    customers = (fct_orders.where("recognized_revenue > 0 and date_key is not null and customer_key is not null")
                 .groupBy("customer_key", "currency")
                 .agg(F.max("date_key").alias("last"), F.count(F.lit(1)).alias("orders"), summed(F.col("recognized_revenue")).alias("revenue")))
    values = {"recency_score": F.col("last"), "frequency_score": F.col("orders"), "revenue_score": F.col("revenue") * 100}
    measured = F.explode(F.array(*(F.struct(F.lit(name).alias("score"), value.cast("decimal(38,0)").alias("value")) for name, value in values.items())))
    limits = exact_quantiles(customers.select("currency", measured.alias("m")).select("currency", "m.*"), ["currency", "score"], "value",
                             [Fraction(k, SCORES) for k in range(1, SCORES)])
    limits = limits.groupBy(F.col("currency").alias("of")).agg(
        *(F.max(F.when(F.col("score") == name, F.col("quantiles"))).alias(f"{name}_limits") for name in values))
    score = lambda name, value: (1 + F.size(F.filter(f"{name}_limits", lambda limit: value > limit))).cast("int").alias(name)
    return (customers.join(limits, F.col("currency").eqNullSafe(F.col("of")))
            .select("customer_key", "currency", date_of_key(F.col("last")).alias("last_order"), "orders", "revenue",
                    *(score(name, value) for name, value in values.items())))
