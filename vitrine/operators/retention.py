"""How many customers of each monthly cohort pay again in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.time import date_of_key


def customer_retention(fct_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers of each cohort with a paying order, by months since the cohort's own.

    A customer belongs to the month of their first order with recognized revenue; orders
    without a date or a known customer do not count.  Orders are reduced to one row per
    customer and month before anything else, so a customer with very many is no burden.
    """
    months = (fct_orders.where("recognized_revenue > 0 and date_key is not null and customer_key is not null")
              .select("customer_key", F.trunc(date_of_key(F.col("date_key")), "month").alias("month")).distinct()
              .join(dim_customer.select("customer_key"), "customer_key", "left_semi"))
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    offset = F.months_between("month", "cohort_month").cast("int")
    counts = (months.withColumn("cohort_month", cohort).groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("customers")))
    # Everyone is present in their cohort's own month.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))
