"""Metrics: paid versus captured, undefined tickets, exact rounding, scorecard consistency."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import table
from vitrine.operators import gold as G
from vitrine.operators import metrics as M
from vitrine.operators.silver import stg_order_items, stg_orders, stg_payments
from vitrine.plans.models import order_facts

D = Decimal


def _facts(spark, orders, payments, items=()):
    o = G.fct_orders(stg_orders(table(spark, "shop_orders", orders)),
                     stg_payments(table(spark, "payments", payments)))
    return o, G.fct_order_items(stg_order_items(table(spark, "order_items", list(items))), o)


def test_zero_capture_counts_for_units_not_for_paid_orders(spark):
    orders, items = _facts(
        spark,
        [{"order_id": 1, "currency": "USD", "ordered_at": "2026-03-05T12:00:00Z"}],
        [{"payment_id": 1, "order_id": 1, "amount": "0.00", "status": "captured"}],
        [{"order_id": 1, "variant_id": 7, "qty": 3, "line_total": "9.00"}],
    )
    assert M.paid_orders(orders).first().paid_orders == 0
    assert M.average_ticket(orders).first().average_ticket is None
    assert M.units_sold(items).first().units_sold == 3
    assert M.merchandise_revenue(items).first().merchandise_revenue == D("9.00")


def test_ticket_rounds_half_away_from_zero(spark):
    orders, _ = _facts(
        spark,
        [{"order_id": i, "currency": c, "ordered_at": "2026-03-05T12:00:00Z"}
         for i, c in ((1, "USD"), (2, "USD"), (3, "EUR"), (4, "EUR"), (5, "BRL"), (6, "BRL"), (7, "BRL"))],
        [{"payment_id": 1, "order_id": 1, "amount": "0.02", "status": "captured"},
         {"payment_id": 2, "order_id": 2, "amount": "0.03", "status": "captured"},
         {"payment_id": 3, "order_id": 3, "amount": "0.02", "status": "captured"},
         {"payment_id": 4, "order_id": 4, "amount": "-0.07", "status": "captured"},
         {"payment_id": 5, "order_id": 5, "amount": "10.00", "status": "captured"},
         {"payment_id": 6, "order_id": 6, "amount": "10.00", "status": "captured"},
         {"payment_id": 7, "order_id": 7, "amount": "10.00", "status": "captured"}],
    )
    got = {r.currency: r.average_ticket for r in M.average_ticket(orders).collect()}
    # 0.05 / 2 = 0.025 -> 0.03; -0.05 / 1 paid order -> -0.05; 30 / 3 = 10.
    assert got == {"USD": D("0.03"), "EUR": D("-0.05"), "BRL": D("10.00")}


def test_null_dates_and_currencies_group(spark):
    orders, _ = _facts(
        spark,
        [{"order_id": 1, "currency": None, "ordered_at": None},
         {"order_id": 2, "currency": None, "ordered_at": None},
         {"order_id": 3, "currency": "usd", "ordered_at": "2026-01-31T23:59:59Z"},
         {"order_id": 4, "currency": "USD", "ordered_at": "2026-02-01T00:00:00Z"}],
        [{"payment_id": 1, "order_id": 1, "amount": "5.00", "status": "captured"},
         {"payment_id": 2, "order_id": 2, "amount": "7.00", "status": "captured"}],
    )
    rows = {(r.currency, r.period_start): r.recognized_revenue
            for r in M.recognized_revenue(orders).collect()}
    assert rows == {(None, None): D("12.00"), ("usd", dt.date(2026, 1, 1)): D("0.00"),
                    ("USD", dt.date(2026, 2, 1)): D("0.00")}
    quarters = {r.period_start for r in M.recognized_revenue(orders, "quarter").collect()}
    assert quarters == {None, dt.date(2026, 1, 1)}


def test_scorecard_agrees_with_single_metrics(spark, data_dir):
    orders, items = order_facts(spark, os.path.join(data_dir, "sf0.01"))
    card = {(r.currency, r.period_start): r for r in M.sales_scorecard(orders, items).collect()}
    rev = {(r.currency, r.period_start): r[2] for r in M.recognized_revenue(orders).collect()}
    paid = {(r.currency, r.period_start): r[2] for r in M.paid_orders(orders).collect()}
    ticket = {(r.currency, r.period_start): r[2] for r in M.average_ticket(orders).collect()}
    merch = {(r.currency, r.period_start): r[2] for r in M.merchandise_revenue(items).collect()}
    units = {(r.currency, r.period_start): r.u for r in
             items.where("has_captured_payment").withColumn(
                 "period_start", F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month"))
             .groupBy("currency", "period_start").agg(F.sum("qty").alias("u")).collect()}
    assert set(card) == set(rev) | set(merch)
    for k, r in card.items():
        assert r.recognized_revenue == rev.get(k)
        assert r.paid_orders == paid.get(k)
        assert r.average_ticket == ticket.get(k)
        assert r.merchandise_revenue == merch.get(k, D("0"))
        assert r.units_sold == units.get(k, 0)
