"""Builders of small invoice-line tables for the tests."""

from __future__ import annotations

import datetime as dt

from tillroll.sources.tables import INVOICE_LINE_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def lines(spark, rows):
    """rows: (Invoice, StockCode, Description, Quantity, 'YYYY-MM-DD HH:MM', Price, CustomerID, Country)."""
    data = [(r[0], r[1], r[2], r[3], ts(r[4]), r[5], r[6], r[7]) for r in rows]
    return spark.createDataFrame(data, INVOICE_LINE_SCHEMA)
