"""Business constants shared by models, checks and reports."""

from __future__ import annotations

import datetime as dt

# The fixed reporting calendar: first and last day, both included (368 days).
CALENDAR_START = dt.date(2024, 12, 31)
CALENDAR_END = dt.date(2026, 1, 2)

# Currency that all rates are quoted against; its own rate is always 1.0.
BASE_CURRENCY = "USD"

# Rate used when an order line finds no daily rate.
DEFAULT_FX_RATE = 1.0

# Order statuses the order system is known to emit (exact staged text).
ORDER_STATUSES = ("placed", "shipped", "delivered", "cancelled", "returned")

# Order currencies the shop is known to sell in (exact staged text).
ORDER_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "CAD")

# Static one-day rate snapshot used when no rate document yields a quote:
# quote-currency units per US dollar on 2025-01-01.
FALLBACK_RATE_DATE = "2025-01-01"
FALLBACK_RATES = (("EUR", 0.92), ("GBP", 0.79), ("JPY", 157.0), ("CAD", 1.44))

# Source freshness limits, in seconds of load age.
FRESHNESS_WARN_AFTER = 24 * 3600
FRESHNESS_ERROR_AFTER = 48 * 3600

# Largest row count a lookup table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Rows that one task gets at most, on average, where ids are sorted or counted.
ROWS_PER_TASK = 500_000
