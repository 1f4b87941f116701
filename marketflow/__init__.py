"""marketflow: an online shop's store data work as Spark DataFrame jobs.

Catalog import and validation, catalog search, order placement and pricing,
order history, sales statistics, the payment/pick-up/delivery lifecycle,
escrow settlement and account upkeep, each written as DataFrame operators
that take whole tables and return whole tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
