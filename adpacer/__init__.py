"""adpacer: budget and bid-target analytics for advertising accounts, on Spark.

The library reads daily platform exports (accounts, campaigns, budgets,
statistics, bid metrics, recommendations) and an exchange-rate table, finds
the campaigns held back by their budget or bid target, estimates the weekly
cost and gain of relaxing each limit, and reports across accounts in one
currency.  Every operation is a DataFrame transformation; see ``adpacer.jobs``
for the named jobs that read a folder of tables.
"""

from adpacer.config import Config

__all__ = ["Config"]
