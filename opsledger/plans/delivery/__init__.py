"""Food delivery: users, orders, status history, order lines, a dish
catalogue with price periods, and the app's event log.

Jobs type and validate the raw tables, report on orders, payments, prices
and preferences, and analyse the event log (deduplication, sessions,
clustered storage, approximate distinct counts).
"""

from opsledger.plans.delivery import jobs

__all__ = ["jobs"]
