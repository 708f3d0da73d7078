"""Car sales: normalise a flat dealer export and report on it.

The raw export has one row per sale with the car as free text
(``Brand Model words, colour``) and the buyer as a name with optional
titles. The jobs parse it into country, brand, model, colour and customer
dimensions plus a sales fact, then report prices by brand, year, month and
country. Every function takes and returns DataFrames.
"""

from __future__ import annotations

from opsledger.plans.cars.jobs import (brand_year_price, brands, colors, countries, fact_from_raw,
                                       customer_purchases, customers, good_rows,
                                       load_normalise, models, monthly_price,
                                       monthly_price_filled, null_consumption_pct,
                                       origin_price_range, parse_auto, phone_prefix_count,
                                       raw_validation, reconcile, sales_fact)

__all__ = ["brand_year_price", "brands", "colors", "countries", "customer_purchases", "fact_from_raw",
           "customers", "good_rows", "load_normalise", "models", "monthly_price",
           "monthly_price_filled", "null_consumption_pct", "origin_price_range", "parse_auto",
           "phone_prefix_count", "raw_validation", "reconcile", "sales_fact"]
