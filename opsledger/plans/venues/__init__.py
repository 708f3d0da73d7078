"""Venues: normalise daily reports of a city's cafés, bars, restaurants and
pizzerias, then rank them, compare years, query their JSON menus and join
them spatially (nearest same-type venue, districts)."""

from opsledger.plans.venues import jobs

__all__ = ["jobs"]
