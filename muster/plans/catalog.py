"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from muster.plans.bases import queries as bases
from muster.plans.boards import queries as boards
from muster.plans.events import queries as events
from muster.plans.exports import queries as exports
from muster.plans.portal import queries as portal
from muster.plans.registries import queries as registries
from muster.plans.roster import queries as roster
from muster.plans.trackers import queries as trackers
from muster.plans.trainings import queries as trainings
from muster.plans.upserts import queries as upserts

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        portal,
        trainings,
        bases,
        boards,
        trackers,
        roster,
        upserts,
        exports,
        events,
        registries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
