"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siftwell.plans.basics import columns, rows, storage
from siftwell.plans.cases import queries as cases
from siftwell.plans.posts import queries as posts
from siftwell.plans.retail import queries as retail
from siftwell.plans.streams import queries as streams
from siftwell.plans.tracks import queries as tracks

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in (posts, cases, retail, tracks, streams, storage, rows, columns)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
