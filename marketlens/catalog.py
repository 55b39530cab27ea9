"""Query registry: the public functions of the ``queries`` modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlens.jobs import queries as jobs
from marketlens.models import queries as models
from marketlens.plans.ads import queries as ads
from marketlens.plans.listings import queries as listings
from marketlens.plans.messages import queries as messages
from marketlens.plans.quality import queries as quality
from marketlens.plans.returns import queries as returns
from marketlens.plans.sales import queries as sales
from marketlens.plans.stock import queries as stock
from marketlens.plans.traffic import queries as traffic

# Each query takes a SparkSession and the source table directory; other parameters have defaults.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        returns,
        quality,
        jobs,
        sales,
        listings,
        stock,
        ads,
        traffic,
        messages,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
