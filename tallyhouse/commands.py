"""Command registry. Each command is a function with the signature ``(spark, data_dir, ...)``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.models import queries as models
from tallyhouse.plans import (
    finance_refresh,
    ledger_store,
    loyalty_history,
    price_history,
    report_packs,
    restaurant_jobs,
    stock_close,
)
from tallyhouse.reports.estimates import queries as estimates
from tallyhouse.reports.finance import queries as finance
from tallyhouse.reports.inputs import queries as inputs
from tallyhouse.reports.kitchen import queries as kitchen
from tallyhouse.reports.org import queries as org
from tallyhouse.reports.restaurant import queries as restaurant
from tallyhouse.reports.retail import queries as retail
from tallyhouse.reports.sales import queries as sales
from tallyhouse.streaming import queries as streams

Command = Callable[..., DataFrame]


def _discover_commands(*modules: ModuleType) -> dict[str, Command]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


REPORTS = _discover_commands(
    finance, retail, sales, org, kitchen, restaurant, estimates, inputs
)
MODELS = _discover_commands(models)
JOBS = _discover_commands(
    finance_refresh,
    ledger_store,
    report_packs,
    loyalty_history,
    restaurant_jobs,
    price_history,
    stock_close,
)
STREAMS = _discover_commands(streams)
COMMANDS = {**REPORTS, **MODELS, **JOBS, **STREAMS}
