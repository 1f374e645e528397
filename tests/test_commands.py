"""Check that every public query function is registered in ``COMMANDS``."""

import importlib
import inspect
import pkgutil

import tallyhouse
from tallyhouse import models, reports, streaming
from tallyhouse.commands import COMMANDS


def test_every_public_query_function_is_registered_as_command():
    package_modules = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (models, reports, streaming)
    )
    module_names = [module.name for modules in package_modules for module in modules]
    for module in (
        importlib.import_module(name)
        for name in module_names
        if name.endswith(".queries")
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                assert COMMANDS.get(name) is function, name
