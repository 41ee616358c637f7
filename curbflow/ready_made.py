"""Discover dataset jobs: public functions with the signature ``(spark, data_dir) -> DataFrame``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from curbflow import models, plans, streaming


def discover_dataset_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = (
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming, models)
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return dict(
        member
        for module in modules
        for member in inspect.getmembers(module, _is_ready_made)
    )


def _is_ready_made(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
