"""Job discovery and option parsing. Jobs are the public functions of each ``queries`` module."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "intake",
    "cleaning",
    "quality",
    "publishing",
    "scoring",
    "plans",
    "servicing",
    "streaming",
    "portfolio",
    "learning",
)

Job = Callable[..., DataFrame]
"""A function taking a SparkSession and an input directory. Any other parameters have defaults."""

_RESERVED_PARAMS = ("spark", "data_dir", "lake")
_BOOLEAN_VALUES = {"true": True, "false": False}


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return a package's jobs, keyed by name."""
    module = import_module(f"creditloom.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def accepts_lake(job: Job) -> bool:
    """Check whether the job takes a ``lake`` parameter for persisting output."""
    return "lake" in inspect.signature(job).parameters


def get_option_types(job: Job) -> dict[str, type]:
    """Return the type annotations of the job's non-reserved parameters, keyed by name."""
    parameters = inspect.signature(job).parameters.items()
    return {
        name: param.annotation
        for name, param in parameters
        if name not in _RESERVED_PARAMS
    }


def parse_options(job: Job, raw_options: Mapping[str, str]) -> dict[str, object]:
    """Parse string options into the types declared in the job's signature."""
    option_types = get_option_types(job)
    if unknown := sorted(set(raw_options) - set(option_types)):
        supported = ", ".join(option_types) or "none"
        raise ValueError(
            f"{job.__name__} has no option {unknown[0]}; its options are: {supported}"
        )
    return {
        name: _parse_option_value(text, option_types[name])
        for name, text in raw_options.items()
    }


def _parse_option_value(text: str, annotation: type) -> object:
    value_type = (get_args(annotation) or [annotation])[0]
    if get_origin(annotation) is Sequence:
        return [_parse_option_value(part, value_type) for part in text.split(",")]
    if value_type is bool:
        if text not in _BOOLEAN_VALUES:
            raise ValueError(f"Expected true or false, not {text!r}")
        return _BOOLEAN_VALUES[text]
    return (
        value_type.fromisoformat(text)
        if value_type in (date, datetime)
        else value_type(text)
    )
