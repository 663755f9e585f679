"""Registry of built-in jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemap.plans import (
    clustering,
    diagnostics,
    embeddings,
    evaluation,
    exploration,
    features,
    ingestion,
    scoring,
    segmentation,
    stored_segments,
)
from tastemap.streaming import activity, loading, users

_JOB_MODULES = (
    segmentation,
    ingestion,
    exploration,
    features,
    clustering,
    evaluation,
    scoring,
    diagnostics,
    embeddings,
    stored_segments,
    loading,
    activity,
    users,
)


def description(job: Callable) -> str:
    """Return the job's docstring as plain text. Its first line is a standalone summary."""
    return inspect.getdoc(job).replace("``", "")


def _is_job(function: Callable) -> bool:
    """Check whether a function requires only ``spark`` and ``data_dir`` and returns a DataFrame."""
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and _is_job(member)
}
