"""Every job by name: the public ``job(spark, root, ...)`` functions of the plan modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from contrail.plans import history, ingest, legs, live, messages, spatial, streams, traffic

MODULES = (live, history, legs, traffic, messages, spatial, ingest, streams)


def jobs() -> dict[str, Callable]:
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return out
