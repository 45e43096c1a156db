"""Arrow-batched pandas UDF construction for series -> series helpers."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def vectorized(fn: Callable, return_type: T.DataType | str, n_args: int = 1):
    """Wrap ``fn(series, ...) -> series`` as a scalar pandas UDF (Arrow batches)."""
    def wrapper(*cols):
        return fn(*cols)
    params = {f"a{i}": pd.Series for i in range(n_args)}
    params["return"] = pd.Series
    import inspect
    wrapper.__signature__ = inspect.Signature(
        [inspect.Parameter(f"a{i}", inspect.Parameter.POSITIONAL_OR_KEYWORD, annotation=pd.Series)
         for i in range(n_args)], return_annotation=pd.Series)
    wrapper.__annotations__ = params
    wrapper.__name__ = getattr(fn, "__name__", "vectorized")
    from pyspark.sql import SparkSession
    from tidewater.session import ship_package
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return F.pandas_udf(wrapper, return_type)
