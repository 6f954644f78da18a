"""Equity signal research on Spark.

Turns a daily asset panel into standardised signals and alphas, evaluates them
with quantile portfolios, information coefficients and factor regressions,
builds constrained mean-variance weights, and reports returns, drawdown,
leverage and turnover. Every operator is a ``DataFrame -> DataFrame``
transformation built from Spark SQL built-ins.
"""

import sys

from pyspark import cloudpickle

# The few Arrow-batched Python steps (small per-group solves, JSON parsing)
# are shipped to executors with their code, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
