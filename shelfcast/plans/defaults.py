"""Defaults shared by the predefined queries."""

import os
from datetime import date

from pyspark.sql import SparkSession

from shelfcast.errors import OptionError
from shelfcast.models.boosting import Budget
from shelfcast.models.ensemble import TreeEnsemble, load_exported_model
from shelfcast.sources.tables import MODEL_NODES

BUDGET_ENV_VAR = "SHELFCAST_BUDGET"

CURRENT_MODEL = "current"
CANDIDATE_MODEL = "candidate"
BACKTEST_ORIGINS = (date(2022, 10, 3), date(2022, 10, 31), date(2022, 11, 28))


def resolve_budget(budget: Budget | None) -> Budget:
    """Return ``budget`` if provided, otherwise the default training budget with ``SHELFCAST_BUDGET`` overrides.

    Set the variable, e.g. to ``trials=3,trees=20``, for a cheaper test run. Nothing else reduces the default budget.
    """
    if budget is not None:
        return budget
    env_value = os.environ.get(BUDGET_ENV_VAR, "")
    try:
        overrides = (entry.split("=") for entry in env_value.split(",") if entry)
        return Budget(**{name.strip(): int(value) for name, value in overrides})
    except (TypeError, ValueError) as error:
        raise OptionError(
            f"{BUDGET_ENV_VAR} must read like trials=3,trees=20,patience=5, not {env_value}"
        ) from error


def load_current_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the exported model currently in use."""
    return load_exported_model(MODEL_NODES.load(spark, data_dir), CURRENT_MODEL)
