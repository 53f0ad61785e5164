"""Reconciliation of a stored summary against one recomputed from the current facts."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit, when


def find_mismatches(
    stored: DataFrame, current: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return mismatched keys, with ``stored_`` and ``current_`` columns for each measure.

    Both summaries must have the same columns and one row per non-null key. ``finding`` is
    ``missing`` for keys only in ``current``, ``obsolete`` for keys only in ``stored``, and
    ``outdated`` for keys whose measures differ.
    """
    measures = [name for name in stored.columns if name not in key_cols]

    def prepare_join_side(df: DataFrame, prefix: str) -> DataFrame:
        prefixed_cols = [col(name).alias(f"{prefix}_{name}") for name in measures]
        return df.select(*key_cols, lit(True).alias(f"_{prefix}"), *prefixed_cols)

    equality_checks = [
        equal_null(f"stored_{name}", f"current_{name}") for name in measures
    ]
    finding = (
        when(isnull("_stored"), "missing")
        .when(isnull("_current"), "obsolete")
        .when(~reduce(operator.and_, equality_checks), "outdated")
    )
    prefixed_cols = [
        f"{prefix}_{name}" for name in measures for prefix in ("stored", "current")
    ]
    joined = prepare_join_side(stored, "stored").join(
        prepare_join_side(current, "current"), list(key_cols), "full"
    )
    return joined.select(*key_cols, finding.alias("finding"), *prefixed_cols).filter(
        isnotnull("finding")
    )
