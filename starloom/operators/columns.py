"""Column-level operators: projection with renames, rule overrides, label attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: ``{output name: input column or expression}``, in mapping order."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()])


def override_values(value: Column, key: Column, rules: Mapping[Any, Any]) -> Column:
    """Replace a non-NULL ``value`` by ``rules[key]`` where ``key`` has a rule.

    A NULL value stays NULL, so an override never invents a reference.
    """
    out = value
    for k, replacement in rules.items():
        out = F.when((key == F.lit(k)) & value.isNotNull(), F.lit(replacement)).otherwise(out)
    return out


def map_attributes(key: Column, mapping: Mapping[Any, Sequence[Any]], width: int) -> list[Column]:
    """Attributes derived from a label: ``width`` columns, NULL for labels not in ``mapping``.

    A short mapping is a chain of CASE branches evaluated in place; a long one
    belongs in a broadcast lookup table instead.
    """
    out = []
    for i in range(width):
        expr = None
        for label, values in mapping.items():
            cond = key == F.lit(label)
            expr = F.when(cond, F.lit(values[i])) if expr is None else expr.when(cond, F.lit(values[i]))
        out.append(expr if expr is not None else F.lit(None))
    return out
