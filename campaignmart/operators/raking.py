"""Raking (iterative proportional fitting): weight a subset so that its marginal totals match the population's."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.operators.joins import lookup
from campaignmart.sources.scratch import ScratchSpace, materialize

# Groups with up to this many cells are fitted in a single task, which avoids a shuffle per margin and sweep.
MAX_CELLS_PER_TASK = 200_000


def rake(
    cells: DataFrame, group: str, margins: Sequence[str], sweeps: int
) -> DataFrame:
    """Return the cells that have eligible rows, with the fitted ``weight`` for those rows.

    ``cells`` is a contingency table: one row per group and combination of the margin columns, with its
    ``total_rows`` and ``eligible_rows``. Weights start at 1. Each sweep iterates over the margins and rescales the
    weights so that each category's weighted eligible count equals its total count. Null is its own category.
    """
    cells = materialize(cells.withColumn("weight", F.lit(1.0)))
    max_group_size = cells.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    fit = _fit_by_group if max_group_size <= MAX_CELLS_PER_TASK else _fit_by_joins
    return fit(cells, group, margins, sweeps).filter(F.col("eligible_rows") > 0)


def _fit_by_group(
    cells: DataFrame, group: str, margins: Sequence[str], sweeps: int
) -> DataFrame:
    def fit(table: pa.Table) -> pa.Table:
        total = table["total_rows"].to_numpy()
        eligible = table["eligible_rows"].to_numpy()
        weight = table["weight"].to_numpy()
        margin_codes = [
            table[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            for name in margins
        ]
        for codes in margin_codes * sweeps:
            target = np.bincount(codes, total)
            actual = np.bincount(codes, eligible * weight)
            weight = (
                weight
                * np.divide(target, actual, out=np.ones_like(target), where=actual > 0)[
                    codes
                ]
            )
        return table.drop_columns("weight").append_column("weight", pa.array(weight))

    return cells.groupBy(group).applyInArrow(fit, cells.schema)


def _fit_by_joins(
    cells: DataFrame, group: str, margins: Sequence[str], sweeps: int
) -> DataFrame:
    factor = F.try_divide(
        F.sum("total_rows"), F.sum(F.col("eligible_rows") * F.col("weight"))
    )
    with ScratchSpace(cells.sparkSession) as scratch:
        for margin in list(margins) * sweeps:
            factors = cells.groupBy(group, margin).agg(
                F.coalesce(factor, F.lit(1.0)).alias("_factor")
            )
            joined = lookup(cells, factors, [group, margin], null_safe=True)
            cells = scratch.advance(
                cells,
                joined.withColumn("weight", F.expr("weight * _factor")).drop("_factor"),
            )
        return materialize(cells)
