"""Iterative per-group estimation, for any number and size of groups.

Each group has one row of state. An iteration joins that row to the group's points and aggregates
them, for all unconverged groups at once. Between iterations the state is staged or, if it is small
enough to be broadcast anyway, collected into a local relation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit

from tallyframe.columns import Names, alias_columns, as_names
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.sizing import fits_broadcast
from tallyframe.plans.staging import stage, stage_with_count

CONVERGED = "_settled"
MAX_CONSTANT_ROWS = 1000


@dataclass(frozen=True)
class Points:
    """The distinct points of each group, weighted by `_count` and staged for repeated reads."""

    table: DataFrame
    keys: list[str]

    @classmethod
    def of(cls, frame: DataFrame, by: Names, coordinates: Names) -> Points:
        # Ungrouped data still needs a join key, so use a constant column.
        keys = as_names(by) or ["_whole"]
        grouped = frame.withColumn("_whole", lit(True)).groupBy(
            *keys, *as_names(coordinates)
        )
        return cls(stage(grouped.agg(F.count("*").alias("_count"))), keys)

    def summarise(self, **measures: Column) -> DataFrame:
        return self.table.groupBy(*self.keys).agg(*alias_columns(measures))

    def settle(
        self,
        state: DataFrame,
        measures: Mapping[str, Column],
        update: Callable[[DataFrame], DataFrame],
        max_iterations: int | None = None,
    ) -> DataFrame:
        """Iterate until every row of `state` is `CONVERGED`, and return the final state.

        `measures` aggregate the points and may reference state columns. `update` receives the state
        with those aggregates and returns the next state.
        """
        state_cols = [name for name in state.columns if name not in self.keys]
        aggregates = [
            *(first(name).alias(name) for name in state_cols),
            *alias_columns(measures),
        ]
        state, num_groups = stage_with_count(state)
        materialize = (
            _to_local_relation
            if num_groups <= MAX_CONSTANT_ROWS and fits_broadcast(state)
            else stage
        )
        for iteration in count():
            unconverged = state.filter(~col(CONVERGED))
            if unconverged.isEmpty():
                return state
            if iteration == max_iterations:
                raise RuntimeError(
                    f"Some groups did not settle within {max_iterations} passes"
                )
            points = lookup_join(self.table, unconverged, self.keys, "inner")
            updated = update(points.groupBy(*self.keys).agg(*aggregates)).select(
                *self.keys, *state_cols
            )
            state = materialize(state.filter(CONVERGED).unionByName(updated))


def weighted_sum(value: Column) -> Column:
    """Sum `value` over the points, weighting each by its `_count`."""
    return F.sum(col("_count") * value)


def _to_local_relation(frame: DataFrame) -> DataFrame:
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)
