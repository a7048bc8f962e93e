"""Top-k rows, globally or per group, with a total tie order.

Every ranking in the project breaks ties on named columns, NULLs last, so the
winner never depends on partitioning. Without groups the plan is Spark's
`TakeOrderedAndProject` (each task keeps its own k rows, then one merge); with
groups it is `row_number` over a partitioned window, which Catalyst turns into
a partial `WindowGroupLimit` before the shuffle, so a hot group never ships
more than k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One sort key: a column name and a direction; NULLs always sort last."""

    column: str
    descending: bool = False

    def expr(self) -> Column:
        c = F.col(self.column)
        return c.desc_nulls_last() if self.descending else c.asc_nulls_last()


def asc(column: str) -> Order:
    return Order(column, False)


def desc(column: str) -> Order:
    return Order(column, True)


def top_rows(
    df: DataFrame,
    order: Sequence[Order],
    k: int = 1,
    by: Sequence[str] = (),
    rank_column: str | None = None,
) -> DataFrame:
    """The first `k` rows by `order`, per group of `by` (or overall).

    With `rank_column`, the 1-based position is kept in that column.
    """
    sort = [o.expr() for o in order]
    if not by:
        out = df.orderBy(*sort).limit(k)
        if rank_column:
            # k is small here, so numbering the already-limited rows is cheap.
            out = out.withColumn(rank_column, F.row_number().over(Window.orderBy(*sort)))
        return out
    rn = "__rn"
    w = Window.partitionBy(*by).orderBy(*sort)
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= k)
    if rank_column:
        return out.withColumnRenamed(rn, rank_column)
    return out.drop(rn)
