"""Columns that travel through an Arrow step untouched, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Carried:
    """The columns of a DataFrame other than ``replaced``, as one struct column."""

    def __init__(self, docs: DataFrame, replaced: set[str]) -> None:
        self.names = [c for c in docs.columns if c not in replaced]

    def row(self) -> Column:
        own = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(self.names)]
        return F.struct(*own, F.lit(0).alias("filled")).alias("row")

    def columns(self) -> list[Column]:
        return [F.col(f"row.c{i}").alias(c) for i, c in enumerate(self.names)]
