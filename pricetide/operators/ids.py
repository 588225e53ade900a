"""Checks that ids derived for new rows collide with no existing id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IdClash(RuntimeError):
    """A derived id equals an existing id of another row, or two new rows share one."""


def check_new_ids(new: DataFrame, existing: DataFrame, column: str, what: str) -> None:
    """Raise :class:`IdClash` when new ids repeat or hit existing ones.

    Both checks are aggregates that return one number to the driver.
    """
    repeated = new.groupBy(column).count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise IdClash(f"new {what} rows share an id")
    clashes = new.select(column).join(existing.select(column), column, "left_semi").limit(1).count()
    if clashes:
        raise IdClash(f"a new {what} id equals an existing one")
