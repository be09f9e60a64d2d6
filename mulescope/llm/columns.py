"""Keeping the columns of a given table apart from those that an operator works with or adds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: tuple[str, ...]) -> DataFrame:
    """``docs`` with every column but the ``used`` ones under a numbered name, which no operator has."""
    return docs.toDF(*(name if name in used else f"_given_{i}" for i, name in enumerate(docs.columns)))


def put_back(result: DataFrame, docs: DataFrame, used: tuple[str, ...], added: tuple[str, ...]) -> DataFrame:
    """The columns of ``docs`` under their own names, then the ``added`` ones.

    An added column gets underscores at its end until ``docs`` has no column of that name.
    """
    taken = {name.lower() for name in docs.columns}
    given = [F.col(name if name in used else f"_given_{i}").alias(name) for i, name in enumerate(docs.columns)]
    for name in added:
        free = name
        while free.lower() in taken:
            free += "_"
        given.append(F.col(name).alias(free))
    return result.select(given)
