"""Prefix matching as an equi-join."""

from __future__ import annotations

from pyspark.sql import functions as F

def all_prefixes(text_col: str, alias: str = "prefix") -> F.Column:
    """Explode every non-empty prefix of a string column.

    Turns 'name starts with prefix' into an equi-join on the prefix, so no
    nested-loop join is needed whatever the size of the prefix table.
    """
    c = F.col(text_col)
    return F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))),
                                 lambda i: F.substring(c, 1, i))).alias(alias)
