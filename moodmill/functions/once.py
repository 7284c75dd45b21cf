"""A predicate pushdown barrier that stops the optimizer from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown. Use with ``withColumn``.

    Spark inlines a column's expression into every filter it pushes down, which would parse the same JSON
    or call the same UDF once per predicate. Predicates on a generated column are not pushed below the
    generator, while predicates on other columns still reach the scan.
    """
    return F.explode(F.array(value))
