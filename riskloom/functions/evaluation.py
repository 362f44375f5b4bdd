"""Helpers that control how Spark evaluates expensive or large expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that it is evaluated only once per row.

    Predicate pushdown inlines a computed column's expression into the filter, which would parse
    every record again. Filters on a generator's output are not pushed down.
    """
    return explode_outer(array(expr))


def without_whole_stage_codegen_sql(expressions: Iterable[str]) -> list[str]:
    """Return equivalent expressions that disable whole-stage codegen for a large projection.

    Whole-stage codegen would emit a single Java method too large for the JVM to JIT-compile or even load.
    One higher-order function opts the projection out, so its generated code is split into short methods.
    """
    return [
        expression if index else f"transform(array({expression}), same -> same)[0]"
        for index, expression in enumerate(expressions)
    ]
