"""Row-level expressions over multiple columns."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true and false otherwise, never null."""
    return reduce(operator.or_, conditions, F.lit(False)).eqNullSafe(True)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in mapping order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), key)


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit row hash to use in place of a wide row in shuffles and streaming state.

    Null equals null and NaN equals NaN. Spark's hash skips nulls, so their positions are hashed as
    well; otherwise ``(null, "a")`` would collide with ``("a", null)``.
    """
    inputs = [*columns, *[F.isnull(name) for name in columns]]
    return F.struct(
        F.xxhash64(*inputs).alias("high"),
        F.xxhash64(F.lit(1), *reversed(inputs)).alias("low"),
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it.
    Wrapping the value in a generator blocks that predicate pushdown.
    """
    return F.explode(F.array(expression))
