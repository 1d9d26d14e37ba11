"""Array expressions optimized for large arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
)


def evaluate_once(**columns: Column) -> Column:
    """Select named expressions so that each is evaluated once per row.

    Spark inlines an aliased expression into the filters and array functions that reference it,
    which repeats expensive work. It never inlines the output of a generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def count_below(entries: Column | str, field: str, bound: Column) -> Column:
    """Count the ``entries`` with ``field`` below ``bound``. They must be sorted ascending by it.

    Uses binary search, because Spark's built-in lookups are linear scans, even on maps.
    """

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(get(entries, candidate - 1)[field] < bound, candidate).otherwise(
            acc
        )

    highest_bit = length(F.bin(size(entries))) - 1
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)


def find_sorted(entries: Column | str, field: str, target: Column) -> Column:
    """Return the first entry matching ``target`` in an array sorted ascending by ``field``, or null."""
    candidate = array(get(entries, count_below(entries, field, target)))
    return get(F.filter(candidate, lambda entry: entry[field] == target), 0)
