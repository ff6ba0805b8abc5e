"""Look-ups of array elements in a small table, without a join.

Joining would mean exploding the arrays, shuffling the rows and putting them together again.
Instead the table becomes a condition in the plan: one set of keys for each value. Spark keeps
the members of a long IN list in a hash set, so an element that isn't in the table costs one
look at the set of all keys, and the others a few more to find their value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With more different values a join is cheaper.
MOST_VALUES = 500


def sets_by_value(table: DataFrame, key: str, value: str, max_entries: int) -> dict | None:
    """The keys of each value; None if there are more than ``max_entries`` or ``MOST_VALUES``.

    If a key repeats, its first row counts.
    """
    rows = table.filter(F.col(key).isNotNull()).select(key, F.col(value).cast("string")).limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        return None
    sets: dict[str | None, list[str]] = {}
    for name, found in {name: found for name, found in reversed(rows)}.items():
        sets.setdefault(found, []).append(name)
    return sets if len(sets) <= MOST_VALUES else None


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_elements(elements: str, sets: dict, value_type: str) -> Column:
    """The value of each element of the array column ``elements``, null where it is in no set."""
    def one_of(keys: list[str]) -> str:
        return f"x IN ({', '.join(map(_literal, keys))})"

    # SQL text takes one call to the JVM; building the condition from Columns takes one for each key.
    sets = {value: keys for value, keys in sets.items() if value is not None}
    cases = " ".join(f"WHEN {one_of(keys)} THEN CAST({_literal(value)} AS {value_type})" for value, keys in sets.items())
    found = f"CASE WHEN {one_of([key for keys in sets.values() for key in keys])} THEN CASE {cases} END END" if sets \
        else f"CAST(NULL AS {value_type})"
    return F.expr(f"transform(`{elements}`, x -> {found})")
