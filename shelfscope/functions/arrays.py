"""Array expressions that process per-file data within a single row to avoid shuffles."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    from_json,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def find_header_index(headers: Column, aliases: Sequence[str]) -> Column:
    """Return the zero-based header index of the first matching alias, or null if none matches."""
    positions = array(*[array_position(headers, alias) for alias in aliases])
    return (get(array_remove(positions, 0), 0) - 1).cast("int")


def distinct_header_indices(headers: Column) -> Column:
    """Return the zero-based index of the first occurrence of each distinct non-null header."""

    def find_first_indices(header_array: Column) -> Column:
        names = array_distinct(array_compact(header_array))
        return transform(
            names, lambda name: (array_position(header_array, name) - 1).cast("int")
        )

    return evaluate_once(headers, find_first_indices)


def search_sorted(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array of length ``size``, using binary search."""
    steps = array_literal([2**bit for bit in reversed(range(size.bit_length()))], "int")

    def binary_search(inputs: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(
                get(inputs.elements, count + step - 1) <= inputs.value, count + step
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)

    return evaluate_once(
        struct(sorted_array.alias("elements"), value.alias("value")), binary_search
    )


def deduplicate_map_entries(entries: Column) -> Column:
    """Deduplicate map entries by key, keeping each key's last value at the position of its first occurrence."""

    def find_key_boundaries(sorted_entries: Column, offset: int) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry.key.eqNullSafe(get(sorted_entries, i + offset).key),
        )

    def get_first_last_indices(sorted_entries: Column) -> Column:
        return zip_with(
            find_key_boundaries(sorted_entries, -1),
            find_key_boundaries(sorted_entries, 1),
            lambda first, last: struct(
                first.place.alias("first"), last.place.alias("last")
            ),
        )

    indexed_keys = transform(
        entries, lambda entry, i: struct(entry.key.alias("key"), i.alias("place"))
    )
    index_pairs = sort_array(
        evaluate_once(sort_array(indexed_keys), get_first_last_indices)
    )
    return transform(index_pairs, lambda pair: get(entries, pair["last"]))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array of any length from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator that explodes each input row into one row per record, with the record keys as columns."""
    structs = [
        struct(*[value.alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def expand_struct(value: Column) -> Column:
    """Return a generator that expands an expensive struct expression into columns.

    With a plain ``select``, predicate pushdown would copy the expression into every
    downstream filter on those columns. A generator blocks that pushdown.
    """
    return inline(array(value))
