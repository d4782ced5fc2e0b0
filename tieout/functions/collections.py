"""Column expressions for cleaning and formatting arrays and maps. A null collection returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dedupe_list(items: Column | str) -> Column:
    """Deduplicate an array, keeping first occurrences in order. Null is treated like any other element."""
    return F.array_distinct(items)


def sort_entries(entries: Column | str, key_field: str = "key") -> Column:
    """Sort map entries, given as an array of structs, by ``key_field``.

    Entries with a null key are dropped. For duplicate keys, the last entry is kept.
    """
    reversed_entries = F.reverse(entries)
    keys = reversed_entries.getField(key_field)
    return F.transform(
        F.sort_array(F.array_distinct(F.array_compact(keys))),
        lambda key: F.element_at(
            reversed_entries, F.array_position(keys, key).cast("int")
        ),
    )


def sort_map(mapping: Column | str) -> Column:
    """Sort a map's entries by key."""
    return F.map_from_entries(sort_entries(F.map_entries(mapping)))


def join_strings(
    items: Column | str, separator: str = ",", keep_blank: bool = False
) -> Column:
    """Join non-null items without trimming. Empty and whitespace-only items are dropped unless ``keep_blank``."""
    filtered_items = (
        items if keep_blank else F.filter(items, lambda item: item.rlike(r"(?U)\S"))
    )
    return F.array_join(filtered_items, separator)


def render_list(items: Column) -> Column:
    """Format an array for display in a single cell, e.g. ``1, None, 3``."""
    return F.array_join(items.cast("array<string>"), ", ", "None")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)
