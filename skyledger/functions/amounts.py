"""Parse and sum JSON objects that map order ids to amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    format_string,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from skyledger.functions.cells import number
from skyledger.functions.expressions import bind

# Text that precedes the total in a report line.
REPORT_PREFIX = "Total order value is: "

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def _parse_tagged_entries(payload: Column | str) -> Column:
    """Parse the payload into string entries, keeping duplicate keys; null unless it is exactly one strict JSON object.

    ``from_json`` does not distinguish "5" from 5 and ignores trailing content. To detect both, every string is prefixed
    with '$', and the payload is wrapped in an array ending in a sentinel whose untagged key no payload can produce.
    """
    tagged = regexp_replace(payload, _JSON_STRING, r'"\$$1')
    wrapped = concat(lit("["), tagged, lit(',{"end":0}]'))
    return bind(
        from_json(wrapped, "array<map<string, string>>", _STRICT_JSON),
        lambda items: when(
            map_contains_key(get(items, 1), "end"), map_entries(get(items, 0))
        ),
    )


def _deduplicate_keys(entries: Column) -> Column:
    """Keep the last entry for each key. Sorting avoids a quadratic number of comparisons on large payloads."""
    indexed = transform(
        entries,
        lambda entry, index: struct(entry["key"], index.alias("index"), entry["value"]),
    )
    return bind(
        sort_array(indexed),
        lambda ordered: F.filter(
            ordered,
            lambda entry, i: ~entry["key"].eqNullSafe(get(ordered, i + 1)["key"]),
        ),
    )


def parse_amounts(payload: Column | str) -> Column:
    """Parse the payload into an array of (order_id, amount), or null if it is invalid.

    Duplicate keys keep their last value. A payload is valid if it is exactly one strict JSON object and every value
    left after deduplication is a finite JSON number.
    """
    orders = transform(
        _deduplicate_keys(_parse_tagged_entries(payload)),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("order_id"),
            number(entry["value"]).alias("amount"),
        ),
    )
    return bind(
        orders,
        lambda parsed: when(
            forall(parsed, lambda order: order["amount"].isNotNull()), parsed
        ),
    )


def total_amount(amounts: Column | str) -> Column:
    """Sum the parsed amounts, returning 0 for an empty JSON object and null for an invalid payload."""
    return aggregate(amounts, lit(0.0), lambda total, order: total + order["amount"])


def report_line(total: Column) -> Column:
    """Format a total as a report line with two decimals and no negative zero; null if the total is null."""
    formatted_total = replace(format_string("%.2f", total), lit("-0.00"), lit("0.00"))
    return when(total.isNotNull(), concat(lit(REPORT_PREFIX), formatted_total))
