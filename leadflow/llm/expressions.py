"""Column expressions for word splitting and array operations, all evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_BLOCK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body references it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace (9-13, 32). Null text produces an empty array."""
    normalized = F.coalesce(text, F.lit(""))
    # Replacing bytes and splitting on a single literal character is several times faster than a regular expression.
    for whitespace_char in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(
    items: Column,
    map_fn: Callable[[Column], Column] = lambda x: x,
    data_type: str = "long",
) -> Column:
    """Sum ``map_fn(x)`` over the elements of an array."""
    return F.aggregate(items, F.lit(0).cast(data_type), lambda acc, x: acc + map_fn(x))


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements at each array index, using block sums to limit the cost on long arrays."""

    def split_into_blocks(values: Column) -> Column:
        num_blocks = F.ceil(F.size(values) / _SUM_BLOCK_SIZE).cast("int")
        return F.transform(
            indices(num_blocks),
            lambda i: F.slice(values, i * _SUM_BLOCK_SIZE + 1, _SUM_BLOCK_SIZE),
        )

    def scan_block(block: Column, offset: Column) -> Column:
        return let(
            offset,
            lambda start: F.transform(
                block, lambda _, i: start + total(F.slice(block, 1, i))
            ),
        )

    def scan_all_blocks(blocks: Column) -> Column:
        return let(
            F.transform(blocks, lambda block: total(block)),
            lambda sums: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: scan_block(block, total(F.slice(sums, 1, i))),
                )
            ),
        )

    return let(let(numbers, split_into_blocks), scan_all_blocks)
