"""Array expressions that scale to texts with a large number of matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running ``combine`` aggregate of an array of longs: an initial 0, then one result per element.

    Values are processed in blocks because each append copies the array.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        initial_values = scan(
            F.transform(blocks, lambda block: F.aggregate(block, zero, combine)), zero
        )
        scanned = F.zip_with(
            blocks,
            initial_values,
            lambda block, initial: F.slice(scan(block, initial), 2, _BLOCK_SIZE),
        )
        return F.array_prepend(F.flatten(F.array_compact(scanned)), zero)

    return let(let(values, split_into_blocks), scan_blocks)


def packed_length(text: Column) -> Column:
    """Pack a text's code point length (high 32 bits) and byte length (low 32 bits) into a long.

    A sum of packed lengths is a packed *position*.
    """
    return F.shiftleft(F.length(text).cast("long"), 32) + F.octet_length(text)


def code_point_offset(position: Column) -> Column:
    """Extract the code point offset from a packed position."""
    return F.shiftright(position, 32)


def byte_offset(position: Column) -> Column:
    """Extract the byte offset from a packed position."""
    return position.bitwiseAND(0xFFFFFFFF).cast("int")
