"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    greatest,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
)

# The ASCII whitespace characters, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda element: body(element))[0]


def byte_chunks(data: Column, chunk_bytes: int) -> Column:
    """Split a binary value into an array of chunks of up to ``chunk_bytes``, always returning at least one."""

    def split_chunks(value: Column) -> Column:
        starts = sequence(
            lit(1), greatest(lit(1), octet_length(value)), lit(chunk_bytes)
        )
        return transform(starts, lambda start: substring(value, start, chunk_bytes))

    return let(data, split_chunks)
