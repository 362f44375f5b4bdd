"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike a random number, a hash does not depend on partitioning or row order, so task retries
and reruns give the same result, and any engine with MD5 can reproduce it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    struct,
    substring,
    to_json,
)

from riskloom.schema import KEY

MESSAGE_KEY_COUNT = 11


def key_hash(salt: str, key: str | None = KEY) -> Column:
    """Hash the key to an integer in [0, 2^32) using the first eight hex digits of the MD5 of ``salt:key``.

    If there is no key column, the whole row is hashed.
    """
    key_string = col(key).cast("string") if key else to_json(struct("*"))
    digest = md5(concat(lit(f"{salt}:"), key_string))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def key_to_uniform(salt: str, key: str | None = KEY) -> Column:
    """Map the key to a uniform value in [0, 1). Different salts give independent values."""
    return key_hash(salt, key) / float(2**32)


def message_key(key: str = KEY) -> Column:
    """Return a payment's message key, a string from ``0`` to ``10``."""
    return (key_hash("key", key) % MESSAGE_KEY_COUNT).cast("string")
