"""Symbol and name normalization, and surrogate ids derived from natural keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    shiftrightunsigned,
    upper,
    xxhash64,
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DERIVED_ID_FLOOR = 1 << 62


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace. Spark's built-in ``trim`` removes only the ASCII space."""
    return btrim(text, lit(WHITE_SPACE))


def canonical_symbol(symbol: Column | str = "symbol") -> Column:
    """Uppercase and trim a ticker to get its master entity key. The result may be empty."""
    return strip(upper(symbol))


def normalize_name(name: Column | str = "name") -> Column:
    """Lowercase and trim a name for comparison."""
    return strip(lower(name))


def null_if_empty(text: Column | str) -> Column:
    """Convert an empty string to null."""
    return nullif(text, lit(""))


def surrogate_id(*natural_key: Column | str) -> Column:
    """Hash a natural key to a 62-bit id, offset above the range of serial ids.

    The id needs no coordination between tasks and is deterministic across retries. Tables are merged on
    their natural keys, never on this id.
    """
    return shiftrightunsigned(xxhash64(*natural_key), 2) + _DERIVED_ID_FLOOR
