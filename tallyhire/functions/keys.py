"""Key expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default multiplier of a packed (high, low) id: leaves room for any 32-bit low part.
PACK_BASE = 2 ** 32


def composite_id(hi: Column, lo: Column, base: int = PACK_BASE) -> Column:
    """hi * base + lo as one long, failing the query when lo does not fit below base
    (a packed id must never collide).  Joins and groups should still use the two columns."""
    packed = hi.cast("long") * F.lit(base).cast("long") + lo.cast("long")
    return F.when((lo < 0) | (lo >= base), F.raise_error(F.lit(f"composite_id: low part outside [0, {base})"))) \
        .otherwise(packed)
