"""Numeric helpers: exact sums, NumPy-style rounding, NaN handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Areas are summed as decimals so that the result does not depend on the order
# in which partitions are combined; ties between parishes or parcels are then
# judged on exact sums.  Ten decimals hold every stored hectare value exactly.
EXACT = DecimalType(38, 10)


def exact(c: Column | str) -> Column:
    """Cast a double to the exact decimal type used for area sums."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(EXACT)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL so that sums skip it instead of being poisoned."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale, round half to even, unscale - the rounding NumPy applies.

    Works on doubles; on decimals use ``F.bround`` which is exact.
    """
    col = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)
