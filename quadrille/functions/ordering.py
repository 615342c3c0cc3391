"""Sort keys that are stable under floating-point error and independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.functions.text import as_column

TIE_DECIMALS = 9
TIE_DIGITS = 10

# Equal results often fall exactly on a rounding boundary. This offset rounds them all up despite floating-point error.
_NOISE_MARGIN = 1e-5

_MIN_EXPONENT = -324
_MAX_EXPONENT = 308


def decimal_key(value: Column | str) -> Column:
    """Return a sort key that treats values equal to nine decimal places as ties."""
    return F.rint(as_column(value) * 10.0**TIE_DECIMALS + _NOISE_MARGIN)


def significant_key(value: Column | str) -> Column:
    """Return a sort key that treats non-negative values equal to ten significant digits as ties.

    Keys are consecutive across powers of ten, so a value that rounds up to the next power ties with it.
    The scaling is applied in two steps so that this also holds for the smallest doubles.
    """
    value = as_column(value)
    exponent = F.least(
        F.greatest(F.floor(F.log10(value)), F.lit(_MIN_EXPONENT)), F.lit(_MAX_EXPONENT)
    )
    mantissa_scale = 10.0 ** (TIE_DIGITS - 1)
    half_scale = F.pow(10.0, exponent / 2)
    return exponent * (9 * mantissa_scale) + F.rint(
        value / half_scale / half_scale * mantissa_scale + _NOISE_MARGIN
    )


def random_key(row_id: Column | str, *seeds: Column | int) -> Column:
    """Hash the seeds and row ID into a deterministic pseudo-random key, uniform over the 64-bit integers."""
    return F.xxhash64(*(F.lit(seed).cast("long") for seed in seeds), row_id)
