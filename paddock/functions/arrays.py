"""Per-wheel arrays as named columns and as rows.

Motion packets store one value per wheel, in the order of ``WHEELS``. Where an
array is NULL or too short the value is NULL; further elements are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.schemas import MOTION_ARRAYS, WHEELS


def wheel_columns(arrays: Iterable[str] = MOTION_ARRAYS) -> list[Column]:
    """One column per array and wheel, such as ``wheelSpeedRL``."""
    return [F.get(name, F.lit(place)).alias(f"{name}{wheel}") for name in arrays for place, wheel in enumerate(WHEELS)]


def wheel_values(array: str) -> Column:
    """The array's (wheel, value) pairs, for exploding into one row per wheel."""
    return F.array(*[F.struct(F.lit(wheel).alias("wheel"), F.get(array, F.lit(place)).alias("value")) for place, wheel in enumerate(WHEELS)])
