"""Equal-width binning with left-closed or right-closed intervals."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """Bins of ``width`` from ``lo`` to ``hi``. A bin is identified by its lower edge."""

    lo: int
    hi: int
    width: int

    def __post_init__(self) -> None:
        if self.width <= 0 or self.hi <= self.lo or (self.hi - self.lo) % self.width:
            raise ValueError(
                f"{self.lo}..{self.hi} does not divide into bins of {self.width}"
            )

    def lower_edges(self) -> Column:
        """Return an array with the lower edge of every bin."""
        return F.sequence(
            F.lit(self.lo), F.lit(self.hi - self.width), F.lit(self.width)
        )

    def left_closed(self, value: Column) -> Column:
        """Return the ``[a, b)`` bin of a value. As in a histogram, the last bin includes ``hi``."""
        edge = self.lo + F.floor((value - self.lo) / self.width) * self.width
        in_range = value.between(self.lo, self.hi)
        return F.when(in_range, F.least(edge, F.lit(self.hi - self.width))).cast("int")

    def right_closed(self, value: Column) -> Column:
        """Return the ``(a, b]`` bin of a value; null outside ``(lo, hi]``."""
        edge = self.lo + (F.ceil((value - self.lo) / self.width) - 1) * self.width
        return F.when((value > self.lo) & (value <= self.hi), edge).cast("int")

    def label(self, value: Column) -> Column:
        """Return the ``(a, b]`` bin of a value as a string, such as ``(100, 200]``."""
        edge = self.right_closed(value)
        return F.concat(F.lit("("), edge, F.lit(", "), edge + self.width, F.lit("]"))
