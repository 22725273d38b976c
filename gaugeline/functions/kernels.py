"""Gaussian weights and the sum and product kernels that combine them."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.options import require_choice

Kernel = Literal["sum", "product"]

KERNELS: tuple[Kernel, ...] = ("sum", "product")


def gaussian(distance: Column, bandwidth: Column | float) -> Column:
    """Return ``exp(-(distance / bandwidth) ** 2)``, which is 1 at zero distance and about 0.37 at one bandwidth."""
    return F.exp(-F.pow(distance / bandwidth, 2))


def combine_weights(weights: Sequence[Column], kernel: Kernel) -> Column:
    """Add the weights (``"sum"``) or multiply them (``"product"``)."""
    require_choice("kernel", kernel, KERNELS)
    return reduce(operator.add if kernel == "sum" else operator.mul, weights)
