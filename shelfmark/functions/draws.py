"""Deterministic hash-based sampling and bucketing of products.

A product's hash is the MD5 digest of ``<seed>:<key>``, normalised to [0, 1) by dividing by 2^128. For a given seed it
depends only on the key, so all rows of a product land in the same split across runs and task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, lit, md5, size, transform

SEED = 123


def is_in_hash_sample(
    key: Column | str, fraction: float | Fraction, seed: int = SEED
) -> Column:
    """Return whether the key's normalised hash is below ``fraction``, comparing all 128 bits exactly."""
    if fraction >= 1:
        return lit(True)
    upper_bound = math.ceil(Fraction(str(fraction)) * 2**128)
    return md5(concat_ws(":", lit(str(seed)), key)) < f"{upper_bound:032x}"


def hash_bucket(key: Column | str, n_buckets: int, seed: int = SEED) -> Column:
    """Return the key's zero-based bucket index, splitting the hash space into ``n_buckets`` equal ranges."""
    lower_bounds = lit(
        [
            f"{math.ceil(Fraction(bucket, n_buckets) * 2**128):032x}"
            for bucket in range(n_buckets)
        ]
    )
    digest = md5(concat_ws(":", lit(str(seed)), key))
    return transform(
        array(digest),
        lambda h: size(F.filter(lower_bounds, lambda bound: bound <= h)) - 1,
    )[0]
