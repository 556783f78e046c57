"""Deterministic fixed-size sampling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from firegrid.sources.storage import materialize


def exact_sample(
    df: DataFrame,
    key: str,
    size: int,
    seed: int = 0,
    usable: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Uniformly sample ``size`` rows that pass the ``usable`` filter, or all if there are fewer.

    Selects the rows with the lowest hashes of their unique ``key``, so the sample is independent of
    input partitioning and order. Only rows below a hash threshold go through ``usable`` and the
    sort; the threshold is raised if too few remain.
    """
    key_hash = xxhash64(lit(seed), key)
    fraction = 2 * size / max(df.count(), 1)
    while True:
        candidates = (
            df if fraction >= 1 else df.filter(key_hash < int(2**64 * fraction) - 2**63)
        )
        sample = materialize(
            usable(candidates).orderBy(key_hash, key).limit(size), "sample"
        )
        if fraction >= 1 or sample.count() == size:
            return sample
        fraction *= 8
