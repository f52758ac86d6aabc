"""Split a table into batches by arrival time."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import in_half_open_range


def split_into_arrival_batches(
    df: DataFrame, id_cols: Sequence[str], arrival_col: str, cutoffs: Sequence[date]
) -> dict[str, DataFrame]:
    """Split `df` at the cutoff dates and return the non-empty batches by name.

    The first and last ranges are open-ended. A batch name contains its bounds and an
    order-independent checksum of `id_cols`. Different rows within the same bounds produce a
    different name, so a job that skips committed batches still processes them.
    """
    ranges = {
        f"{since or 'start'}_{until or 'end'}": in_half_open_range(
            arrival_col, since, until
        )
        for since, until in pairwise([None, *sorted(cutoffs), None])
    }
    id_hash = F.xxhash64(*id_cols).cast("decimal(28,0)")
    checksums = df.agg(
        *[F.sum(F.when(in_range, id_hash)) for in_range in ranges.values()]
    ).first()
    return {
        f"{bounds}_{int(checksum) % 2**64:016x}": df.filter(in_range)
        for (bounds, in_range), checksum in zip(ranges.items(), checksums)
        if checksum is not None
    }
