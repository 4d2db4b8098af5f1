"""Reproducible, exact-size train/test splits and folds, computed without shuffling or sorting the input rows."""

import itertools
import math
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence, Sized
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat, conv, lit, md5, struct, substring, when

from holdfast.problem import SEED

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.2
FOLDS = 3
MAX_STRATA = 64

_DRAW_DIGITS = 8
_DIGITS_PER_SCAN = 3
_BUCKETS_PER_SCAN = 16**_DIGITS_PER_SCAN


def draw(key: str, seed: int | str) -> Column:
    """Return a row's sampling hash: the first eight hex digits of the MD5 of '<seed>:<key>'."""
    return substring(
        md5(concat(lit(f"{seed}:"), col(key).cast("string"))), 1, _DRAW_DIGITS
    )


def compute_sampling_hash(key: str, seed: int | str) -> Column:
    """Return the hash from ``draw`` as an integer below 2^32."""
    return conv(draw(key, seed), 16, 10).cast("bigint")


def validate_strata(name: str | None, values: Sized) -> None:
    if len(values) > MAX_STRATA:
        raise ValueError(
            f"{name} is not a class label: it has more than {MAX_STRATA} values"
        )


@dataclass
class _CutoffSearch:
    """Search state for the ``rank``-th of a stratum's ``size`` rows whose hash starts with ``prefix``."""

    stratum: Hashable
    rank: int
    size: int
    prefix: str = ""
    key: Hashable = None

    def narrow(self, buckets: list[Row]) -> None:
        """Narrow the search to the bucket that contains the cutoff row."""
        for stratum, prefix, key, size in buckets:
            if stratum == self.stratum and prefix.startswith(self.prefix):
                if self.rank <= size:
                    self.prefix, self.key, self.size = prefix, key, size
                    return
                self.rank -= size


class RandomOrder:
    """A pseudorandom row order, by sampling hash and then unique key, within each class of the ``strata`` column.

    The rows are never physically sorted. Selecting the first k only requires finding the k-th row and comparing each
    row with that cutoff. The cutoff is found by counting rows per hash prefix, adding three digits with each scan:
    two scans handle ten million rows and four handle a trillion. Only bucket counts are collected to the driver.
    """

    def __init__(
        self, rows: DataFrame, key: str, seed: int | str, strata: str | None = None
    ) -> None:
        self._stratum = col(strata) if strata else lit(None).cast("int")
        self._key_type = rows.schema[key].dataType
        self._place = struct(draw(key, seed).alias("draw"), col(key).alias("key"))
        self._drawn = rows.select(
            self._stratum.alias("stratum"), self._place.alias("place")
        )

        self._buckets = self._count(self._drawn, _DIGITS_PER_SCAN).take(
            MAX_STRATA * _BUCKETS_PER_SCAN + 1
        )
        self._buckets.sort(key=lambda bucket: bucket.prefix)
        self.sizes: Counter = Counter()
        for stratum, _, _, size in self._buckets:
            self.sizes[stratum] += size
        validate_strata(strata, self.sizes)

    def first(self, counts: Mapping[Hashable, int]) -> Column:
        """Return a predicate matching the first ``counts[stratum]`` rows per stratum and all rows of unlisted strata."""
        return (
            self.section({stratum: [count] for stratum, count in counts.items()}) == 0
        )

    def section(self, boundaries: Mapping[Hashable, Sequence[int]]) -> Column:
        """Return each row's 0-based section index; sections end at the cumulative counts in ``boundaries[stratum]``."""
        cutoffs = [
            _CutoffSearch(stratum, boundary, self.sizes[stratum])
            for stratum, stratum_boundaries in boundaries.items()
            for boundary in stratum_boundaries
            if boundary < self.sizes[stratum]
        ]
        self._locate([cutoff for cutoff in cutoffs if cutoff.rank > 0])
        return sum((self._is_after(cutoff).cast("int") for cutoff in cutoffs), lit(0))

    def _is_after(self, cutoff: _CutoffSearch) -> Column:
        cutoff_sort_key = struct(
            lit(cutoff.prefix).alias("draw"),
            lit(cutoff.key).cast(self._key_type).alias("key"),
        )
        return self._stratum.eqNullSafe(cutoff.stratum) & (
            self._place > cutoff_sort_key
        )

    def _locate(self, cutoffs: list[_CutoffSearch]) -> None:
        buckets = self._buckets
        prefix_length = _DIGITS_PER_SCAN
        while cutoffs:
            for cutoff in cutoffs:
                cutoff.narrow(buckets)
            if prefix_length is None:
                return
            candidates_df = self._drawn.filter(
                substring("place.draw", 1, prefix_length).isin(
                    [cutoff.prefix for cutoff in cutoffs]
                )
            )
            is_final_scan = (
                prefix_length >= _DRAW_DIGITS
                or max(cutoff.size for cutoff in cutoffs) <= _BUCKETS_PER_SCAN
            )
            prefix_length = None if is_final_scan else prefix_length + _DIGITS_PER_SCAN
            buckets = sorted(
                self._count(candidates_df, prefix_length).collect(),
                key=lambda bucket: (bucket.prefix, bucket.key),
            )

    @staticmethod
    def _count(hashed_df: DataFrame, prefix_length: int | None) -> DataFrame:
        """Count each stratum's rows by hash prefix, or by full hash and key if ``prefix_length`` is None."""
        prefix = substring("place.draw", 1, prefix_length or _DRAW_DIGITS).alias(
            "prefix"
        )
        key = (lit(0) if prefix_length else col("place.key")).alias("key")
        return hashed_df.groupBy("stratum", prefix, key).count()


def exact_split(
    rows: DataFrame, key: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``subset``: 'test' for exactly ceil(n * test_share) rows, 'train' for the rest, regardless of data layout."""
    order = RandomOrder(rows, key, seed)
    test_count = math.ceil(order.sizes[None] * Fraction(str(test_share)))
    return _with_new_column(
        rows, "subset", when(order.first({None: test_count}), TEST).otherwise(TRAIN)
    )


def stable_split(
    rows: DataFrame, key: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``subset`` from each row's hash alone. The test share is approximate, but a row's assignment never changes."""
    is_test = compute_sampling_hash(key, seed) < test_share * 16**_DRAW_DIGITS
    return _with_new_column(rows, "subset", when(is_test, TEST).otherwise(TRAIN))


def get_train_test_subsets(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a DataFrame with a ``subset`` column."""
    return split.filter(col("subset") == TRAIN).drop("subset"), split.filter(
        col("subset") == TEST
    ).drop("subset")


def assign_stratified_folds(
    rows: DataFrame, key: str, label: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within each class, fold sizes differ by at most one row."""
    order = RandomOrder(rows, key, f"folds-{seed}", strata=label)
    boundaries, assigned_count = {}, 0
    for stratum, size in sorted(order.sizes.items(), key=str):
        # Assign remainder rows round-robin, continuing across classes, so that total fold sizes are balanced too.
        fold_sizes = [
            size // folds + ((fold - assigned_count) % folds < size % folds)
            for fold in range(folds)
        ]
        boundaries[stratum] = list(itertools.accumulate(fold_sizes[:-1]))
        assigned_count += size
    return _with_new_column(rows, "fold", order.section(boundaries) + 1)


def _with_new_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    if name in map(str.lower, rows.columns):
        raise ValueError(f"the rows already have a column {name}; rename it first")
    return rows.withColumn(name, value)
