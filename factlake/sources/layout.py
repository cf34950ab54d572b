"""Table bucketing and partitioning, so that reads for a few issuers can prune partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factlake.errors import ConfigurationError

BUCKET = "issuer_bucket"
BUCKET_SCALE_SETTING = "spark.factlake.bucketScale"

# Spark's partition directory name for a null value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def bucket_scale(spark: SparkSession) -> int:
    """Return the session's bucket count multiplier, which applies to full table writes."""
    scale = spark.conf.get(BUCKET_SCALE_SETTING, "1")
    if not scale.isdecimal() or int(scale).bit_count() != 1:
        raise ConfigurationError(f"{BUCKET_SCALE_SETTING} must be a power of two")
    return int(scale)


def issuer_bucket(num_buckets: int) -> str:
    """Return SQL for a row's bucket ID. With power-of-two counts, finer buckets nest in coarser ones."""
    return f"pmod(hash(cast(cik AS bigint)), {num_buckets})" if num_buckets > 1 else "0"


@dataclass(frozen=True)
class IssuerBuckets:
    """The issuers that hash to the ``chosen`` bucket IDs, given a bucket count of ``buckets``."""

    buckets: int
    chosen: frozenset[int]

    def at(self, num_buckets: int) -> frozenset[int]:
        """Return the bucket IDs that cover these issuers under a different bucket count."""
        min_buckets = min(num_buckets, self.buckets)
        return frozenset(
            n
            for bucket_id in self.chosen
            for n in range(bucket_id % min_buckets, num_buckets, min_buckets)
        )

    def __or__(self, other: IssuerBuckets) -> IssuerBuckets:
        max_buckets = max(self.buckets, other.buckets)
        return IssuerBuckets(max_buckets, self.at(max_buckets) | other.at(max_buckets))

    def __invert__(self) -> IssuerBuckets:
        return IssuerBuckets(self.buckets, frozenset(range(self.buckets)) - self.chosen)

    def among(self, df: DataFrame) -> DataFrame:
        if len(self.chosen) == self.buckets:
            return df
        bucket_ids = ", ".join(map(str, sorted(self.chosen)))
        return df.filter(
            f"{issuer_bucket(self.buckets)} IN ({bucket_ids})"
            if bucket_ids
            else "false"
        )


ALL_ISSUERS = IssuerBuckets(1, frozenset({0}))


@dataclass(frozen=True)
class Layout:
    """A table's partition layout: issuer ``buckets`` first, then the ``partition_by`` columns."""

    buckets: int
    partition_by: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return list(self._values)

    def partition(self) -> Column:
        """Return each row's partition path, such as ``issuer_bucket=3/fy=2020``."""
        segments = (
            F.expr(f"'{name}=' || coalesce(string({expression}), '{NULL_FOLDER}')")
            for name, expression in self._values.items()
        )
        return F.concat_ws("/", *segments)

    def holding(self, issuers: IssuerBuckets, partitions: Iterable[str]) -> set[str]:
        """Prune ``partitions`` to those that may contain rows for the given issuers."""
        if self.buckets < 2:
            return set(partitions)
        bucket_dirs = {
            f"{BUCKET}={bucket_id}" for bucket_id in issuers.at(self.buckets)
        }
        return {path for path in partitions if path.partition("/")[0] in bucket_dirs}

    def with_bucket(self, df: DataFrame) -> DataFrame:
        if self.buckets < 2:
            return df
        return df.withColumn(BUCKET, F.expr(issuer_bucket(self.buckets)))

    def dealt(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns so that file count depends on data size, not task count."""
        df = self.with_bucket(df)
        return df.hint("rebalance", *self.columns) if self.columns else df

    def ordered(self, rebalanced_df: DataFrame) -> DataFrame:
        """Sort by issuer within partitions so that a filter on one issuer can skip row groups."""
        return (
            rebalanced_df.sortWithinPartitions(*self.columns, "cik")
            if self.buckets
            else rebalanced_df
        )

    @property
    def _values(self) -> dict[str, str]:
        bucket_exprs = {BUCKET: issuer_bucket(self.buckets)} if self.buckets > 1 else {}
        return bucket_exprs | {name: name for name in self.partition_by}
