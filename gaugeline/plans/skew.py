"""Join strategies for skewed tables, where a single key may account for a large share of the rows.

Most operators do not need these: they first aggregate readings by station and day or month, which
bounds the number of rows per station. These helpers are for operators that must join
unaggregated rows.
"""

import math
import re
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from gaugeline.options import require_choice
from gaugeline.plans.requests import literal_table

JoinType = Literal["inner", "left", "left_semi"]

_JOIN_TYPES = ("inner", "left", "left_semi")
_FIXED_WIDTH = (NumericType, DateType, BooleanType)
_EXACT_TYPES = (IntegralType, StringType, DateType)
_WORD_BYTES = 8

_BUCKETS_PER_PARTITION = 64
_MAX_BUCKETS = 2**18
# Hot bucket threshold and target size of each salted slice, as multiples of the average bucket size.
# Slices are hash-partitioned, so they must be much smaller than a partition to balance the load.
_HOT_SIZE = 16
_SLICE_SIZE = 2
_BLOOM_WORDS = 2**20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, key: str, *more_keys: str) -> DataFrame:
    """Repartition by key with an explicit partition count before a compute-heavy step.

    Adaptive query execution (AQE) coalesces partitions by byte size and would put a small input in
    one task. Spark skips the shuffle if ``df`` was just shuffled by the same keys in the same order.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), key, *more_keys)


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _estimate_field_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, _FIXED_WIDTH):
        return F.lit(_WORD_BYTES)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH
    ):
        payload_bytes = F.array_size(value) * _WORD_BYTES
    else:
        payload_bytes = F.octet_length(value.cast("string"))
    return F.coalesce(payload_bytes, F.lit(0)) + _WORD_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df``, uncompressed, against ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = _broadcast_limit(df.sparkSession)
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(_WORD_BYTES))
    return limit > 0 and (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, otherwise a sort-merge hint. Intended for non-skewed joins."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def _bloom_join(facts: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(_BLOOM_WORDS)).alias("_word")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in bit_positions),
    )
    bloom_filter = lookup.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return facts.join(F.broadcast(bloom_filter), might_contain, how)


def bloom_semi_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``facts`` to rows whose ``key`` may be in ``lookup``, without shuffling ``facts``.

    Uses a Bloom filter in which each key sets three bits of one 64-bit word. The fixed word count
    bounds the broadcast size. There are no false negatives; the false positive rate is about 5%
    with 8 million keys.
    """
    return _bloom_join(facts, lookup, key, "left_semi")


def bloom_anti_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the exact complement of :func:`bloom_semi_join`, also without shuffling ``facts``."""
    return _bloom_join(facts, lookup, key, "left_anti")


class Salt:
    """Detects hot keys and salts them, storing the salt value in a ``_slice`` column.

    Rows are counted by hash bucket rather than by key, so the shuffle stays small regardless of
    key cardinality. At most one in 16 buckets can be hot, which bounds the broadcast size.
    """

    COLUMN = "_slice"

    def __init__(self, facts: DataFrame, join_keys: Sequence[str]):
        spark = facts.sparkSession
        num_buckets = min(
            shuffle_partitions(spark) * _BUCKETS_PER_PARTITION, _MAX_BUCKETS
        )
        typed_keys = (
            F.col(name).try_cast(facts.schema[name].dataType) for name in join_keys
        )
        self._bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(num_buckets))
        bucket_counts = dict(facts.groupBy(self._bucket).count().collect())
        avg_count = max(1, sum(bucket_counts.values()) / num_buckets)
        skew_ratios = {
            bucket: row_count / avg_count for bucket, row_count in bucket_counts.items()
        }
        hot_buckets = [
            (bucket, math.ceil(ratio / _SLICE_SIZE))
            for bucket, ratio in skew_ratios.items()
            if ratio > _HOT_SIZE
        ]
        self._hot = F.broadcast(
            literal_table(spark, hot_buckets, "_bucket bigint, _slices bigint")
        )

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is a hash of the row's values and input partition ID, so duplicates from different
        partitions are spread out and task retries are deterministic. Floats are excluded from the
        hash because a recomputed sum can differ in its last digit.
        """
        hash_cols = (
            field.name
            for field in facts.schema
            if isinstance(field.dataType, _EXACT_TYPES)
        )
        return self._sliced(
            facts, F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), "_slices")
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        return self._sliced(
            lookup, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )

    def _sliced(self, rows: DataFrame, salt_expr: Column) -> DataFrame:
        with_salt_counts = rows.join(
            self._hot, self._bucket == F.col("_bucket"), "left"
        ).fillna({"_slices": 1})
        return with_salt_counts.withColumn(self.COLUMN, salt_expr).drop(
            "_bucket", "_slices"
        )


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Run a sort-merge join, salting the hot keys of ``facts`` to spread them across tasks."""
    require_choice("how", how, _JOIN_TYPES)
    salt = Salt(facts, on)
    return (
        salt.scatter(facts)
        .join(salt.replicate(lookup).hint("merge"), [*on, Salt.COLUMN], how)
        .drop(Salt.COLUMN)
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join skewed facts to a lookup table, using a broadcast join if it is small enough and a salted join otherwise."""
    require_choice("how", how, _JOIN_TYPES)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join skewed rows to their per-``key`` aggregate in a way that allows AQE skew join optimization.

    AQE only splits skewed partitions when both join sides read directly from a shuffle, and Spark
    would not reshuffle a summary already grouped by the join key. Wrapping the key in a no-op
    expression forces that shuffle. Unlike :func:`salted_join`, this needs no extra pass over ``rows``.
    """
    require_choice("how", how, _JOIN_TYPES)
    return rows.join(
        summary.withColumn(key, F.greatest(key, key)).hint("shuffle_hash"), key, how
    )
