"""Joins for data that cannot be pre-aggregated and may have skewed join keys."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    width_bucket,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, IntegralType, StringType

from tallyhouse.operators.sketches import find_frequent_values
from tallyhouse.session import checkpoint_dataframe

# Spark compares its broadcast threshold with compressed file sizes. Uncompressed rows are larger
# by roughly this factor.
_SIZE_EXPANSION_FACTOR = 4
_BYTES_PER_FIELD = 16

# Keys that account for at least this fraction of the rows are salted.
_HOT_KEY_FRACTION = 0.002

_ID_RANGES = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "left",
    stored: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` that has few rows per key.

    The lookup is checkpointed and its size estimated first. If it fits within
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``df`` is not shuffled. Otherwise
    the hot keys are salted. Spark's built-in skew join optimization is not enough here, because it
    skips joins whose other side is an aggregate.

    Set ``stored`` to skip the checkpoint when the lookup only selects from materialized data.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    lookup = lookup if stored else checkpoint_dataframe(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), join_key, how)
    return _salted_join(df, lookup, join_key, how)


def filter_by_id_ranges(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``df`` to a few ranges that cover all ``ids``.

    ``ids`` must have a single column that also exists in ``df``. The predicate is pushed down to
    the file scan. Integer ids are split into several ranges, so that one old id among new ones does
    not widen the filter to everything in between.
    """
    (id_col,) = ids.columns
    min_max = [F.min(id_col), F.max(id_col)]
    ranges = ids.agg(*min_max).collect()
    ((min_id, max_id),) = ranges
    if min_id != max_id and isinstance(ids.schema[id_col].dataType, IntegralType):
        bucket = width_bucket(id_col, lit(min_id), lit(max_id), _ID_RANGES)
        ranges = (
            ids.groupBy(bucket.alias("_part")).agg(*min_max).drop("_part").collect()
        )
    return df.filter(
        reduce(operator.or_, (col(id_col).between(*bounds) for bounds in ranges))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure stored rows against ``spark.sql.autoBroadcastJoinThreshold``."""
    max_bytes = (
        _SIZE_EXPANSION_FACTOR * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return _size_in_bytes(df) <= max_bytes


def _size_in_bytes(df: DataFrame) -> int:
    row_size = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += coalesce(octet_length(field.name), lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def _salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join with salting, spreading each hot key across tasks in proportion to its frequency."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_fraction = col("estimated_count") / col("total_count")
    # Identify keys by hash: the sketch can count hashes, and they are small for any key type.
    key_hash = xxhash64(col(join_key).cast("string"))
    hash_col, num_salts_col, salt_col = (
        _unused_column_name(name, df, lookup) for name in ("_hash", "_salts", "_salt")
    )
    hashes = df.filter(isnotnull(join_key)).select(key_hash.alias(hash_col))
    hot_keys = find_frequent_values(hashes, hash_col, _HOT_KEY_FRACTION).select(
        hash_col,
        ceil(key_fraction * num_partitions * 4).cast("int").alias(num_salts_col),
    )
    # At most 2 / _HOT_KEY_FRACTION keys. Checkpoint them so that both join sides see the same set.
    hot_keys = broadcast(checkpoint_dataframe(hot_keys))
    num_salts = coalesce(num_salts_col, lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.join(hot_keys, key_hash == col(hash_col), "left")
        return joined.withColumn(salt_col, salt).drop(hash_col, num_salts_col)

    # Derive the salt from the partition id, since duplicate rows would hash to the same salt.
    # Null keys never match, so they can go to any partition.
    partition_id = spark_partition_id()
    salted = with_salt(
        df,
        when(isnull(join_key), partition_id).otherwise(pmod(partition_id, num_salts)),
    )
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated_lookup.hint("merge"), [join_key, salt_col], how).drop(
        salt_col
    )


def _unused_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
