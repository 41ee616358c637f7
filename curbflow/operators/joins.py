"""Joins between large tables and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The limit applies to on-disk size; the data may be ten times larger in memory.
BROADCAST_LIMIT_SETTING = "spark.curbflow.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

# Also limit the row count: narrow rows take 1-2 bytes on disk but about 100 in a hash table.
BROADCAST_ROWS_SETTING = "spark.curbflow.broadcastLimitRows"
BROADCAST_LIMIT_ROWS = 500_000


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the on-disk size and row count of ``lookup`` are both within the broadcast limits."""
    conf = lookup.sparkSession.conf
    max_bytes = int(conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)))
    max_rows = int(conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_LIMIT_ROWS)))
    size_bytes = int(
        str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    # Each distinct key takes at least one byte on disk, so very small lookups can skip the count.
    return size_bytes <= max_bytes and (
        size_bytes <= max_rows or lookup.count() <= max_rows
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if it passes :func:`is_broadcastable`.

    Broadcasting avoids shuffling the large side, so key skew doesn't matter. Lookups that are too large
    or of unknown size fall back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup with unique keys, by broadcast if it is small or else by :func:`salted_join`."""
    if is_broadcastable(lookup):
        return _null_safe_join(df, F.broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, salt_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup with unique keys, salting the join keys to balance tasks under skew.

    Rows are distributed across partitions by a hash of ``salt_by``, which should vary within a key. Each
    lookup row is replicated only for the salt values that occur with its key. Null keys match each other.
    """
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("join_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup = _null_safe_join(
        salted.select(*keys, "join_salt").distinct(), lookup, keys, "inner"
    )
    return _null_safe_join(salted, salted_lookup, [*keys, "join_salt"], how).drop(
        "join_salt"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_zones(
    trips: DataFrame, zones: DataFrame, *roles: str, how: str = "inner"
) -> DataFrame:
    """Add ``<role>_borough`` and ``<role>_zone`` for each role, ``pu`` or ``do``.

    An inner join drops trips with a null or unknown location ID in any of the given roles.
    """
    for role in roles:
        prefixed_zones = zones.select(
            *(
                F.col(name).alias(f"{role}_{name}")
                for name in ("location_id", "borough", "zone")
            )
        )
        trips = trips.join(
            broadcast_if_small(prefixed_zones), f"{role}_location_id", how
        )
    return trips


def filter_by_zones(trips: DataFrame, zones: DataFrame, *roles: str) -> DataFrame:
    """Keep trips whose location ID is in ``zones`` for every given role, ``pu`` or ``do``."""
    for role in roles:
        zone_ids = broadcast_if_small(
            zones.select(F.col("location_id").alias("known_id"))
        )
        trips = trips.join(
            zone_ids, F.col(f"{role}_location_id") == F.col("known_id"), "left_semi"
        )
    return trips


def exclude_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Drop rows whose ``file_path`` appears in ``files``."""
    return df.join(
        broadcast_if_small(files.select("file_path")), "file_path", "left_anti"
    )
