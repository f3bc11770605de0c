"""Join helpers for skewed keys and null-safe key matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from seasongap.folders import materialize

# A key is hot if its rows exceed one salt bucket, and is then split into buckets of that size. The
# size is total rows / SHARES_PER_TABLE, which bounds the hot key count, but at least ROWS_PER_SALT.
SHARES_PER_TABLE = 50_000
ROWS_PER_SALT = 10_000


def join_skewed(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``rows`` may be skewed on the join key.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if the join shuffles both
    sides itself and its partitioning is not reused. That excludes the common case of joining to an
    aggregate on the same key. An extra join key, derived from the first, forces dedicated shuffles
    without changing the result. A side that turns out to be small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    shuffle_key = F.hash(F.col(keys[0]).try_cast(rows.schema[keys[0]].dataType))
    left = rows.withColumn("_route", shuffle_key)
    right = other.withColumn("_route", shuffle_key)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Salted variant of :func:`join_skewed` for a large table that cannot be pre-aggregated.

    AQE detects skew by compressed size, so it can miss many similar rows. This join counts rows per
    key first, salts each hot key by hashing the ``spread_by`` column, and replicates the matching
    rows of ``other`` for each salt value. ``counted`` can be a cheaper table to count, with roughly
    the same key distribution as ``rows``.
    """
    key_counts = (rows if counted is None else counted).groupBy(*keys).count()
    observation = Observation()
    observed_counts = key_counts.observe(
        observation, F.zeroifnull(F.sum("count")).alias("rows")
    )
    # Materialize so that both sides of the join see the same counts.
    frequent_keys = materialize(observed_counts.filter(F.col("count") > ROWS_PER_SALT))
    bucket_size = max(ROWS_PER_SALT, observation.get["rows"] / SHARES_PER_TABLE)
    num_buckets = F.ceil(F.col("count") / bucket_size).alias("_shares")
    hot_keys = frequent_keys.filter(F.col("count") > bucket_size).select(
        *keys, num_buckets
    )
    num_salts = F.coalesce("_shares", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = join_null_safe(df, F.broadcast(hot_keys), keys, "left")
        return with_bucket_counts.withColumn("_salt", salt).drop("_shares")

    salted = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated = add_salt(other, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def keep_matching(
    rows: DataFrame, other: DataFrame, keys: str | list[str]
) -> DataFrame:
    """Left semi join ``rows`` to the distinct keys of ``other``. Either side may be skewed."""
    return join_skewed(rows, other.select(keys).distinct(), keys, "left_semi")


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark's size estimates ignore the rows added by an explode."""
    return rows.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. AQE can still split hot keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
