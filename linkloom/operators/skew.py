"""Key salting for joins and aggregations on skewed data."""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.columns import total
from linkloom.operators.execution import SMALL_SPLIT_SETTINGS, with_settings
from linkloom.operators.lineage import save_with_metrics

ROWS_PER_SALT_SETTING = "spark.linkloom.pieceRows"
DEFAULT_ROWS_PER_SALT = 50_000

# A hot key is broadcast as a hash and a count, so the list never exceeds a few megabytes. If more
# keys than this are hot, the rows-per-salt threshold is raised so that the cap holds.
MAX_HOT_KEYS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

SALT_COLUMN = "piece"


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the number of rows a key may have before it is salted."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


@dataclass(frozen=True)
class HotKeys:
    """The keys that have too many rows for one task, and the number of salt buckets for each.

    Falsy if there are no hot keys. ``split`` and ``replicate`` are then no-ops, so the only
    overhead for evenly distributed data is the count.
    """

    pieces: DataFrame | None
    n_rows: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key: Column | str,
        weight: Column | None = None,
        max_rows: int | None = None,
        limit: int | None = None,
    ) -> HotKeys:
        """Detect hot keys by counting rows, or summing their ``weight``, per key.

        The count is skipped if ``max_rows``, an upper bound on the row count, rules out hot keys.
        ``limit`` overrides the session's rows-per-salt setting.
        """
        spark = df.sparkSession
        limit = limit or get_rows_per_salt(spark)
        if max_rows is not None and max_rows <= limit:
            return cls(None, max_rows)
        size_expr = F.count("*") if weight is None else F.sum(weight)
        key_sizes = df.groupBy(F.xxhash64(key).alias("hash")).agg(
            size_expr.alias("size")
        )
        size_rows = _collect_hot_key_sizes(key_sizes, limit)
        if len(size_rows) > MAX_HOT_KEYS + 1:
            limit = math.ceil(key_sizes.agg(F.sum("size")).first()[0] / MAX_HOT_KEYS)
            size_rows = _collect_hot_key_sizes(key_sizes, limit)
        n_rows = sum(row["size"] for row in size_rows)
        hot_keys = [row for row in size_rows if row["hot_hash"] is not None]
        if not hot_keys:
            return cls(None, n_rows)
        salt_counts = {
            "hot_hash": pa.array([row["hot_hash"] for row in hot_keys], pa.int64()),
            "n_pieces": pa.array(
                [math.ceil(row["size"] / limit) for row in hot_keys], pa.int32()
            ),
        }
        return cls(spark.createDataFrame(pa.table(salt_counts)), n_rows)

    def __bool__(self) -> bool:
        return self.pieces is not None

    def keys(self, key: str) -> list[str]:
        """Return the columns to join or group on after ``split`` or ``replicate``."""
        return [key, SALT_COLUMN] if self else [key]

    def split(self, df: DataFrame, key: str, salt_by: list[str]) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets by a hash of ``salt_by``."""
        if not self:
            return df
        salt = F.coalesce(F.pmod(F.hash(*salt_by), F.col("n_pieces")), F.lit(0))
        return self._with_piece_count(df, key, "left").select(
            *df.columns, salt.alias(SALT_COLUMN)
        )

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key's rows to all of its salt buckets."""
        if not self:
            return df
        salts = F.sequence(F.lit(0), F.coalesce(F.col("n_pieces") - 1, F.lit(0)))
        with_salt_count = self._with_piece_count(df, key, "left")
        return with_salt_count.select(*df.columns, F.explode(salts).alias(SALT_COLUMN))

    def only(self, df: DataFrame, key: str) -> DataFrame:
        """Keep only the rows with a hot key."""
        return self._with_piece_count(df, key, "left_semi")

    def without(self, df: DataFrame, key: str) -> DataFrame:
        """Drop the rows with a hot key."""
        return self._with_piece_count(df, key, "left_anti")

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        key: str,
        salt_by: list[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join, where ``df`` is skewed on these keys."""
        salted = self.split(df, key, salt_by)
        return salted.join(self.replicate(table, key), self.keys(key), how).drop(
            SALT_COLUMN
        )

    def _with_piece_count(self, df: DataFrame, key: str, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.pieces), F.xxhash64(key) == F.col("hot_hash"), how
        )


def _collect_hot_key_sizes(key_sizes: DataFrame, limit: int) -> list[Row]:
    """Collect key sizes above ``limit``, plus a null-hash row for the rest; truncate if too many."""
    by_hot_key = key_sizes.groupBy(
        F.expr(f"IF(size > {limit}, hash, NULL) AS hot_hash")
    )
    totals = by_hot_key.agg(F.expr("sum(size) AS size")).orderBy(F.desc("size"))
    return with_settings(totals, SMALL_SPLIT_SETTINGS).take(MAX_HOT_KEYS + 2)


def skew_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: list[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``table`` with few rows per key, salting any hot keys.

    ``salt_by`` names columns that distinguish rows with the same key. ``df`` is read twice, so
    checkpoint it first if it is expensive to compute. For ``max_rows`` see ``HotKeys.find``.
    """
    return HotKeys.find(df, key, max_rows=max_rows).join(df, table, key, salt_by, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a table of numeric and string columns, adding a broadcast hint if it is small."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    byte_lengths = [F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols]
    checkpointed, metrics = save_with_metrics(
        df, n_bytes=F.sum(total([F.lit(16 * len(df.columns)), *byte_lengths]))
    )
    return (
        F.broadcast(checkpointed)
        if metrics["n_bytes"] <= MAX_BROADCAST_BYTES
        else checkpointed
    )
