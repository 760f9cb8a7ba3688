"""Latest-version merges: one current row per key, the last one received.

``latest_per_key`` keeps, per key, the row with the greatest ``ingested_at``.
Ties on ``ingested_at`` are broken by the rest of the row, so the choice is a
pure function of the set of rows: merging batches in any order or grouping,
or merging a batch twice, gives the same table (the merge is a semilattice
join). It is a ``max`` over a struct, which Spark aggregates partially before
the shuffle, so a key sent many times costs one row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylepulse.runtime import ensure_checkpoint_dir
from stylepulse.sources import blocks, conformed, manifests


def latest_per_key(df: DataFrame, key: str, order_by: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the greatest by ``order_by``, then by the other columns."""
    others = [c for c in df.columns if c not in (key, order_by)]
    newest = F.max(F.struct(F.col(order_by).alias(order_by), *[F.col(f"`{c}`").alias(c) for c in others]))
    merged = df.groupBy(key).agg(newest.alias("__row"))
    return merged.select(*[F.col(key) if c == key else F.col(f"__row.`{c}`").alias(c) for c in df.columns])


# Keys per block of the current tables: a daily batch of new lines lands in
# the newest blocks and rewrites only those.
DEFAULT_BLOCK_SIZE = 1_000_000


def merge_batch(
    spark: SparkSession, table_root: str, batch: DataFrame, key: str, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Upsert ``batch`` (already conformed) into the block table at ``table_root``.

    Only the key-range blocks the batch touches are read and rewritten (see
    ``stylepulse.sources.blocks``); the whole current table is returned.
    """
    blocks.merge_blocks(spark, table_root, batch, key, block_size, lambda rows: latest_per_key(rows, key))
    return current_table(spark, table_root, batch.schema)


def merge_added(spark: SparkSession, table_root: str, conformed_root: str, key: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Upsert what the conformed table at ``conformed_root`` has gained since the last merge.

    Files parsed before are not read again. Of the others only rows are merged that are the newest
    of their key and not yet current, so that a file which repeats old rows rewrites no block
    for them. When a row arrived doesn't matter: late ones and those of the same moment count alike.
    The progress is noted after the merge; a run that stops in between merges the same rows again.
    """
    number, progress = manifests.latest(spark, f"{table_root}/_progress")
    added, batches = conformed.added_since(spark, conformed_root, set(progress["batches"]) if progress else set())
    stored = blocks.read_blocks(spark, table_root, added.schema)
    if progress is None or batches - set(progress["batches"]):
        if stored is not None:
            ensure_checkpoint_dir(spark)
            added = latest_per_key(added, key).exceptAll(stored).checkpoint()
        merge_batch(spark, table_root, added, key, block_size)
        manifests.publish_next(spark, f"{table_root}/_progress", number + 1, {"batches": sorted(batches)})
    return current_table(spark, table_root, added.schema)


def current_table(spark: SparkSession, table_root: str, schema) -> DataFrame:
    """Every block's current rows (an empty table when nothing was merged yet)."""
    rows = blocks.read_blocks(spark, table_root, schema)
    return rows if rows is not None else spark.createDataFrame([], schema)
