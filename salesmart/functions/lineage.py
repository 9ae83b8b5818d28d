"""Cutting lineage with reliable checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from salesmart.config import checkpoint_dir


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the session's shared checkpoint folder, computed once.

    An eager checkpoint of an unpersisted DataFrame computes it twice (once to
    count, once to write the checkpoint files); persisting first lets the write
    read the cached blocks. The cache is dropped once the checkpoint exists, and
    later reads (and recovery after a lost executor) use the checkpoint files.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a new Parquet table in the shared checkpoint folder and read back.

    Unlike a checkpoint, the table has a known size, by which Spark picks later joins,
    and later reads take only the columns they need.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
