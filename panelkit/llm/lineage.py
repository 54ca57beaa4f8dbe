"""Store intermediate results where every executor can read them again after a loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_folder(df: DataFrame) -> str:
    """The session's ``spark.checkpoint.dir``; only a session without it, such as a local test, gets a temporary one."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame, release: bool = False) -> DataFrame:
    """Compute ``df`` now and keep it in the session's shared folder.

    With ``release``, the shuffle files behind ``df`` leave the disks as soon as it is stored.
    """
    _shared_folder(df)
    if not release:
        return df.checkpoint()
    with _released_shuffles(df):
        return df.select("*").checkpoint()  # a plan of its own, made under this setting


@contextmanager
def _released_shuffles(df: DataFrame) -> Iterator[None]:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, release: bool = False) -> DataFrame:
    """Like ``stored``, for large tables: write ``df`` as Parquet in the shared folder and read it again."""
    folder = f"{_shared_folder(df)}/tables/{uuid.uuid4()}"
    with _released_shuffles(df) if release else nullcontext():
        df.select("*").write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
