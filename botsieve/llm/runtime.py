"""What the operators need from the session: their code on the workers, and bounded resources."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import botsieve
from botsieve.workspace import Folder, materialize, new_folder_path

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARCHIVE = "botsieve-workers.zip"

_prepared_sessions = weakref.WeakSet()


def _zip_library() -> bytes:
    package = Path(botsieve.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.write(module, module.relative_to(package.parent))
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Send the library to the Python workers, and limit their batches unless the session does.

    Working on a text takes some twenty times its size, too much for Spark's batches of 64 MB. A
    library that was itself loaded from an archive came by ``--py-files`` and is there already.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, _BATCH_BYTES)
    context = spark.sparkContext
    if context not in _prepared_sessions and Path(botsieve.__file__).is_file():
        folder = Folder(spark, new_folder_path(spark, "code"))
        folder.write_bytes(_ARCHIVE, _zip_library())
        context.addPyFile(f"{folder.path}/{_ARCHIVE}")
        _prepared_sessions.add(context)


def make_model_udf[Model](
    spark: SparkSession,
    model: Model,
    apply: Callable[[Model, pa.Array], pa.Array],
    returns: str,
) -> Callable[[Column | str], Column]:
    """A column function that calls ``apply(model, batch)``.

    The model is broadcast, so its size must not depend on the corpus. A worker keeps its copy, and
    whatever that has memoised, from task to task.
    """
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    def on_batch(values):
        return apply(shared.value, values)

    on_batch.__name__ = apply.__name__
    return F.arrow_udf(on_batch, returns)


def checkpoint_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows and let Spark free the shuffles behind them at once.

    Otherwise each pass over a corpus would stay on disk until a garbage collection finds it.
    """
    conf = rows.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP_OPTION)
    conf.set(_SHUFFLE_CLEANUP_OPTION, "true")
    try:
        # A DataFrame reads the option when it is made, hence a new one.
        settled = materialize(rows.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_OPTION, before)
    return settled.select("*")
