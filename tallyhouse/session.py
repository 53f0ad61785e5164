"""Spark session configuration and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.locations import Location

_scratch_dir: ContextVar[Location | None] = ContextVar("scratch_folder", default=None)


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults, overridden by ``settings``."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Runs and batches repeat the same plans, so cache generated code, including across streams.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Capturing the Python call site of every expression nearly doubles the calls into the JVM.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    In local mode, this defaults to a temporary directory that is deleted on process exit. On a
    cluster, it must be configured explicitly.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, target_dir: Location | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet in a new directory, by default under the shared directory.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    This matters for iterative jobs: a checkpoint inherits the size estimate of its upstream joins,
    which grows with every iteration.
    """
    spark = df.sparkSession
    target_dir = target_dir or create_working_dir(spark)
    df.write.parquet(target_dir.uri)
    return spark.read.schema(df.schema).parquet(target_dir.uri)


def create_working_dir(spark: SparkSession) -> Location:
    """Return a new directory in shared storage. An enclosing ``scratch_space`` cleans it up."""
    parent = _scratch_dir.get() or Location(spark, get_shared_dir(spark))
    return parent.new_child("tallyhouse-rows-")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit or error, delete the working directories this thread created within the context."""
    scratch_dir = create_working_dir(spark)
    token = _scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        scratch_dir.discard()


def keeps_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate files."""

    @wraps(compute)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_dir = create_working_dir(df.sparkSession)
        with scratch_space(df.sparkSession):
            return materialize_to_parquet(compute(df, *args, **kwargs), result_dir)

    return wrapper
