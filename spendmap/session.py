"""SparkSession setup and helpers that depend on the cluster configuration."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CATALOG_SETTING = "spark.sql.catalogImplementation"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoints from the shared folder once no plan references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Landed files are small, and the default open cost of 4 MB would pack too few into a task.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming and iterative jobs repeat their plans, so let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    name: str = "spendmap",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_hive_support(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if it has Hive support, else a Hive-enabled session on the same context.

    Spark needs Hive's classes to read SequenceFile tables. The new session uses an embedded
    metastore that, like the default catalog, lasts as long as the process and needs no server.
    """
    if spark.conf.get(CATALOG_SETTING) == "hive":
        return spark
    disable_derby_log(spark)
    sc = spark.sparkContext
    default_session = SparkSession._instantiatedSession
    hive_session = SparkSession(sc, _hive_catalog(sc).newSession())
    # PySpark makes every session it wraps the default, so restore the caller's session.
    for setter in ("setDefaultSession", "setActiveSession"):
        getattr(spark._jvm.org.apache.spark.sql.classic.SparkSession, setter)(
            spark._jsparkSession
        )
    SparkSession._instantiatedSession, SparkSession._activeSession = (
        default_session,
        spark,
    )
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.spendmap.") or hive_session.conf.isModifiable(key):
            hive_session.conf.set(key, value)
    return hive_session


def disable_derby_log(spark: SparkSession) -> None:
    """Prevent embedded Derby from writing a log file to the working directory."""
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, as with ``local[8]``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors can access and survives executor loss.

    It must be configured on a cluster. Only a single-machine session falls back to a temp folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage."
            )
        folder = tempfile.mkdtemp(prefix="spendmap-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def as_struct(schema: str | StructType) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that no Python worker is needed."""
    struct = as_struct(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct.toNullable())


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    nulls = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct(schema)
    ]
    return spark.range(1).select(*nulls).limit(0)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block; lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@cache
def _hive_catalog(sc: SparkContext) -> JavaObject:
    """Return a JVM session with its own Hive catalog, shared by sessions derived from it."""
    options = sc._jvm.java.util.HashMap()
    options[CATALOG_SETTING] = "hive"
    options["javax.jdo.option.ConnectionURL"] = (
        f"jdbc:derby:memory:{uuid.uuid4()};create=true"
    )
    return sc._jvm.org.apache.spark.sql.classic.SparkSession(sc._jsc.sc(), options)
