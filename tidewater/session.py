"""Session construction and the shared work folder.

Jobs that persist results (exports, history tables, quarantines, fitted models)
write below the folder that the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; nothing here invents a local folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def build_session(app_name: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on.

    UTC session time zone (all stored times are UTC), adaptive execution with
    partition coalescing and skew-join splitting, and Arrow for pandas batches.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        # checkpoints cut lineage for row numbering and stream batches; remove
        # them once nothing references them
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none, because a machine-local fallback would
    lose data when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, source: str | None = None, *parts: str) -> str:
    """Stable output folder for ``job``, keyed by the input location.

    The same job over the same input always lands in the same folder, so a
    rerun replaces its earlier output instead of adding a second copy.
    """
    key = hashlib.sha1((source or "").encode("utf-8")).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "tidewater", job, key, *parts])


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Set the session's checkpoint folder to ``fallback`` only when none is set."""
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return
    os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    The package is zipped on the driver and added with ``addPyFile``, which
    distributes it to every executor, so jobs that run pandas batches work
    whether or not the package is installed on the cluster.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tidewater_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tidewater-pkg-")
    archive = os.path.join(folder, "tidewater.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("tidewater", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    sc._tidewater_shipped = True


def spread(df, *keys: str):
    """Deal ``df`` out to as many tasks as ``spark.sql.shuffle.partitions`` names.

    Used before CPU-heavy per-row Python work (HTML parsing, file writing,
    model calls): a table stored as a few large files would otherwise be
    processed by a few tasks while the other cores wait.  That work costs far
    more than moving its rows, and the setting grows with the input.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def reliable_checkpoint(df):
    """``df.checkpoint(eager=True)`` into the shared folder named by the session.

    Cuts lineage with a reliable (replicated storage) checkpoint, never a
    local one, so lost executors do not force recomputation that could differ.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/rdd")
    return df.checkpoint(eager=True)


LITERAL_ROWS = 64  # beyond this a literal expression costs more to plan than a Python worker


def literal_rows(spark: SparkSession, rows, schema: str):
    """A small DataFrame built inside the JVM from literal values.

    ``createDataFrame`` on a Python list ships the rows through a Python
    worker; parameter tables (scalers, models, class pairs, pointers) are
    built as literal structs instead, so no Python process is started.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    struct_type = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    fields = struct_type.fields
    rows = list(rows)
    if len(rows) > LITERAL_ROWS:
        return spark.createDataFrame(rows, struct_type)
    if not rows:
        empty = F.array().cast(T.ArrayType(struct_type))
        return spark.range(1).select(F.inline(empty))
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
