"""File sources and per-file sinks.

Reading goes through Spark's ``binaryFile`` and ``text`` sources.  Writing one
file per row (text outputs named by the job) goes through ``pyarrow.fs`` from
inside the tasks, so it works on any storage URI the cluster shares; each
file is written in a temporary folder of its task and moved into place, so a
retried task overwrites rather than duplicates and readers never see half a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import literal_rows, ship_package, spread


def binary_scan(spark: SparkSession, folder: str, *globs: str) -> DataFrame:
    """(path, length, content) of the files directly in ``folder`` matching any of ``globs``, by default all.

    Spark plans one task for a few dozen small files.  The tasks are merged to as
    many as ``spark.sql.shuffle.partitions`` names, so that a folder of millions of
    files does not mean tens of thousands of tasks.

    Spark's file sources plan no split for a zero-length file, so such files
    are found from the file-system listing (metadata only, on the driver, as
    Spark lists files anyway) and added with empty content.
    """
    globs = globs or ("*",)
    df = (spark.read.format("binaryFile").option("pathGlobFilter", globs[0] if len(globs) == 1 else "{%s}" % ",".join(globs))
          .option("recursiveFileLookup", "false").load(folder)).select("path", "length", "content")
    df = df.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    empty = _empty_files(spark, folder, globs)
    if not empty:
        return df
    extra = literal_rows(spark, [(p, 0, bytearray()) for p in empty], "path string, length long, content binary")
    return df.unionByName(extra)


def _empty_files(spark: SparkSession, folder: str, globs: tuple[str, ...]) -> list[str]:
    """Zero-length files directly in ``folder`` whose names match any of ``globs``, as the
    path strings Spark's file sources report."""
    import fnmatch

    from pyarrow import fs as pafs

    filesystem, root = _filesystem(folder)
    infos = filesystem.get_file_info(pafs.FileSelector(root, recursive=False, allow_not_found=True))
    if "://" in folder and not folder.startswith("file://"):
        prefix = folder.rstrip("/")
    else:
        prefix = "file:" + root.rstrip("/")
    return [f"{prefix}/{i.base_name}" for i in infos
            if i.size == 0 and i.type == pafs.FileType.File and any(fnmatch.fnmatchcase(i.base_name, g) for g in globs)
            and not i.base_name.startswith((".", "_"))]


def text_scan(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """(path, text): each matching file read whole as UTF-8 text.

    Read through the binary-file source so an empty file is still a row
    (with empty text); the whole-text reader would skip it.
    """
    files = binary_scan(spark, folder, glob)
    return files.select("path", F.decode(F.col("content"), "UTF-8").alias("text"))


def _filesystem(uri: str):
    from pyarrow import fs
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:") and not uri.startswith("file://"):
        return fs.LocalFileSystem(), uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def write_files(df: DataFrame, folder: str, name_col: str, data_col: str) -> DataFrame:
    """Write each row's ``data_col`` (text or bytes) to ``folder/<name_col>``, replacing it.

    Returns (name, path, error) per row.  Runs when the result is evaluated.
    """
    import pandas as pd
    schema = "name string, path string, error string"

    def run(batches):
        filesystem, root = _filesystem(folder)
        # of this task alone: temporary names in the shared folder would slow it down as it fills
        unfinished = f"{root.rstrip('/')}/.{uuid.uuid4().hex}.tmp"
        filesystem.create_dir(unfinished, recursive=True)
        try:
            for pdf in batches:
                out = []
                for name, data in zip(pdf[name_col], pdf[data_col]):
                    target = f"{root.rstrip('/')}/{name}"
                    try:
                        payload = data.encode("utf-8") if isinstance(data, str) else bytes(data or b"")
                        tmp = f"{unfinished}/.{name}"
                        with filesystem.open_output_stream(tmp) as fh:
                            fh.write(payload)
                        filesystem.move(tmp, target)
                        out.append((name, target, None))
                    except Exception as exc:
                        out.append((name, target, f"{type(exc).__name__}: {exc}"))
                yield pd.DataFrame(out, columns=["name", "path", "error"])
        finally:
            filesystem.delete_dir(unfinished)

    ship_package(df.sparkSession)
    return spread(df.select(name_col, data_col), name_col).mapInPandas(run, schema)


def write_failures(df: DataFrame, folder: str, name_col: str, data_col: str, log: str) -> DataFrame:
    """Write files as ``write_files`` does and return those that failed: ``name_col``, unwritten (the reason).

    Outcomes are stored in ``log``, so no file is written twice however often the result is read.
    """
    write_files(df, folder, name_col, data_col).write.mode("overwrite").parquet(log)
    return df.sparkSession.read.parquet(log).where("error is not null").select(
        F.col("name").alias(name_col), F.concat(F.lit("not written: "), "error").alias("unwritten"))


def read_file(path: str) -> bytes:
    """The content of one file, read inside a task."""
    folder, name = path.rsplit("/", 1)
    filesystem, root = _filesystem(folder)
    with filesystem.open_input_stream(f"{root}/{name}") as source:
        return source.read()


def bulk_write(df: DataFrame, make_writer, batch_size: int = 200) -> DataFrame:
    """Hand rows to an external system in batches, one writer per partition.

    ``make_writer()`` returns ``writer(records: list[dict]) -> None``.  Returns
    (partition, batches, rows, error) per partition; the latest failure is
    reported and later batches are still sent.  Writers should upsert on a
    stable key, because a re-run task sends its batches again.
    """
    import pandas as pd
    schema = "partition int, batches int, rows long, error string"

    def run(batches):
        from pyspark import TaskContext
        writer = make_writer()
        pid = TaskContext.get().partitionId() if TaskContext.get() else 0
        sent = rows = 0
        error = None
        pending: list[dict] = []
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                pending.append(rec)
                if len(pending) >= batch_size:
                    try:
                        writer(pending)
                        sent, rows = sent + 1, rows + len(pending)
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                    pending = []
        if pending:
            try:
                writer(pending)
                sent, rows = sent + 1, rows + len(pending)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
        yield pd.DataFrame([(pid, sent, rows, error)], columns=["partition", "batches", "rows", "error"])

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)
