"""Versioned tables on the shared filesystem: data folders plus an append-only commit log.

A table lives under one root folder.  Every write goes to a fresh data folder, and only after Spark
has committed that folder is a small commit record added to ``_commits/`` naming it.  Readers take
the newest commit record, so a run stopped part-way leaves the previous version visible and
complete, and a restarted run simply writes a new version.  Nothing is ever deleted or renamed,
which keeps the scheme safe on object stores as well as HDFS; superseded folders can be expired by
ordinary retention jobs.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; fails if it already exists (no silent overwrite)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def latest_commit(spark: SparkSession, root: str) -> dict | None:
    """The newest commit record of the table at ``root``, or None when it has none."""
    names = [n for n in list_names(spark, f"{root}/{_COMMITS}") if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text(spark, f"{root}/{_COMMITS}/{names[-1]}"))


def commit(spark: SparkSession, root: str, record: dict) -> dict:
    """Append a commit record; records sort by a zero-padded sequence number."""
    prev = latest_commit(spark, root)
    seq = (prev["seq"] + 1) if prev else 1
    record = dict(record, seq=seq, committed_at=time.time())
    write_text(spark, f"{root}/{_COMMITS}/{seq:012d}.json", json.dumps(record, sort_keys=True))
    return record


def new_data_folder(root: str, label: str = "data") -> str:
    return f"{root}/{label}-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet", options: dict | None = None, extra: dict | None = None) -> dict:
    """Write ``df`` to a fresh folder of ``root`` and commit it as the table's current version."""
    folder = new_data_folder(root)
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(folder)
    return commit(df.sparkSession, root, dict(extra or {}, folder=folder, format=fmt))


def current_folder(spark: SparkSession, root: str) -> str | None:
    record = latest_commit(spark, root)
    return record["folder"] if record else None
