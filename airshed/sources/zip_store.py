"""ZIP archives in a store, read one member at a time.

A ZIP file ends with a directory of its members. Reading only that tells what an
archive holds, so members that are known already are never unpacked, and each
of the others can be a task of its own, however many an archive has. Files are
opened through Arrow's file systems (local, S3, GCS or HDFS paths).
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from airshed.sources.archives import LINES_SCHEMA, line_batches, member_check

# Most tasks for one read; beyond it, a task reads several members in turn.
MOST_TASKS = 10_000

CHECKED_SCHEMA = "path string, member string, header array<string>, data_rows long, utf8 boolean"


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark lists it, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + unquote(path[len("file:"):]).lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_archive(path: str) -> zipfile.ZipFile:
    """An archive of which only the parts that are asked for get read."""
    system, name = located(path)
    return zipfile.ZipFile(io.BufferedReader(system.open_input_file(name), 1 << 18))


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open_archive(path) as archive:
                names = [info.filename for info in archive.infolist() if not info.is_dir()]
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(names), pa.string()), pa.array(names, pa.string())],
                                             names=["path", "member"])


def archive_members(archives: DataFrame) -> DataFrame:
    """(path, member) of every member, from the directory of each archive at ``path``."""
    n = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("path").distinct().repartition(n).mapInArrow(_list, "path string, member string")


def a_task_each(members: DataFrame) -> DataFrame:
    """(path, member) with every row in a partition of its own, up to MOST_TASKS.

    Rows are dealt in turn from one partition, which holds names only.
    """
    named = members.select("path", "member").distinct()
    return named.coalesce(1).repartition(max(1, min(MOST_TASKS, named.count())))


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for batch in batches:
        yield from zip(batch.column("path").to_pylist(), batch.column("member").to_pylist())


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, member in _each(batches):
        with open_archive(path) as archive:
            header, rows, _, _, utf8 = member_check(archive, archive.getinfo(member))
        yield pa.RecordBatch.from_arrays(
            [pa.array([path]), pa.array([member]), pa.array([header], pa.list_(pa.string())),
             pa.array([rows], pa.int64()), pa.array([utf8])], names=["path", "member", "header", "data_rows", "utf8"])


def checked_members(members: DataFrame) -> DataFrame:
    """Header names, number of data lines, and whether all is UTF-8, for (path, member) rows."""
    return a_task_each(members).mapInArrow(_check, CHECKED_SCHEMA)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, member in _each(batches):
        with open_archive(path) as archive, archive.open(member) as raw:
            text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
            yield from line_batches(path, member, csv.reader(text))


def member_lines_at(members: DataFrame) -> DataFrame:
    """Every data line of the members given as (path, member), parsed but not typed.

    Members must be UTF-8 (see ``checked_members``). Archives are read only where
    those members lie.
    """
    return a_task_each(members).mapInArrow(_read, LINES_SCHEMA)

