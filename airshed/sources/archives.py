"""ZIP archives of CSV members, read on the executors.

Spark has no ZIP codec and a ZIP file cannot be split, so an archive is the
unit of work: each task opens the archives of its partition and streams
their members line by line, yielding bounded Arrow batches back to the JVM
(parsing uses Python's C csv reader; a JVM-side regex split measured 5x
slower).
Everything after the scan (routing, joins, exploding fields into long form)
is plain DataFrame work.
"""

from __future__ import annotations

import codecs
import csv
import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import path_tail

# Rows handed back to the JVM per Arrow batch while streaming a member.
LINES_PER_BATCH = 20_000

LINES_SCHEMA = ("path string, archive string, member string, line_no long, "
                "header array<string>, fields array<string>")
MEMBERS_SCHEMA = ("path string, archive string, member string, header array<string>, "
                  "data_rows long, crlf boolean, bom boolean, utf8 boolean")

_BOM = b"\xef\xbb\xbf"


def read_archives(spark: SparkSession, path_glob: str) -> DataFrame:
    """Archives of a store folder as (path, modification_time, length, content)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.zip").load(path_glob))


def spread(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """One archive per task where possible: hash the rows on path.

    A table of archive bytes may pack many archives into one file; spreading
    them lets the member scan run on every executor.
    """
    n = partitions or archives.sparkSession.sparkContext.defaultParallelism
    return archives.repartition(n, "path")


def _header_names(fields: list[str]) -> list[str]:
    names = list(fields)
    if names and names[0].startswith("\ufeff"):
        names[0] = names[0][1:]
    return [n.strip('"') for n in names]


def _member_lines(content: bytes) -> Iterator[tuple[str, Iterator[list[str]]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            if info.is_dir():
                continue
            with zf.open(info) as raw:
                text = io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace",
                                        newline="")
                yield info.filename, csv.reader(text)


_LINES_ARROW = pa.schema([("path", pa.string()), ("archive", pa.string()), ("member", pa.string()),
                          ("line_no", pa.int64()), ("header", pa.list_(pa.string())),
                          ("fields", pa.list_(pa.string()))])


def _lines_batch(path: str, member: str, header: list[str], first: int,
                 rows: list[list[str]]) -> pa.RecordBatch:
    """Arrow batch of parsed lines, list columns built from flat values and
    offsets rather than converted object by object."""
    n = len(rows)
    offsets = [0]
    for r in rows:
        offsets.append(offsets[-1] + len(r))
    fields = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                      pa.array([f for r in rows for f in r], pa.string()))
    width = len(header)
    headers = pa.ListArray.from_arrays(pa.array(range(0, width * n + 1, width) if width
                                                else [0] * (n + 1), pa.int32()),
                                       pa.array(header * n, pa.string()))
    return pa.RecordBatch.from_arrays(
        [pa.array([path] * n, pa.string()), pa.array([path.rsplit("/", 1)[-1]] * n, pa.string()),
         pa.array([member] * n, pa.string()),
         pa.array(range(first, first + n), pa.int64()), headers, fields], schema=_LINES_ARROW)


def line_batches(path: str, member: str, reader: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
    """A member's data lines in batches of bounded size; the first line is its header."""
    header = next(reader, None)
    if header is None:
        return
    header, first = _header_names(header), 1
    while rows := [fields or [""] for fields in islice(reader, LINES_PER_BATCH)]:  # a blank line is a row too
        yield _lines_batch(path, member, header, first, rows)
        first += len(rows)


def _scan_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            for member, reader in _member_lines(content):
                yield from line_batches(path, member, reader)


def _scan_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["path", "archive", "member", "header", "data_rows", "crlf", "bom", "utf8"]
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            archive = path.rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    out.append((path, archive, info.filename, *member_check(zf, info)))
        if out:
            yield pd.DataFrame(out, columns=cols)


def member_check(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[list[str], int, bool, bool, bool]:
    """Header, data line count, CRLF, BOM and whether all is UTF-8, of one member in chunks."""
    decoder, utf8 = codecs.getincrementaldecoder("utf-8")(), True

    def readable(chunk: bytes) -> bool:
        try:
            decoder.decode(chunk, final=not chunk)
            return True
        except UnicodeDecodeError:
            return False
    with zf.open(info) as raw:
        head = raw.read(1 << 16)
        bom = head.startswith(_BOM)
        first_end = head.find(b"\n")
        while first_end < 0:
            more = raw.read(1 << 16)
            if not more:
                break
            head += more
            first_end = head.find(b"\n")
        first = head if first_end < 0 else head[:first_end + 1]
        crlf = first.endswith(b"\r\n")
        text = first.decode("utf-8", errors="replace").lstrip("\ufeff").rstrip("\r\n")
        header = _header_names(next(csv.reader([text]), []))
        newlines = head.count(b"\n")
        last = head[-1:] if head else b""
        utf8 = readable(head) if head else True
        while True:
            chunk = raw.read(1 << 20)
            utf8 = utf8 and readable(chunk)
            if not chunk:
                break
            newlines += chunk.count(b"\n")
            last = chunk[-1:]
    # Lines = newline count, plus one unterminated final line if any.
    lines = newlines + (1 if last not in (b"", b"\n") else 0)
    data_rows = max(lines - 1, 0) if header else 0
    return header, data_rows, crlf, bom, utf8


def member_lines(archives: DataFrame) -> DataFrame:
    """Every data line of every member: path, archive, member, line_no, header, fields.

    Runs through mapInArrow: each task builds Arrow list arrays directly,
    which measured about 30% faster than returning pandas frames of lists.
    """
    return spread(archives.select("path", "content")).mapInArrow(_scan_lines, LINES_SCHEMA)


def member_facts(archives: DataFrame) -> DataFrame:
    """One row per member: header names, data line count, CRLF, BOM and UTF-8 flags."""
    return spread(archives.select("path", "content")).mapInPandas(_scan_members, MEMBERS_SCHEMA)


def long_form(lines: DataFrame, *keep: str) -> DataFrame:
    """Explode lines into (archive, member, line_no, column, value) in the JVM, with the columns ``keep``."""
    exploded = lines.select(*keep, "archive", "member", "line_no", "header",
                            F.posexplode("fields").alias("pos", "value"))
    return exploded.select(*keep, "archive", "member", "line_no",
                           F.get(F.col("header"), F.col("pos")).alias("column"), "value")


def archive_name(path_col: str = "path") -> F.Column:
    """File name of an archive path (text after the last '/')."""
    return path_tail(path_col)
