"""Zipped log archives: listing, validating and unpacking into lines.

An archive folder is read with Spark's ``binaryFile`` source (one row per
file: path, modification_time, length, content).  Unpacking runs inside the
tasks with ``mapInPandas`` -- zip decompression has no built-in Spark form --
one archive at a time, so archives unpack in parallel across the cluster and
no archive passes through the driver.

For every archive the unpacker emits one summary row (readable or not, .log
members, lines) and, when readable, one row per line of every ``.log``
member.  An archive is readable when its path ends in ``.zip`` and every
member passes its CRC check; anything else -- cut-off transfers,
``.zip.part`` files -- is listed, never raised, so one bad file cannot stop
a backfill.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.session import ship_by_value

UNPACKED_SCHEMA = (
    "path string, member string, line string, "
    "readable boolean, log_members int, lines bigint, error string"
)

# Yield unpacked lines in chunks of this many rows to bound task memory.
CHUNK_ROWS = 65536


def read_log_archives(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List every file under ``folder`` (recursively) as binary rows."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).load(folder))


def member_lines(member: Iterable[bytes]) -> Iterator[str]:
    """The lines of an open member, read one at a time.  A CR right before a LF
    is removed and the empty piece after a final LF is not a line."""
    for line in member:
        if line.endswith(b"\n"):
            line = line[:-1].removesuffix(b"\r")
        yield line.decode("utf-8", errors="replace")


def _unpack(path: str, content: bytes, member_suffix: str, archive_suffix: str):
    """Rows for one archive: line rows, then one summary row."""
    if not path.endswith(archive_suffix):
        yield (path, None, None, False, None, None, "not an archive name")
        return
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        bad = zf.testzip()
        if bad is not None:
            raise zipfile.BadZipFile(f"bad CRC in {bad}")
    except Exception as exc:  # any failure means the archive is unreadable
        yield (path, None, None, False, None, None, f"{type(exc).__name__}: {exc}")
        return
    members = 0
    total = 0
    with zf:
        for info in zf.infolist():
            if info.is_dir() or not info.filename.endswith(member_suffix):
                continue
            members += 1
            with io.BufferedReader(zf.open(info)) as member:
                for line in member_lines(member):
                    total += 1
                    yield (path, info.filename, line, None, None, None, None)
    yield (path, None, None, True, members, total, None)


def unpack_archives(archives: DataFrame, member_suffix: str = ".log",
                    archive_suffix: str = ".zip") -> DataFrame:
    """Line rows and per-archive summary rows (see ``UNPACKED_SCHEMA``)."""
    columns = ["path", "member", "line", "readable", "log_members", "lines", "error"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buf = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in _unpack(path, bytes(content) if content is not None else b"",
                                   member_suffix, archive_suffix):
                    buf.append(row)
                    if len(buf) >= CHUNK_ROWS:
                        yield pd.DataFrame(buf, columns=columns)
                        buf = []
        if buf:
            yield pd.DataFrame(buf, columns=columns)

    return archives.select("path", "content").mapInPandas(run, UNPACKED_SCHEMA)


def archive_lines(unpacked: DataFrame) -> DataFrame:
    """``path, member, line`` for every line of every readable archive."""
    return unpacked.where(F.col("member").isNotNull()).select("path", "member", "line")


def archive_inventory(unpacked: DataFrame) -> DataFrame:
    """One row per archive: readable, .log members and lines (null when not
    readable), and the error for unreadable ones."""
    return unpacked.where(F.col("member").isNull()).select(
        "path", "readable", "log_members", "lines", "error")


ship_by_value(__name__)
