"""Decode a tree of plain, gzip and Unix-compress files into lines, leaving the files alone.

Input is a table of files ``(path, content, ...)`` such as Spark's ``binaryFile``
source yields.  Compressed streams are not splittable, so each file is decoded by
one task; decoding runs in ``mapInPandas`` (Arrow batches) because Spark has no
built-in codec for Unix ``compress`` and ``read.text`` would silently return the
compressed bytes.  Every file gets either its lines or one failure row, never both.
"""

from __future__ import annotations

import gzip
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_LINES = 5000
DECODED_SCHEMA = "path string, kind string, ok boolean, line_no bigint, line string"


def archive_kind(path: str) -> str:
    """'gz', 'Z' or 'plain' by path suffix."""
    if path.endswith(".gz"):
        return "gz"
    if path.endswith(".Z"):
        return "Z"
    return "plain"


def unix_uncompress(data: bytes) -> bytes:
    """Decode a Unix ``compress`` (.Z) stream.

    After a three-byte header come codes in groups of eight, so that a group of codes of
    ``width`` bits takes ``width`` bytes, lowest bits first.  A code names a string of the
    table, which starts with the single bytes and gains the last string plus one byte per
    code.  Codes widen as the table grows; code 256 may empty it.  Either event ends the
    current group early.

    Raises ``ValueError`` for a bad header, a code without a string, or a stream whose
    last bits cannot be the padding of a complete one.
    """
    if len(data) < 3 or data[:2] != b"\x1f\x9d":
        raise ValueError("not a compress stream")
    widest, can_clear = data[2] & 0x1F, data[2] & 0x80
    if not 9 <= widest <= 16:
        raise ValueError("unsupported code width")
    start = [bytes([b]) for b in range(256)] + ([b""] if can_clear else [])
    strings, last, width, at, out = start.copy(), b"", 9, 3, []
    while at < len(data):
        group = data[at:at + width]
        at += width
        bits, left = int.from_bytes(group, "little"), 8 * len(group)
        this_width = width
        while left >= this_width:
            code = bits & ((1 << this_width) - 1)
            bits >>= this_width
            left -= this_width
            if code == 256 and can_clear:
                strings, last, width = start.copy(), b"", 9
                break
            if code < len(strings):
                string = strings[code]
            elif code == len(strings) and last:
                string = last + last[:1]
            else:
                raise ValueError("corrupt stream: a code has no string")
            out.append(string)
            if last and len(strings) < 1 << widest:
                strings.append(last + string[:1])
            last = string
            if len(strings) == 1 << width and width < widest:
                width += 1
                break
        else:
            if left >= 8 or bits:
                raise ValueError("the stream ends early")
    return b"".join(out)


def decode_bytes(path: str, content: bytes) -> bytes:
    kind = archive_kind(path)
    if kind == "gz":
        return gzip.decompress(content)
    if kind == "Z":
        return unix_uncompress(content)
    return bytes(content)


def split_lines(text: str) -> list[str]:
    """Split at '\\n', dropping the one empty piece a final newline leaves."""
    parts = text.split("\n")
    if parts and parts[-1] == "":
        parts.pop()
    return parts


def _frame(path: str, kind: str, lines: list[str] | None, first: int = 1) -> pd.DataFrame:
    """Rows of some lines of a file, or its one failure row if ``lines`` is None."""
    ok, n = lines is not None, 1 if lines is None else len(lines)
    return pd.DataFrame({
        "path": pd.Series([path] * n, dtype="object"),
        "kind": pd.Series([kind] * n, dtype="object"),
        "ok": pd.Series([ok] * n, dtype="bool"),
        "line_no": pd.Series(range(first, first + n) if ok else [None], dtype="Int64"),
        "line": pd.Series(lines if ok else [None], dtype="object"),
    })


def _decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            kind = archive_kind(path)
            try:
                lines = split_lines(decode_bytes(path, content).decode("utf-8", errors="strict"))
            except (OSError, EOFError, ValueError, zlib.error, UnicodeDecodeError):
                yield _frame(path, kind, None)
                continue
            for first in range(0, len(lines), FRAME_LINES):
                yield _frame(path, kind, lines[first:first + FRAME_LINES], first + 1)


def decode_archives(files: DataFrame) -> DataFrame:
    """Every file's lines (``ok`` true) or one failure row (``ok`` false, no line).

    The decoder travels with the task (pickled by value), so executors need only
    pandas and pyarrow, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("path", "content").mapInPandas(_decode_partition, DECODED_SCHEMA)


def archive_lines(decoded: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` of the files that decode completely."""
    return decoded.filter(F.col("ok")).select("path", "line_no", "line")


def archive_failures(decoded: DataFrame) -> DataFrame:
    """``(path, kind)`` of the files that cannot be fully decoded."""
    return decoded.filter(~F.col("ok")).select("path", "kind")


def read_file_tree(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Files below ``root`` as ``(path, modified_at, content)`` (Spark's binaryFile source)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.load(root)
    return df.select("path", F.col("modificationTime").alias("modified_at"), "content")


def delivered_lines(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Lines of every file below ``root`` (plain, gzip or Unix compress) as
    ``(source_file, line_no, line)``, the layout the ingest jobs read.  Files that cannot
    be fully decoded contribute no lines; see :func:`archive_failures`."""
    decoded = decode_archives(read_file_tree(spark, root, pattern))
    return archive_lines(decoded).select(F.col("path").alias("source_file"), "line_no", "line")
