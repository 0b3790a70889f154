"""Lossless reading of CSV extracts stored as byte blobs in a table.

Each input row holds one whole CSV file (``content``, UTF-8 with an optional
byte-order mark).  Files are parsed inside ``mapInPandas`` tasks, so the
work is spread over the partitions of the file table and nothing passes
through the driver.  Values are never trimmed, recased or typed: an empty
field is the empty string, a quoted line break stays in the value.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from cellguard.functions.text import strip_py
from cellguard.sources.frames import frame_of_rows, typed_frame


def decode_utf8(content: bytes) -> str:
    """UTF-8 text with a leading byte-order mark dropped."""
    return bytes(content).decode("utf-8-sig", errors="replace")


def header_names(text: str) -> list[str]:
    """The first line split on commas, each name stripped of WS and lower-cased."""
    first = text.split("\n", 1)[0]
    if first.endswith("\r"):
        first = first[:-1]
    return [strip_py(n).lower() for n in first.split(",")]


def records(text: str) -> Iterator[list[str]]:
    """RFC 4180 records (double quote, doubled quotes, LF or CRLF line ends).

    Quoted CR and LF characters are kept as written, and so is a CR without LF
    anywhere, which ends no record.  Fields may be of any length.  Completely
    empty lines carry no record and are skipped.
    """
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    # The reader would end a record at a lone CR, so another character stands in for it.
    lone = re.compile("\r(?!\n)")
    stand_in = next(x for x in map(chr, range(0xE000, 0x110000)) if x not in text) if lone.search(text) else None
    if stand_in:
        text = lone.sub(stand_in, text)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"',
                        doublequote=True, strict=False)
    for rec in reader:
        if rec:
            yield [x.replace(stand_in, "\r") for x in rec] if stand_in else rec


def parse_csv(content: bytes) -> tuple[list[str], list[list[str]]]:
    """``(header names, data records)`` of one file; header names stripped, lower-cased."""
    it = records(decode_utf8(content))
    head = next(it, None)
    if head is None:
        return [], []
    return [strip_py(h).lower() for h in head], list(it)


def csv_rows_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField("file_id", LongType(), False),
                       StructField("record_no", LongType(), False)]
                      + [StructField(c, StringType(), True) for c in columns])


def load_csv_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per data record of every file: ``file_id, record_no, *columns``.

    Header names (stripped, lower-cased) pick the output columns; a column the
    header lacks, or a field a short record lacks, is the empty string.
    """
    columns = list(columns)
    schema = csv_rows_schema(columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for fid, content in zip(pdf["file_id"], pdf["content"]):
                out = {k: [] for k in ["file_id", "record_no", *columns]}
                head, recs = parse_csv(content)
                pos = {}
                for i, h in enumerate(head):
                    pos.setdefault(h, i)
                idx = [pos.get(c) for c in columns]
                for n, rec in enumerate(recs, start=1):
                    out["file_id"].append(int(fid))
                    out["record_no"].append(n)
                    for c, i in zip(columns, idx):
                        out[c].append(rec[i] if i is not None and i < len(rec) else "")
                yield typed_frame(out, schema)

    return files.select("file_id", "content").mapInPandas(parse, schema)


def check_headers(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per file: ``file_id, file_name, ok, records``.

    ``ok`` holds when the header names are exactly ``columns`` in order;
    ``records`` counts the data records as :func:`load_csv_files` reads them.
    """
    expected = [c.lower() for c in columns]
    schema = StructType([StructField("file_id", LongType(), False),
                         StructField("file_name", StringType(), True),
                         StructField("ok", BooleanType(), False),
                         StructField("records", LongType(), False)])

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for fid, name, content in zip(pdf["file_id"], pdf["file_name"], pdf["content"]):
                text = decode_utf8(content)
                ok = header_names(text) == expected
                n = sum(1 for _ in records(text)) - 1
                rows.append((int(fid), name, ok, max(n, 0)))
            yield frame_of_rows(rows, schema)

    return files.select("file_id", "file_name", "content").mapInPandas(check, schema)


def split_by_header(files: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(accepted files, quarantined files)``: files whose header fits, and the rest."""
    verdict = check_headers(files, columns).select("file_id", "ok")
    tagged = files.join(verdict, "file_id", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return tagged.filter(ok).drop("ok"), tagged.filter(~ok).drop("ok")
