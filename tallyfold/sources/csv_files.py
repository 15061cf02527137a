"""Reader of CSV submissions of any size: one large file is read by many tasks.

The text is read line by line with Spark's splittable reader and written once to the shared folder, each line with the block
of the file that it lies in.  Counting lines per block numbers them across the whole file, so every line can be parsed where
it lies.  That needs records that end with their line.  Files with a line break inside a cell are put together again and
decoded whole, as workbooks are.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package, staged
from .spreadsheets import (HEADER_ROW, LONGEST_CELL, OldLayout, csv_records, current_names, data_rows, decode_files, decode_text,
                           sniff_delimiter, stored_name)

DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t"}
_HEADER = "path string, delimiter string, places array<int>, names array<string>"


def ends_with_line(line: Column, delimiter: str) -> Column:
    """Whether the record that starts ``line`` ends there: no quoted cell stays open and no carriage return stands within."""
    open_cell = F.regexp_replace(line, f'(?:^|{delimiter})"(?:[^"]++|"")*+"(?={delimiter}|\\r?\\z)', "").rlike(f'(?:^|{delimiter})"')
    return ~line.rlike(r"\r[\s\S]") & (~F.contains(line, F.lit('"')) | ~open_cell)


def _stored_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder))
    line, file = F.col("value"), F.col("_metadata")
    return staged(text.select(
        file.file_path.alias("path"), stored_name(), file.file_block_start.alias("block"),
        F.monotonically_increasing_id().alias("place"), line.cast("binary").alias("line"), F.is_valid_utf8(line).alias("is_utf8"),
        *(ends_with_line(line, d).alias(name) for name, d in DELIMITERS.items())), "csv-lines")


def _headers(first_lines: DataFrame, layouts: tuple[OldLayout, ...]) -> DataFrame:
    """Delimiter and named columns of each file, from its first line."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                text = decode_text(row["line"]).removeprefix("\ufeff")
                # A header row that goes on in the next line is read with the whole file.
                delimiter = sniff_delimiter(text) if HEADER_ROW.fullmatch(text.removesuffix("\r")) else None
                names = current_names(next(csv_records(text), (1, {}))[1], layouts)
                found.append((row["path"], delimiter, list(names), list(names.values())))
            kinds = (pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)],
                                             ["path", "delimiter", "places", "names"])

    return first_lines.select("path", "line").mapInArrow(read, _HEADER)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(LONGEST_CELL)
    for batch in batches:
        lines = zip(batch.column("delimiter").to_pylist(), batch.column("is_utf8").to_pylist(), batch.column("line").to_pylist())
        records = []
        for (delimiter, is_utf8), run in groupby(lines, key=lambda line: line[:2]):
            texts = (line.decode("utf-8") if is_utf8 else line.decode("cp1252", errors="replace") for _, _, line in run)
            records += csv.reader(texts, delimiter=delimiter)
        kept = batch.select(["_file", "_row", "places", "names"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(records, pa.list_(pa.string()))], [*kept.schema.names, "record"])


def _split_files(lines: DataFrame, layouts: tuple[OldLayout, ...]) -> tuple[DataFrame, DataFrame]:
    """Blocks of the files whose records all end with their line, with what parsing needs, and the paths of the other files."""
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first_place"), F.count("*").alias("n_lines"),
                                                *(F.bool_and(c).alias(c) for c in ("is_utf8", *DELIMITERS)))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = staged(blocks.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(before), F.lit(0))), "csv-blocks")
    first = blocks.filter("lines_before = 0").select("path", F.col("first_place").alias("place"))
    headers = _headers(lines.join(first, ["path", "place"], "left_semi"), layouts)
    closed = F.create_map(*(c for name, delimiter in DELIMITERS.items() for c in (F.lit(delimiter), F.col(name))))
    files = blocks.groupBy("path").agg(*(F.bool_and(c).alias(c) for c in ("is_utf8", *DELIMITERS))).join(headers, "path")
    by_line = F.coalesce(F.try_element_at(closed, "delimiter"), F.lit(False)).alias("by_line")
    files = staged(files.select("path", "is_utf8", "delimiter", "places", "names", by_line), "csv-headers")
    by_line = files.filter("by_line").drop("by_line")
    return blocks.select("path", "block", "first_place", "lines_before").join(by_line, "path"), files.filter("NOT by_line").select("path")


def read_csv_files(spark: SparkSession, folder: str, columns: Iterable[str], pattern: str = "*.csv",
                   layouts: Iterable[OldLayout] = ()) -> DataFrame:
    """``_file, _row`` and ``columns`` of all CSV files in ``folder`` and below, each cell as text, empty ones null.

    ``_row`` is the number of the record in its file, the header being 1; blank lines count and give a row of nulls.  Delimiter
    (comma, semicolon or tab), encoding (UTF-8, else Windows-1252) and column order may differ between files.  An empty file gives
    no rows, and a column that a file lacks is null.
    """
    ship_package(spark)
    columns, layouts = list(columns), tuple(layouts)
    lines = _stored_lines(spark, folder, pattern)
    blocks, other_files = _split_files(lines, layouts)

    numbered = lines.drop("is_utf8", *DELIMITERS).join(blocks, ["path", "block"]).withColumn(
        "_row", F.col("lines_before") + F.col("place") - F.col("first_place") + 1).filter("_row > 1")
    parsed = numbered.select("_file", "_row", "places", "names", "delimiter", "is_utf8", "line").mapInArrow(
        _parse, "_file string, _row long, places array<int>, names array<string>, record array<string>")

    def cell(name: str) -> Column:
        place = F.get("places", (F.array_position("names", F.lit(name)) - 1).cast("int"))
        return F.nullif(F.get("record", place), F.lit("")).alias(name)

    texts = lines.join(other_files, "path", "left_semi").groupBy("path", "_file").agg(
        F.array_sort(F.collect_list(F.struct("block", "place", "line"))).alias("lines"))
    content = F.array_join(F.transform("lines", lambda x: F.hex(x.line)), "0A")
    whole = decode_files(texts.select("_file", F.unhex(content).alias("content")), "content", F.lit(True), layouts=layouts, report=False)
    return parsed.select("_file", "_row", *map(cell, columns)).unionByName(data_rows(whole, columns))
