"""Delivered CSV files: reading them by header name, writing them in chunks.

Reading: Spark reads the files as lines, so large files are split into blocks.
A line lies inside a quoted field when an odd number of quotes stands before it
in its file.  Each block counts its quotes and its records for both cases; running
totals over the blocks of a file then tell which case holds and number the records.

The dialect: comma separated, fields quoted with '"' when they hold a comma, quote
or line break, inner quotes doubled.  Columns are matched to each file's own header
by name.  Every field stays text; an empty unquoted field is NULL while a
quoted empty field is empty text.  Empty records and records whose field
count differs from their header are reported, not returned.  ``line_no`` counts
records from 1 (the header), empty ones included; a record that holds line
breaks counts once.  A quote that is never closed takes the rest of its file into one record.

Writing: Spark's CSV writer with quote doubling and no trimming, so files
read back unchanged, split into files of at most ``chunk_size`` records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.schemas import CSV_COLUMNS
from ledgerloom.session import new_run_dir
from ledgerloom.sources.scratch import PACKED, stored

#: Stands between fields while a record is split; Unicode reserves it for such internal use.
_BORDER = "\uffff"


def _stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with the quotes before it in its block, and the records begun in the block up to it.

    ``if_closed`` counts these records for a block that begins outside of quotes, ``if_open`` for one
    that begins inside.  The lines are stored, so files are read once.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    lines = raw.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("bigint").alias("quotes"),
    )
    so_far = Window.partitionBy("path", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    counted = lines.withColumn("before", F.sum("quotes").over(so_far) - F.col("quotes")).withColumns(
        {
            "if_closed": F.count_if(F.col("before") % 2 == 0).over(so_far),
            "if_open": F.count_if(F.col("before") % 2 == 1).over(so_far),
        }
    )
    out = new_run_dir(spark, "delivered-lines")
    counted.write.parquet(out, compression=PACKED)
    return spark.read.schema(counted.schema).parquet(out)


def _blocks(lines: DataFrame) -> DataFrame:
    """Per block: whether it begins inside quotes, and how many records began before it."""
    totals = lines.groupBy("path", "block").agg(
        F.sum("quotes").alias("quotes"), F.max("if_closed").alias("if_closed"), F.max("if_open").alias("if_open")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = totals.withColumn("opened", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    begun = F.sum(F.when(F.col("opened"), F.col("if_open")).otherwise(F.col("if_closed"))).over(earlier)
    return opened.select("path", "block", "opened", F.coalesce(begun, F.lit(0)).alias("begun"))


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Whole records (file_name, path, line_no, value); only those with line breaks are put together."""
    placed = lines.join(blocks, ["path", "block"]).withColumn(
        "line_no", (F.col("begun") + F.when(F.col("opened"), F.col("if_open")).otherwise(F.col("if_closed"))).cast("int")
    )
    whole = ((F.col("before") + F.col("opened").cast("int")) % 2 == 0) & (F.col("quotes") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "value")))["value"]
    joined = placed.where(~whole).groupBy("file_name", "path", "line_no").agg(F.array_join(parts, "\n").alias("value"))
    records = placed.where(whole).select("file_name", "path", "line_no", "value").unionByName(joined)
    return records.withColumn("value", F.regexp_replace("value", r"\r\z", ""))


def _fields(record: Column) -> Column:
    """The fields of a record's text; an empty record has none."""

    def outside_quotes(part: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(_BORDER))).otherwise(part)

    def unquoted(field: Column) -> Column:
        inner = F.regexp_replace(F.substr(field, F.lit(2)), r'"\z', "")
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).when(field != "", field)

    marked = F.array_join(F.transform(F.split(record, '"', -1), outside_quotes), '"')
    return F.when(record == "", F.array().cast("array<string>")).otherwise(F.transform(F.split(marked, _BORDER, -1), unquoted))


def parse_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Every record of every file under ``path``: records, empty and malformed lines.

    Returns ``file_name``, ``line_no``, ``kind`` (record, empty or malformed), ``fields`` (their
    number), ``header`` (the file's column names) and the delivered columns, NULL unless ``kind`` is record.
    The file name is the partition value ``file_name`` when files are laid
    out as ``file_name=<name>/`` folders, else the file's own name.  Of columns with one name the first counts.
    """
    lines = _stored_lines(spark, path)
    # Blocks and headers are few; stored, their size is known, and no line moves to be joined with them.
    blocks = stored(_blocks(lines), "delivered-blocks")
    first = _records(lines.where("block = 0 and if_closed = 1"), blocks)
    names = F.transform(_fields(F.regexp_replace("value", "^\ufeff", "")), lambda x: F.coalesce(x, F.lit("")))
    headers = stored(first.select("path", names.alias("header")), "delivered-headers")
    records = _records(lines, blocks).where("line_no > 1").withColumn("found", _fields(F.col("value"))).join(headers, "path")
    kind = F.when(F.size("found") == 0, "empty").when(F.size("found") != F.size("header"), "malformed").otherwise("record")

    def column(name: str) -> Column:
        return F.when(F.col("kind") == "record", F.get("found", (F.array_position("header", name) - 1).cast("int"))).alias(name)

    return records.withColumn("kind", kind).select(
        "file_name", "line_no", "kind", F.size("found").alias("fields"), "header", *map(column, CSV_COLUMNS)
    )


def read_delivered_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(records with file_name, line_no and 14 text columns, per-file problem counts)."""
    parsed = parse_delivered_files(spark, path)
    records = parsed.where(F.col("kind") == "record").select("file_name", "line_no", *CSV_COLUMNS)
    problems = problem_report(parsed)
    return records, problems


def problem_report(parsed: DataFrame) -> DataFrame:
    """Per file: records, empty records and malformed records."""
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "record").alias("records"),
        F.count_if(F.col("kind") == "empty").alias("empty_records"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_records"),
    )


def header_flags(parsed: DataFrame) -> list:
    """Columns ``has_<c>``: whether the record's file header carries column ``c``."""
    return [F.array_contains(F.col("header"), c).alias(f"has_{c}") for c in CSV_COLUMNS]


def write_csv_chunks(df: DataFrame, path: str, chunk_size: int) -> None:
    """Write ``df`` as headed CSV files of at most ``chunk_size`` records each.

    Quotes are doubled, spaces kept, NULL written as an empty field and empty
    text as two quotes, so the files read back to the same values.
    """
    (
        df.write.option("maxRecordsPerFile", chunk_size)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .csv(path)
    )
