"""Delivered comma-separated files, stored one text line per row.

A file is all lines sharing ``file_name``; the folder after ``landing/``
names its target table. Line 1 is the header and is skipped. Every other line
is split and typed with built-in expressions (regular expressions and casts
that run inside whole-stage code generation), never in Python.

Line rules: one trailing carriage return is dropped; fields are separated by
commas and may be wrapped in double quotes, inside which ``""`` is one quote.
An empty field, ``""`` or the text ``NULL`` is NULL. A line is bad when it does
not split into exactly six fields (including an unterminated quote), leaves a
required column NULL, has a time that is not a real ``YYYY-MM-DD HH:MM:SS`` or
``YYYY-MM-DD``, or a number that is not a decimal numeral (surrounding spaces
allowed). Numbers round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from carepath.sources.tables import NULLABLE, SCHEMAS

# A quoted field (with "" as an escaped quote) or an unquoted run without quotes or commas.
# Written as an unrolled loop so long fields do not recurse per character.
_FIELD = r'"[^"]*(?:""[^"]*)*"|[^",]*'
# \z is the end of the text; $ would also match before a last line break.
_SIX_FIELDS = rf"^(?:{_FIELD})(?:,(?:{_FIELD})){{5}}\z"
_EACH_FIELD = rf",({_FIELD})"   # of a line with a comma put before it
_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
_NUMBER_TEXT = r"^ *[+-]?(\d+(\.\d*)?|\.\d+) *\z"

LINE_COLUMNS = ["file_name", "line_no", "delivered_at"]


def table_of(file_name: Column) -> Column:
    """Target table named by the folder after 'landing/'."""
    return F.regexp_extract(file_name, r"^landing/([^/]+)/", 1)


def _unwrap(raw: Column) -> Column:
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, 2, 2**31 - 1), r'"\z', "")
    text = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw)
    return F.when((raw == "") | (raw == '""') | (text == "NULL"), F.lit(None).cast("string")).otherwise(text)


def _typed(text: Column, data_type) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))
    if isinstance(data_type, LongType):
        # The first digit behind the point decides, however many follow.
        whole = F.regexp_extract(text, r"^ *[+-]?(\d*)", 1)
        whole = F.when(whole == "", "0").otherwise(whole).try_cast("decimal(38,0)")
        size = whole + F.regexp_like(text, F.lit(r"\.[5-9]")).cast("int")
        return F.when(text.rlike(_NUMBER_TEXT), F.when(F.contains(text, F.lit("-")), -size).otherwise(size).try_cast("long"))
    if isinstance(data_type, StringType):
        return text
    raise TypeError(f"unsupported column type {data_type}")


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Data lines of ``table``'s files, split and typed, with an ``is_bad`` flag.

    Output: file_name, line_no, delivered_at, the table's six typed columns
    and ``is_bad``. Bad lines keep their position so reports can name them.
    """
    schema = SCHEMAS[table]
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    data = (lines.where((table_of(F.col("file_name")) == table) & (F.col("line_no") > 1))
            .select(*LINE_COLUMNS, body.alias("__line")))
    data = data.withColumn("__shape_ok", F.col("__line").rlike(_SIX_FIELDS))
    raw = F.when(F.col("__shape_ok"), F.regexp_extract_all(F.concat(F.lit(","), F.col("__line")), F.lit(_EACH_FIELD), 1))
    # One-row generators materialize the split and then the six texts, so what
    # follows reads plain columns instead of repeating the work for every use.
    data = data.select(*LINE_COLUMNS, "__shape_ok", F.explode(F.array(raw)).alias("__raw"))
    data = data.select(*LINE_COLUMNS, "__shape_ok", F.inline(F.array(F.struct(
        *[_unwrap(F.get("__raw", F.lit(i))).alias(f"__text_{f.name}") for i, f in enumerate(schema.fields)]))))
    typed = [_typed(F.col(f"__text_{f.name}"), f.dataType).alias(f.name) for f in schema.fields]
    data = data.select(*LINE_COLUMNS, "__shape_ok", *[F.col(f"__text_{f.name}") for f in schema.fields], *typed)
    problems = [~F.col("__shape_ok")]
    for f in schema.fields:
        if f.name not in NULLABLE[table]:
            problems.append(F.col(f.name).isNull())
        else:
            problems.append(F.col(f"__text_{f.name}").isNotNull() & F.col(f.name).isNull())
    is_bad = problems[0]
    for p in problems[1:]:
        is_bad = is_bad | p
    return data.select(*LINE_COLUMNS, *schema.fieldNames(), is_bad.alias("is_bad"))


def all_files(lines: DataFrame) -> DataFrame:
    """Every delivered file with its table and delivery time, header-only files included."""
    return lines.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at")).withColumn("table_name", table_of(F.col("file_name")))


def parse_tables(lines: DataFrame, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """The parsed data lines of each table's files; keep them where both the file report and the rows are needed."""
    return {t: parse_lines(lines, t) for t in tables or SCHEMAS}


def file_report(lines: DataFrame, tables: list[str] | None = None, parsed_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per file: table, delivery time, data lines, bad lines, first bad line, accepted.

    Without ``tables`` every file is listed. One in a folder that names no table
    is not accepted; none of its lines counts, since there are no columns to read it by.
    ``parsed_tables`` are the lines as ``parse_tables`` gives them, if already at hand.
    """
    every, tables = tables is None, tables or list(SCHEMAS)
    parsed = None
    for rows in (parsed_tables or parse_tables(lines, tables)).values():
        part = rows.select("file_name", "line_no", "is_bad")
        parsed = part if parsed is None else parsed.unionByName(part)
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if("is_bad").alias("bad_lines"),
        F.min(F.when(F.col("is_bad"), F.col("line_no"))).alias("first_bad_line"))
    known = F.col("table_name").isin(tables)
    files = all_files(lines).where(known | F.lit(every))
    return files.join(counts, "file_name", "left").select(
        "file_name", "table_name", "delivered_at",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
        "first_bad_line", (known & (F.coalesce("bad_lines", F.lit(0)) == 0)).alias("accepted"))


def accepted_rows(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of every accepted file of ``table``, with their file positions."""
    return without_rejected_files(parse_lines(lines, table))


def without_rejected_files(parsed: DataFrame) -> DataFrame:
    """The rows of files without a bad line."""
    rejected = parsed.where("is_bad").select("file_name").distinct()
    return parsed.join(rejected, "file_name", "left_anti").drop("is_bad")


def numbered_lines(files: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in each file, to the rows of a text source.

    Within one block of a file Spark's running row ids have no gaps, so a line's
    id less the block's first gives its place, and the blocks before it add
    theirs. A compressed file is one block. Files are read line by line, so none
    has to fit in memory; the block sizes are a summary of a few rows per file.
    """
    block = ["__path", "__start"]
    lines = files.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_block_start").alias("__start"),
                         F.monotonically_increasing_id().alias("__at"))
    blocks = lines.groupBy(*block).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    earlier = Window.partitionBy("__path").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*block, (F.coalesce(F.sum("__lines").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    return lines.join(blocks, block).withColumn("line_no", F.col("__at") + F.col("__shift")).drop(*block, "__at", "__shift")


def read_text_files(spark: SparkSession, paths: list[str] | str, delivered_at=None) -> DataFrame:
    """Delivered comma-separated files on storage, plain or compressed, as the line layout the parser reads.

    Each line becomes (file_name, line_no, line, delivered_at). ``file_name`` is
    the path from its ``landing/`` folder on, less the ending of a gzip file.
    """
    lines = numbered_lines(spark.read.option("lineSep", "\n").text(paths).withColumn(
        "file_name", F.regexp_extract(F.col("_metadata.file_path"), r"(landing/.*?)(?:\.gz)?\z", 1)))
    stamp = F.lit(delivered_at).cast("timestamp_ntz") if delivered_at is not None else F.localtimestamp()
    return lines.select("file_name", "line_no", F.col("value").alias("line"), stamp.alias("delivered_at"))


def read_landing_zone(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a landing zone laid out as ``delivered_at=<time>/file_name=<name>/<text file>``, compressed or not.

    The folders tell when each file arrived and what it is called, with special
    characters escaped as Spark writes them.
    """
    files = spark.read.schema("value string, delivered_at timestamp_ntz, file_name string").option("lineSep", "\n").text(path)
    return numbered_lines(files).select("file_name", "line_no", F.col("value").alias("line"), "delivered_at")
