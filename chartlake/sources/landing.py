"""The upload landing folder: which files count, and their records by header name.

Uploaded chart files do not share one header: some reorder the fields, drop
``last_update``, add columns or upper-case the names. Spark's CSV reader binds
columns by position (the first file's header wins), so each file is instead
read whole (``wholetext``; upload files are small) and split into records and
fields with two anchored regular expressions evaluated in the JVM. Every
record then binds its fields through its own file's header. One pass, no
shuffle and no Python: a task parses whole files, records stay in file order.

The same parser runs on any DataFrame holding file text, so the batch reader,
the streaming ingest and the per-file profile share one definition of a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.schema import CHART_FIELDS
from chartlake.sources.csv_files import guard_missing

# Spark glob for accepted upload names: last extension csv in any case. Spark
# itself skips names starting with '_' or '.', and in-flight '.temp' files fail it.
ACCEPTED_GLOB = "*.[cC][sS][vV]"

# One CSV field: a double-quoted run with doubled inner quotes, or plain text
# up to the next comma or line break (LF or CRLF; a CR alone is text).
# Possessive quantifiers keep matching linear.
_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^,\\r\\n]*+(?:\\r(?!\\n)[^,\\r\\n]*+)*+'
# One record: fields separated by commas, ended by LF, CRLF or the end of text.
_RECORD = "((?:" + _FIELD + ")(?:,(?:" + _FIELD + "))*+)(?:\\r?\\n|$)"
# Fields of one record, each matched with the comma before it (the record is
# given a leading comma), so no match is empty and no field is skipped.
_FIELD_IN_RECORD = ',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def file_name_of(path: Column) -> Column:
    """Last segment of a path after the final '/'."""
    return F.regexp_extract(path, "[^/]*$", 0)


def screen_uploads(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Decide per landed file whether its name is an allowed CSV upload.

    Adds ``file_name`` (last path segment), ``accepted`` (the text after the
    last dot, lower-cased, is exactly 'csv') and ``reason`` (null when
    accepted, 'no file name' or 'type not allowed'). Content is not read.
    """
    name = file_name_of(F.col(path_col))
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))
    accepted = F.coalesce(ext == F.lit("csv"), F.lit(False))
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(name == F.lit(""), F.lit("no file name"))
        .otherwise(F.lit("type not allowed"))
    )
    return files.withColumns({"file_name": name, "accepted": accepted, "reason": reason})


def _decoded_file_name() -> Column:
    # Spark reports file paths URL-encoded; '+' is literal in a path.
    seg = file_name_of(F.col("_metadata.file_path"))
    return F.try_url_decode(F.regexp_replace(seg, "\\+", "%2B"))


def latest_uploads(files: DataFrame) -> DataFrame:
    """The readable content of a table of uploads, as ``read_landing_files`` finds it in their folder.

    ``files`` has ``file_id, path, landed_at, content``. Of accepted uploads
    under one name the latest counts; names that start with '_' or '.' are hidden.
    """
    shown = screen_uploads(files).where(F.col("accepted") & ~F.col("file_name").rlike("^[_.]"))
    latest = F.max_by("content", F.struct("landed_at", "file_id"))
    return shown.groupBy(F.col("file_name").alias("source_file")).agg(latest.alias("content"))


def read_landing_files(spark: SparkSession, folder: str, glob: str = ACCEPTED_GLOB) -> DataFrame:
    """Accepted files of the landing folder as rows ``source_file, content``.

    ``source_file`` is the plain file name. A missing folder raises
    ``FileNotFoundError`` before anything runs.
    """
    reader = spark.read.format("text").option("wholetext", True).option("pathGlobFilter", glob)
    df = guard_missing(lambda: reader.load(folder), folder)
    return df.select(_decoded_file_name().alias("source_file"), F.col("value").alias("content"))


def record_texts(content: Column) -> Column:
    """array<string>: the raw text of each CSV record of a file, in order.

    A leading byte-order mark is dropped and blank lines are skipped; quoted
    fields keep their quotes here.
    """
    text = F.regexp_replace(content, "^\\uFEFF", "")
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda r: r != F.lit(""))


def record_fields(record: Column) -> Column:
    """array<string>: the raw fields of one record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_IN_RECORD), 1)


def unquote(field_text: Column) -> Column:
    """A field's value: surrounding quotes removed, doubled quotes made one."""
    f = field_text
    return F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
    ).otherwise(f)


def split_records(content: Column) -> Column:
    """array<array<string>>: the CSV records of a file's text, fields unquoted.

    A leading byte-order mark is dropped, blank lines are skipped, quoted
    fields lose their quotes and doubled quotes become one; all other text is
    kept exactly, edge spaces included.
    """
    return F.transform(record_texts(content), lambda r: F.transform(record_fields(r), unquote))


def parse_records(files: DataFrame, content_col: str = "content", keep: Sequence[str] = ()) -> DataFrame:
    """One row per record (header excluded) of each file's CSV text.

    Returns ``keep`` columns plus ``header`` (the file's header names,
    unquoted and lower-cased), ``record_no`` (1-based, in file order) and
    ``fields`` (the record's raw field texts, quotes still on; ``field``
    unquotes the ones it binds). Records are exploded first and split into
    fields as ordinary row expressions, so the per-record work runs in
    generated code rather than inside an interpreted array lambda. Empty and
    header-only files give no rows.
    """
    recs = files.select(*keep, record_texts(F.col(content_col)).alias("_recs"))
    header = F.transform(record_fields(F.get(F.col("_recs"), 0)), lambda h: F.lower(unquote(h)))
    body = F.filter(F.col("_recs"), lambda r, i: i > 0)
    exploded = recs.select(*keep, header.alias("header"), F.posexplode(body).alias("_pos", "_rec"))
    return exploded.select(
        *keep, "header", (F.col("_pos") + 1).alias("record_no"), record_fields(F.col("_rec")).alias("fields")
    )


def field(name: str) -> Column:
    """The record's text for header name ``name``: null when the file lacks the
    column or the field is empty."""
    idx = (F.array_position(F.col("header"), F.lit(name.lower())) - 1).cast("int")
    return F.nullif(unquote(F.get(F.col("fields"), idx)), F.lit(""))


def bind_fields(records: DataFrame, names: Sequence[str] = CHART_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Bind parsed records to ``names`` by header name, case-insensitively.

    Absent fields are null, extra columns are dropped, text stays as in the file.
    """
    return records.select(*[field(n).alias(n) for n in names], *keep)


def read_landing(
    spark: SparkSession,
    folder: str,
    with_record_no: bool = False,
    fields: Sequence[str] = CHART_FIELDS,
) -> DataFrame:
    """Every record of the accepted CSV files in ``folder``, as text.

    Columns: ``fields`` (by default the 14 chart fields; text exactly as in
    the file, empty as null) and ``source_file``; repeated records stay. A
    missing folder raises ``FileNotFoundError``.
    """
    keep = ["source_file", "record_no"] if with_record_no else ["source_file"]
    records = parse_records(read_landing_files(spark, folder), keep=["source_file"])
    return bind_fields(records, fields, keep=keep)


def records_of_text(
    files: DataFrame,
    content_col: str = "content",
    keep: Sequence[str] = (),
    fields: Sequence[str] = CHART_FIELDS,
) -> DataFrame:
    """Records bound by header from any DataFrame of file text."""
    return bind_fields(parse_records(files, content_col, keep=keep), fields, keep=keep)
