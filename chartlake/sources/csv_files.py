"""Headered CSV files: the two reading dialects and the two writers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.session import in_few_tasks

# Timestamp text with microseconds, so landed times survive a CSV round trip.
TIMESTAMP_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Records in a file that one task has to read whole; about 90 MB of chart rows.
LOSSLESS_RECORDS = 400_000


def _not_found(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    name = cond() if callable(cond) else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def guard_missing(fn, path: str):
    """Run a reader; turn Spark's eager missing-path error into FileNotFoundError.

    File sources list their input when the DataFrame is created, so a missing
    path fails here, before any output is written.
    """
    try:
        return fn()
    except AnalysisException as err:
        if _not_found(err):
            raise FileNotFoundError(f"input path does not exist: {path}") from err
        raise


def _headers(lines: DataFrame) -> DataFrame:
    """``file, header``: each file's first line that is not blank; files without one have no rows."""
    first = (
        lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
        .withColumn("nth", F.monotonically_increasing_id()).where("at = 0 and trim(value) <> ''")
        .groupBy("file").agg(F.min_by("value", "nth").alias("header"))
    )
    return first.select("file", F.regexp_replace("header", "^\\uFEFF", "").alias("header"))


def _first_records(texts: DataFrame) -> DataFrame:
    """``file, header`` of files read whole, where quoted names may hold line breaks."""
    header = F.regexp_extract("value", '^\\uFEFF?\\s*((?:[^"\\r\\n]++|"[^"]*+")*+)', 1)
    return texts.select(F.col("_metadata.file_path").alias("file"), header.alias("header")).where("header <> ''")


def _with_names(headers: DataFrame, options: dict[str, object]) -> DataFrame:
    """Add ``names``: a header's column names as Spark's CSV reader gives them, without surrounding spaces.

    A column without a name is called by its place, and repeated names have their place added.
    """
    commas = F.length("header") - F.length(F.replace("header", F.lit(",")))
    width = headers.agg(F.max(commas)).first()[0] + 2
    # The mark after the last name tells empty names from missing ones.
    mark = "\u0001"
    parsed = F.from_csv(F.concat("header", F.lit("," + mark)), ", ".join(f"c{i} string" for i in range(width)), {k: str(v) for k, v in options.items() if k == "escape"})
    found = headers.withColumn("parsed", parsed).withColumn("names", F.array(*(f"parsed.c{i}" for i in range(width)))).drop("parsed")
    found = found.withColumn("names", F.slice("names", F.lit(1), F.greatest(F.array_position("names", mark).cast("int") - 1, F.lit(0))))

    def called(name: Column, at: Column) -> Column:
        same = F.filter("names", lambda other: F.lower(other) == F.lower(name))
        full = F.when(name.isNull(), F.concat(F.lit("_c"), at)).when(F.size(same) > 1, F.concat(name, at)).otherwise(name)
        return F.regexp_replace(full, "^\\s+|\\s+$", "")

    return found.withColumn("names", F.transform("names", called))


def _inferred_types(texts: DataFrame) -> list[str]:
    """The types that Spark infers for text columns from all their values; string where there are none."""
    kept = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    spark = texts.sparkSession
    records = texts.select(F.to_csv(F.struct("*"), kept))
    # Only Spark's Java reader takes a table of CSV records; they never pass through Python.
    strings = getattr(records._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    reader = spark._jsparkSession.read().option("escape", '"').option("inferSchema", "true")
    types = [kind for _, kind in DataFrame(reader.csv(strings), spark).dtypes]
    return types if len(types) == len(texts.columns) else ["string"] * len(texts.columns)


def _union_of_headers(spark: SparkSession, options: dict[str, object], path: str | list[str], headers: DataFrame) -> DataFrame:
    """All files read at once as text by position, then each record's fields put under the names of its file's header.

    The most common header's names come first. Names are compared without case and
    surrounding spaces. However many files and headers there are, the files are listed
    and read as one input, and the headers are parsed together; only the files whose
    columns do not stand in the most common places are looked up by name.
    """
    named = _with_names(headers, options)
    kinds = named.groupBy("header").agg(F.count("*").alias("files"), F.first("names").alias("names"))
    order = F.struct(-F.col("files"), "header", "at")
    columns = (
        kinds.select("files", "header", F.posexplode("names").alias("at", "name"))
        .groupBy(F.lower("name").alias("key")).agg(F.min_by("name", order).alias("name"), F.min(order).alias("first"), F.max("at").alias("last"))
        .orderBy("first").collect()
    )
    keys = F.transform("names", F.lower)
    placed = named.select("file", F.array(*(F.array_position(keys, column["key"]).cast("int") - 1 for column in columns)).alias("places")).persist()
    common = placed.groupBy("places").count().orderBy(F.desc("count"), "places").first()["places"]
    headers.unpersist()
    usual = F.array(*map(F.lit, common))

    width = max(column["last"] for column in columns) + 1
    fields = spark.read.options(**options).schema(", ".join(f"c{i} string" for i in range(width))).csv(path)
    fields = fields.select(F.array(*fields.columns).alias("fields"), F.col("_metadata.file_path").alias("file"))
    records = fields.join(F.broadcast(placed.where(F.col("places") != usual)), "file", "left").withColumn("places", F.coalesce("places", usual))
    texts = records.select(*(F.get("fields", F.get("places", F.lit(i))).alias(f"t{i}") for i in range(len(columns))))
    types = _inferred_types(texts)
    return texts.select(*(F.col(f"t{i}").cast(kind).alias(column["name"]) for i, (kind, column) in enumerate(zip(types, columns))))


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    multiline: bool = False,
    glob: str | None = None,
) -> DataFrame:
    """Read headered CSV.

    Default dialect (``multiline=False``): one record per line, backslash
    escapes, as Spark reads CSV out of the box; splittable, so large files are
    read by many tasks. ``multiline=True``: quoted fields may hold line breaks
    and doubled quotes; each file is then read whole by one task.

    Without ``schema`` types are inferred over the whole input, and files may
    order, spell or choose their columns differently: each binds by its own
    header, and a column that a file lacks is null in its rows. The places of
    such files' columns stay cached, a short row for each file. With a schema,
    every header is checked against it. A missing path raises
    ``FileNotFoundError`` either way.
    """
    options = {"header": True} | ({"multiLine": True, "escape": '"'} if multiline else {})
    names = {"pathGlobFilter": glob} if glob else {}
    shown = path if isinstance(path, str) else ", ".join(path)
    if schema is not None:
        reader = spark.read.options(**options, **names, enforceSchema=False).schema(schema)
        return guard_missing(lambda: reader.csv(path), shown)
    lines = guard_missing(lambda: spark.read.options(**names).text(path, wholetext=multiline), shown)
    # The names of the files stay in the JVM: there can be very many.
    if len(lines._jdf.inputFiles()) > 1:
        headers = in_few_tasks(_first_records(lines) if multiline else _headers(lines)).persist()
        if headers.select("header").distinct().limit(2).count() > 1:
            return _union_of_headers(spark, options | names, path, headers)
        headers.unpersist()
    return spark.read.options(**options, **names, inferSchema=True).csv(path)


def discover_schema(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Spark's inferred CSV schema as rows ``position, column_name, data_type``."""
    schema = read_csv(spark, path, multiline=multiline).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def write_csv(df: DataFrame, path: str, lossless: bool = False) -> str:
    """Replace a folder of headered CSV part files at ``path``.

    Default: Spark's writer as is (edge white space trimmed, quotes escaped
    with a backslash). ``lossless=True`` keeps edge white space, doubles
    inner quotes and writes timestamps to the microsecond, so reading back
    with ``read_csv_lossless`` returns the same text (an empty string may
    come back as null). Such files are read whole, so each holds a bounded
    number of records.
    """
    writer = df.write.mode("overwrite").option("header", True)
    if lossless:
        writer = (
            writer.option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_MICROS)
            .option("maxRecordsPerFile", LOSSLESS_RECORDS)
        )
    writer.csv(path)
    return path


def read_csv_lossless(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv(..., lossless=True)``."""
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("timestampNTZFormat", TIMESTAMP_MICROS)
        .option("enforceSchema", False)
        .schema(schema)
    )
    return guard_missing(lambda: reader.csv(path), path)
