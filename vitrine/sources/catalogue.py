"""Catalogue sources.

Raw lines are read with a declared schema, never an inferred one, so a feed
with a stray value cannot change a column's type from one run to the next.
``feed_lines`` then applies the feed reader's missing-value tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.text import missing_to_null, strip_ws
from vitrine.schemas import (CATALOGUE_SCHEMA, FEED_COLUMNS, FEED_FILES_SCHEMA,
                             PRODUCT_FACT_SCHEMA, SKIN_TYPES, TEXT_COLUMNS)


def _read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet with the declared types, without columns that the files lack.
    A declared schema alone would fill those with nulls and hide their absence."""
    present = set(spark.read.parquet(path).columns)
    return spark.read.schema(StructType([f for f in schema if f.name in present])).parquet(path)


def read_catalogue_rows(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalogue lines stored as Parquet: position, capture time and the
    eleven feed columns, exactly as delivered."""
    return _read_declared(spark, path, CATALOGUE_SCHEMA)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """The delivery log: one row per catalogue file received."""
    return spark.read.schema(FEED_FILES_SCHEMA).parquet(path)


def read_product_facts(spark: SparkSession, path: str) -> DataFrame:
    """A stored product fact table."""
    return _read_declared(spark, path, PRODUCT_FACT_SCHEMA)


def feed_lines(raw: DataFrame) -> DataFrame:
    """Lines with missing-value tokens turned into nulls in the text fields.

    Every other value is kept byte for byte; no line is dropped or added.
    Columns absent from ``raw`` are left out."""
    present = set(raw.columns)
    cols = [F.col(c) for c in ("file_id", "line_no", "observed_at") if c in present]
    for c in FEED_COLUMNS:
        if c not in present:
            continue
        cols.append(missing_to_null(c).alias(c) if c in TEXT_COLUMNS else F.col(c))
    return raw.select(*cols)


#: One field of a CSV line that a comma was put before, quotes included.  The
#: possessive group keeps long quoted fields off the regular expression's stack.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def read_csv_records(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Records of delivered CSV files, cut into fields but not yet named.

    Spark's reader finds the records; asked for a single column it hands over
    the text of every longer one, so no field is lost, whatever their number.
    Returns file_id (from a ``..._<file_id>.csv`` name, or from a
    ``file_id=<file_id>`` folder that holds the one file), line_no (the header
    is line 1, and a record with quoted line breaks counts once), observed_at,
    the text ``record``, its ``fields`` and the ``header`` of its own file in
    lower case.  ``multi_line`` allows quoted line breaks but makes each file
    a single split."""
    raw = (spark.read.schema("_only string, record string")
           .option("header", False).option("escape", '"').option("multiLine", multi_line)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "record").csv(path))
    source = F.col("_metadata.file_path")
    file_id = F.coalesce(*[F.nullif(F.regexp_extract(source, form, 1), F.lit(""))
                           for form in (r"_(\d+)\.csv$", r"/file_id=(\d+)/[^/]*$")])
    raw = raw.select(source.alias("_file"), F.col("_metadata.file_block_start").alias("_split"), file_id.cast("long").alias("file_id"),
                     F.col("_metadata.file_modification_time").alias("observed_at"),
                     F.coalesce("record", "_only", F.lit("")).alias("record"), F.monotonically_increasing_id().alias("_seq"))
    bare = lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    fields = lambda record: F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), 1), bare)
    # The records of a split have consecutive numbers.  One row per split says where it
    # begins in its file, so no record has to be moved.
    splits = raw.groupBy("_file", "_split").agg(F.min("_seq").alias("_start"), F.count(F.lit(1)).alias("_records"),
                                                F.min_by("record", "_seq").alias("_top"))
    in_file = Window.partitionBy("_file").orderBy("_split")
    before = F.coalesce(F.sum("_records").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.select("_file", "_split", (F.col("_start") - before).alias("_zero"), F.first("_top").over(in_file).alias("_first"))
    placed = (raw.join(F.broadcast(splits), ["_file", "_split"])
              .select("file_id", (F.col("_seq") - F.col("_zero") + 1).alias("line_no"), "observed_at", "record", "_first"))
    return placed.select("file_id", "line_no", "observed_at", "record", fields("record").alias("fields"),
                         F.transform(fields("_first"), lambda c: F.lower(strip_ws(c))).alias("header"))


def named_fields(records: DataFrame, corrupt_column: str = "_corrupt_record", *keep: str) -> DataFrame:
    """CSV records as catalogue lines.  Each file's own header says where its
    columns lie; a column that the file or the line lacks is null.  Records
    with more fields than their header keep their text in ``corrupt_column``."""
    field = lambda c: F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1)
    return records.select(
        "file_id", "line_no", "observed_at", *[field(c).alias(c) for c in TEXT_COLUMNS],
        *[field(c).try_cast("long").alias(c) for c in SKIN_TYPES],
        F.when(F.size("fields") > F.size("header"), F.col("record")).alias(corrupt_column), *keep)


def read_catalogue_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Catalogue files delivered as CSV with a header row; see ``named_fields``.

    Layouts may differ from file to file: columns in another order, flags left
    out, lines that end early."""
    return named_fields(read_csv_records(spark, path, multi_line).where("line_no > 1"))
