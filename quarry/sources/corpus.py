"""The text corpus: a listing of files with their whole bodies.

A corpus is a DataFrame ``(path, file_name, body)``. ``path`` identifies a file; ``file_name``
(its base name) is the document name the text jobs use, so files sharing a base name pool into
one document. A path listed twice is one file. A null body is an unreadable file and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_folder

CORPUS_COLUMNS = ("path", "file_name", "body")
# Positions of repeated files that are broadcast at most, about 300 bytes each.
MAX_BROADCAST_COPIES = 100_000
# Bits of the bitmap that tells apart files listed once: 16 MiB.
FILTER_BITS = 1 << 27


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per path for any corpus DataFrame, by a shuffle on ``path``.

    Listed copies of a path are identical rows, so which copy survives does not matter.
    """
    return files.select(*CORPUS_COLUMNS).dropDuplicates(["path"])


def read_doc_files(spark: SparkSession, location: str, max_broadcast_copies: int = MAX_BROADCAST_COPIES) -> DataFrame:
    """Read a corpus listing stored as Parquet, one row per distinct path.

    Copies of a path are found on the narrow path column alone, and the file positions of all but
    the first are stored. Up to ``max_broadcast_copies`` of them are broadcast, and the scan leaves
    their positions out. Beyond that, files that may be listed again are told apart by a bitmap of
    fixed size: only their bodies are shuffled, all others go straight through.
    """
    position = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    scan = spark.read.parquet(location)
    listed = scan.select("path", F.struct(*position).alias("at"))
    repeated = listed.groupBy("path").agg(F.count("*").alias("n"), F.min("at").alias("first")).where("n > 1")
    extra = listed.join(repeated, "path").where("at <> first").select("path", "at.file", "at.row")
    stored = work_folder(spark, "repeated-files")
    extra.write.parquet(stored)
    extra = spark.read.schema(extra.schema).parquet(stored)
    if extra.count() <= max_broadcast_copies:
        files = scan.select(*CORPUS_COLUMNS, *position)
        copies = F.broadcast(extra.select("file", "row"))
        return files.join(copies, ["file", "row"], "left_anti").select(*CORPUS_COLUMNS)
    marked = with_possible_match(scan.select(*CORPUS_COLUMNS), extra, "path")
    once = marked.where(~F.col("possible_match")).select(*CORPUS_COLUMNS)
    return once.unionByName(distinct_files(marked.where("possible_match")))


def with_possible_match(rows: DataFrame, wanted: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """Add ``possible_match``: false only if the row's ``key`` is surely not among those of ``wanted``.

    The hashes of the wanted keys set bits of one bitmap, which is broadcast in pieces of 4 KiB. Its
    size is at most ``bits`` / 8 bytes, however many keys there are.
    """
    def place(column: Column) -> tuple[Column, Column]:
        n = F.pmod(F.xxhash64(column), F.lit(bits))
        return F.bitmap_bucket_number(n), F.bitmap_bit_position(n)

    bucket, bit = place(F.col(key))
    bitmap = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bitmap"))
    joined = rows.withColumns({"_bucket": bucket, "_bit": bit}).join(F.broadcast(bitmap), "_bucket", "left")
    byte = F.expr("cast(conv(hex(substring(_bitmap, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)")
    found = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0, F.lit(False))
    return joined.withColumn("possible_match", found).drop("_bucket", "_bit", "_bitmap")


def read_text_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Read a folder of text files as a corpus, one row per file with its whole body.

    ``file_name`` is the percent-decoded base name (Spark reports encoded names; ``+`` is kept).
    """
    raw = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", str(recursive).lower())
        .text(path)
    )
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        F.col("_metadata.file_path").alias("path"), name.alias("file_name"), F.col("value").alias("body")
    )
