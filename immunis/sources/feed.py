"""Reading pipe-delimited feed files with Spark's text source.

Spark's CSV reader binds values by position and turns ``""`` into NULL, so
feed files are read as text instead. A value is the text between a pair of
double quotes (a pipe inside quotes is data, an unquoted value is skipped,
there is no escape), and values bind by name to each file's own header.

Line numbers are physical: the text source splits a large file across tasks,
and each line's number is its position within its split plus the line counts
of the file's earlier splits, a table with one row per split. No file is ever
gathered into one task, and nothing but file names passes through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunis import schema as S
from immunis.functions.time import iso_text, wallclock

QUOTED_VALUE = r'"([^"]*)"'
BLANK_LINE = r"\A\s*\z"


def decode_name(c: Column) -> Column:
    """A file name as stored on disk from Spark's percent-encoded form."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, folder: str, glob: str | None = "*.csv") -> DataFrame:
    """Every file in ``folder`` matching ``glob`` (case-sensitive): path and name.

    Built from the file listing Spark makes when planning a scan, which also
    holds the zero-byte files that scans skip.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        paths = reader.load(folder).inputFiles()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            paths = []
        else:
            raise
    rows = [(p,) for p in paths]
    listing = spark.createDataFrame(rows, "_path string")
    return listing.select(
        "_path",
        decode_name(F.regexp_extract("_path", r"([^/]*)\z", 1)).alias("file_name"),
    )


def glob_escape(path: str) -> str:
    """A path with Hadoop glob characters escaped, so it names exactly one file."""
    return "".join("\\" + ch if ch in "[]{}*?\\" else ch for ch in path)


#: Up to this many files or blocks, facts about them (under 1 KB each) are sent to every task
#: instead of shuffling the lines to them.
BROADCAST_ENTRIES = 100_000


def _with_facts(facts: DataFrame, entries: int) -> DataFrame:
    """``facts`` about at most ``entries`` files or blocks, marked for broadcasting if they are few."""
    return F.broadcast(facts) if 0 < entries <= BROADCAST_ENTRIES else facts


def _file_count(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def _block_bound(text: DataFrame) -> int:
    """At least as many as the blocks that a scan of ``text`` splits its files into."""
    conf = text.sparkSession._jsparkSession.sessionState().conf()
    smallest = min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())
    size = int(str(text._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return _file_count(text) + size // max(smallest, 1)


def _split_alike(spark: SparkSession) -> None:
    """Make every scan split a file at the same places, also while executors come and go.

    Otherwise Spark derives the places from the number of cores it has at that moment.
    """
    name = "spark.sql.files.minPartitionNum"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(spark.sparkContext.defaultParallelism))


def lines(spark: SparkSession, source: str | list[str], glob: str = "*.csv") -> DataFrame:
    """Every physical line of the matching files: ``_path``, file name, line number, text.

    ``source`` is a folder, or a list of file paths (glob characters in the
    paths are taken literally).
    """
    paths = [glob_escape(p) for p in source] if isinstance(source, list) else source
    _split_alike(spark)
    text = spark.read.format("text").option("pathGlobFilter", glob).load(paths)
    scanned = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        scanned.groupBy("_path", "_block")
        .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .select("_path", "_block", "_first", "_before")
    )
    return scanned.join(_with_facts(splits, _block_bound(text)), ["_path", "_block"]).select(
        "_path",
        decode_name(F.col("_name")).alias("file_name"),
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def quoted_values(c: Column) -> Column:
    """The texts between successive pairs of double quotes, in order."""
    return F.regexp_extract_all(c, F.lit(QUOTED_VALUE), 1)


def headers(numbered: DataFrame) -> DataFrame:
    """Each file's header: its first line that is not blank, as a name array."""
    first = (
        numbered.filter(~F.col("line").rlike(BLANK_LINE))
        .groupBy("_path")
        .agg(F.min(F.struct("line_no", "line")).alias("_h"))
    )
    return first.select(
        "_path",
        F.col("_h.line_no").alias("_header_no"),
        quoted_values(F.col("_h.line")).alias("_header"),
    )


def bind(numbered: DataFrame, fields: tuple[str, ...] = S.FIELD_NAMES) -> DataFrame:
    """Data lines with values bound by header name; absent fields become ''."""
    hdr = headers(numbered).select(
        "_path", "_header_no",
        *[F.array_position("_header", F.lit(f)).alias(f"_pos_{i}") for i, f in enumerate(fields)],
    )
    data = numbered.filter(~F.col("line").rlike(BLANK_LINE)).join(
        _with_facts(hdr, _file_count(numbered)), "_path")
    data = data.filter(F.col("line_no") > F.col("_header_no"))
    values = quoted_values(F.col("line"))
    return data.select(
        F.col("file_name").alias("_source_file"),
        F.col("line_no").alias("_line_no"),
        *[
            F.coalesce(F.get(values, F.col(f"_pos_{i}") - 1), F.lit("")).alias(f)
            for i, f in enumerate(fields)
        ],
    )


def read_feed(spark: SparkSession, folder: str | list[str], glob: str = "*.csv") -> DataFrame:
    """Records of every feed file in ``folder``: ``_source_file``, ``_line_no``, 34 fields.

    Only names matching ``glob`` (case-sensitive) are read; blank lines are
    skipped; a file's first non-blank line is its header; header-only files
    give no rows.
    """
    return bind(lines(spark, folder, glob))


def record_counts(spark: SparkSession, source: str | list[str], glob: str = "*.csv") -> DataFrame:
    """How many records ``read_feed`` gives for each file with any line: its lines that are not blank, less the header."""
    paths = [glob_escape(p) for p in source] if isinstance(source, list) else source
    filled = F.count_if(~F.col("value").rlike(BLANK_LINE))
    return (
        spark.read.format("text").option("pathGlobFilter", glob).load(paths)
        .groupBy(decode_name(F.col("_metadata.file_name")).alias("file_name"))
        .agg(F.greatest(filled - 1, F.lit(0)).cast("bigint").alias("records"))
    )


#: Files of more bytes are hashed line by line instead of being held in memory whole.
WHOLE_FILE_BYTES = 64 * 1024 * 1024

#: File name endings that make Spark unpack a file while reading it as text, so its own bytes are not seen.
_PACKED = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each file from its lines, which arrive file by file and in order.

    Readers drop a leading byte-order mark, and lines do not tell whether the last
    one was ended. The file's size settles both, once all lines have been seen.
    """
    name, size, seen, plain, marked = None, 0, 0, None, None

    def result() -> pa.RecordBatch:
        missing = size - seen
        if missing not in (0, 1, 3, 4):
            raise OSError(f"{name} has {size} bytes, but {seen} were read; did it change meanwhile?")
        chosen = marked if missing >= 3 else plain
        if missing in (1, 4):
            chosen.update(b"\n")
        return pa.RecordBatch.from_pydict({"file_name": [name], "size": [size], "checksum": [chosen.hexdigest()]})

    for batch in batches:
        for next_name, next_size, line in zip(*(batch.column(c).to_pylist() for c in ("file_name", "size", "line"))):
            if next_name != name:
                if name is not None:
                    yield result()
                name, size, seen = next_name, next_size, 0
                plain, marked = hashlib.sha256(), hashlib.sha256(_BYTE_ORDER_MARK)
            else:
                line = b"\n" + line
            seen += len(line)
            plain.update(line)
            marked.update(line)
    if name is not None:
        yield result()


def _large_checksums(spark: SparkSession, source: str | list[str], above: int) -> DataFrame:
    """Size and SHA-256 of files with more than ``above`` bytes: one task a file, holding a few lines at a time."""
    size = F.col("_metadata.file_size")
    lines = (
        spark.read.format("text").option("lineSep", "\n").load(source)
        .where((size > above) & ~F.col("_metadata.file_name").rlike(_PACKED))
        .select(decode_name(F.col("_metadata.file_name")).alias("file_name"), size.alias("size"),
                F.col("value").cast("binary").alias("line"), F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_place"))
    )
    return (
        lines.repartition("file_name").sortWithinPartitions("file_name", "_block", "_place")
        .select("file_name", "size", "line")
        .mapInArrow(_hash_in_order, "file_name string, size long, checksum string")
    )


def file_manifest(spark: SparkSession, folder: str | list[str], received_at,
                  whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Name, byte size, SHA-256 of the bytes and message id of every file, whatever its size.

    The message id is the first 16 hex digits of SHA-256 over the name
    followed by the receipt time in ISO form (``YYYY-MM-DDThh:mm:ss`` plus
    ``.ffffff`` when there are microseconds). Zero-byte files, which scans
    skip, come back from the listing with size 0 and the empty checksum.
    Packed files (such as ``.gz``) must stay below 2 GB.
    """
    if isinstance(folder, list):
        names = sorted({p.rstrip("/").rsplit("/", 1)[-1] for p in folder})
        listing = spark.createDataFrame([(n,) for n in names], "file_name string")
        source = [glob_escape(p) for p in folder]
    else:
        listing = list_files(spark, folder, glob=None)
        source = folder
    files = spark.read.format("binaryFile")
    small = files.load(source).where(F.col("length") <= whole_file_bytes)
    packed = files.load(source).where((F.col("length") > whole_file_bytes) & F.col("path").rlike(_PACKED))
    content = small.unionByName(packed).select(
        F.regexp_extract("path", r"([^/]*)\z", 1).alias("file_name"),
        F.col("length").alias("size"),
        F.sha2("content", 256).alias("checksum"),
    )
    empty_sha = F.sha2(F.lit("").cast("binary"), 256)
    joined = listing.join(content.unionByName(_large_checksums(spark, source, whole_file_bytes)), "file_name", "left")
    return joined.select(
        F.col("file_name").alias("filename"),
        F.coalesce("size", F.lit(0).cast("bigint")).alias("size"),
        F.coalesce("checksum", empty_sha).alias("checksum"),
        wallclock(received_at).alias("received_at"),
        F.substring(F.sha2(F.concat(F.col("file_name"), F.lit(iso_text(received_at))), 256), 1, 16)
        .alias("message_id"),
    )


def file_inventory(spark: SparkSession, locations: dict[str, str], glob: str = "*.csv") -> DataFrame:
    """Size, modified time, data rows and vaccine type of feed files per location.

    ``rows`` is the number of lines minus the header, never below zero; blank
    lines count. ``vaccine_type`` is the name up to its first ``_``.
    """
    frames = []
    for location, folder in locations.items():
        stats = (
            spark.read.format("text").option("pathGlobFilter", glob).load(folder)
            .groupBy(decode_name(F.col("_metadata.file_name")).alias("file_name"))
            .agg(
                F.count(F.lit(1)).alias("_lines"),
                F.max("_metadata.file_size").alias("_size"),
                F.max("_metadata.file_modification_time").alias("_modified"),
            )
        )
        frames.append(
            list_files(spark, folder, glob)
            .join(stats, "file_name", "left")
            .select(
                F.lit(location).alias("location"),
                F.col("file_name").alias("filename"),
                F.coalesce("_size", F.lit(0).cast("bigint")).alias("size"),
                F.col("_modified").cast("timestamp_ntz").alias("modified_at"),
                F.greatest(F.coalesce("_lines", F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("rows"),
                F.substring_index("file_name", "_", 1).alias("vaccine_type"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def preview_feed(spark: SparkSession, folders: dict[str, str], file: str | None = None,
                 rows: int | None = None, cols: int | None = None,
                 glob: str = "*.csv") -> DataFrame:
    """One row per shown cell of a feed file: file, row number, column, value, total rows.

    Without ``file`` the first matching file by name in the first folder that
    has one is shown, 10 rows by its first 10 header columns; with ``file``
    that file (searched in folder order) is shown, 50 rows by all columns.
    Only the first rows are ranked (a top-k, not a sort of the file); the
    total is a distributed count.
    """
    chosen = None
    for folder in folders.values():
        listing = list_files(spark, folder, glob if file is None else None)
        if file is not None:
            listing = listing.filter(F.col("file_name") == file)
        first = listing.agg(F.min("file_name").alias("n")).first()
        if first and first["n"] is not None:
            chosen = (folder, first["n"])
            break
    if chosen is None:
        raise FileNotFoundError(f"no feed file {file!r} in {list(folders.values())}")
    folder, name = chosen
    rows = rows if rows is not None else (10 if file is None else 50)
    numbered = lines(spark, [f"{folder.rstrip('/')}/{name}"], glob="*")
    hdr = headers(numbered)
    data = (
        numbered.filter(~F.col("line").rlike(BLANK_LINE))
        .join(hdr, "_path")
        .filter(F.col("line_no") > F.col("_header_no"))
    )
    total = data.groupBy("_path").agg(F.count(F.lit(1)).alias("total_rows"))
    shown = data.orderBy("line_no").limit(rows).select(
        "_path", "line", "_header",
        F.row_number().over(Window.orderBy("line_no")).alias("row_number"),
    )
    if file is None and cols is None:
        cols = 10
    cells = shown.join(total, "_path").select(
        "row_number", "line", "total_rows", F.posexplode("_header").alias("_col", "column_name")
    )
    if cols is not None:
        cells = cells.filter(F.col("_col") < cols)
    return cells.select(
        F.lit(name).alias("file_name"),
        F.col("row_number").cast("int").alias("row_number"),
        "column_name",
        F.coalesce(F.get(quoted_values(F.col("line")), F.col("_col")), F.lit("")).alias("value"),
        "total_rows",
    )
