"""Wide CSV chart exports: each file under its own header, unpivoted to cells.

An export file holds a header line and one data line per metric. Header fields
1 to 4 are ``Plot name``, ``metric (sf_metric)``, ``Value Prefix`` and
``Value Suffix``; every later field is an instant label such as
``Sun Feb 01 2026 06:11:20 GMT-0500 (hora local)``. Files disagree on their
instants, so reading a folder with one shared header would pin values to the
wrong times. Here every file is one row (its whole text), split into records and
fields with its *own* header, and unpivoted to one row per usable cell. A record
is a line, or several where a quoted field holds line breaks.

All parsing is built-in column expressions (regular expressions, higher-order
``transform``/``filter`` and ``try_to_timestamp``), so it runs inside the JVM
with whole-stage code generation; files are parsed in parallel across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numeric import parse_decimal

METRIC_HEADER = "metric (sf_metric)"
FIRST_LABEL_FIELD = 5
# Which cell wins a (metric, timestamp) key: first file name in code-point
# order, then the earlier data line, then the earlier field.
EXPORT_ORDER = ["file_name", "line_no", "field_no"]

# A CSV field: double-quoted, with quotes doubled inside and line breaks allowed,
# or plain. A quote that is not closed before a comma or line end is an ordinary
# character and does not swallow the lines after it. All repeats are possessive,
# so records of any length are matched in a loop, without backtracking.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_RE = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# Records get a comma in front, so that an empty first field is a match like any other.
_FIELD_RE = f",({_FIELD})"
_QUOTED_RE = r'(?s)^"(.*)"\z'
# A browser date label once its parenthesised zone name is removed.
_LABEL_RE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{1,2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT[+-][0-9]{4}$"
_LABEL_FORMAT = "MMM d yyyy HH:mm:ss 'GMT'Z"


def _unquote(f: Column) -> Column:
    inner = F.regexp_extract(f, _QUOTED_RE, 1)
    return F.when(f.rlike(_QUOTED_RE), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def fields_of(line: Column) -> Column:
    """Fields of a CSV record, quotes removed."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_RE), 1), _unquote)


def parse_label(label: Column) -> Column:
    """Instant of a browser date label, or null when the label is not a date."""
    text = F.trim(F.regexp_replace(label, r"\s*\(.*\)\s*$", ""))
    return F.when(
        text.rlike(_LABEL_RE), F.try_to_timestamp(F.substring(text, 5, 1000), F.lit(_LABEL_FORMAT))
    )


def spread_files(export_files: DataFrame) -> DataFrame:
    """Spread export files over the cluster's cores when the scan yields too few tasks.

    Parsing costs far more per byte than moving the text, so a table stored in
    a few large row groups is redistributed round-robin; a table that already
    scans into enough partitions is left as it is (no shuffle).
    """
    cores = export_files.sparkSession.sparkContext.defaultParallelism
    if export_files.rdd.getNumPartitions() < cores:
        return export_files.repartition(cores)
    return export_files


def _files(export_files: DataFrame) -> DataFrame:
    export_files = spread_files(export_files)
    text = F.regexp_replace("content", "^\ufeff", "")
    lines = F.regexp_extract_all(text, F.lit(_RECORD_RE), 1)
    header = fields_of(F.regexp_extract(text, _RECORD_RE, 1))
    return export_files.select(
        "file_name",
        "uploaded_at",
        text.rlike(r"^\s*$").alias("_empty"),
        lines.alias("_lines"),
        header.alias("_header"),
        F.array_position(header, METRIC_HEADER).cast("int").alias("_metric_pos"),
    )


def _failure_reason() -> Column:
    return F.when(F.col("_empty"), "empty").when(F.col("_metric_pos") == 0, "no_metric_column")


def ingest_failures(export_files: DataFrame) -> DataFrame:
    """``file_name, reason`` of every file that cannot be loaded.

    ``empty``: no header line (empty or white space only). ``no_metric_column``:
    no header field equals ``metric (sf_metric)``. A file with a header and no
    usable cell is not a failure; it just gives no cells.
    """
    return (
        _files(export_files)
        .select("file_name", _failure_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def export_cells(export_files: DataFrame) -> DataFrame:
    """One row per usable cell of every loadable file, before any dedup.

    ``line_no`` numbers the data lines of a file from 1 (blank lines are not
    data lines); ``field_no`` is the cell's 1-based position in the header.
    Cells under labels that are not dates, and blank or junk cells, give no row.

    Each header is parsed once per file and each line split once, in
    projections below the explodes. The explodes are the ``_outer`` forms so
    that the optimizer infers no "array not empty" filter: such a filter would
    be pushed below those projections with the parsing inlined into it,
    re-parsing a line once per cell. Empty arrays give one null row each,
    dropped right after.
    """
    files = _files(export_files).where(_failure_reason().isNull())
    labels = F.filter(
        F.transform(
            F.col("_header"),
            lambda h, i: F.named_struct(
                F.lit("field_no"), (i + 1).cast("int"), F.lit("ts"), parse_label(h)
            ),
        ),
        lambda x: (x["field_no"] >= FIRST_LABEL_FIELD) & x["ts"].isNotNull(),
    )
    data_lines = F.filter(
        F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(0))),
        lambda ln: ~ln.rlike(r"^\s*$"),
    )
    parsed = files.select(
        "file_name", "_metric_pos", labels.alias("_labels"), data_lines.alias("_data")
    )
    lines = parsed.select(
        "file_name", "_metric_pos", "_labels", F.posexplode_outer("_data").alias("_pos", "_line")
    ).where(F.col("_line").isNotNull())
    split = lines.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "_labels",
        "_metric_pos",
        fields_of(F.col("_line")).alias("_cells"),
    )
    typed = split.select(
        "file_name",
        "line_no",
        F.get(F.col("_cells"), F.col("_metric_pos") - 1).alias("metric"),
        F.filter(
            F.transform(
                F.col("_labels"),
                lambda lab: F.named_struct(
                    F.lit("field_no"),
                    lab["field_no"],
                    F.lit("ts"),
                    lab["ts"],
                    F.lit("value"),
                    parse_decimal(F.get(F.col("_cells"), lab["field_no"] - 1)),
                ),
            ),
            lambda c: c["value"].isNotNull(),
        ).alias("_values"),
    )
    cells = typed.select("file_name", "line_no", "metric", F.explode_outer("_values").alias("_c"))
    return cells.where(F.col("_c").isNotNull()).select(
        "file_name",
        "line_no",
        F.col("_c.field_no").alias("field_no"),
        "metric",
        F.col("_c.ts").alias("timestamp"),
        F.col("_c.value").alias("value"),
    )


def overlap_conflicts(cells: DataFrame) -> DataFrame:
    """Keys exported more than once with at least two distinct values.

    ``kept_value`` and ``kept_file`` are those of the cell the ingest keeps
    (first file in code-point order, then line, then field). One grouped
    aggregate with a partial step before the shuffle.
    """
    order = F.struct(*EXPORT_ORDER)
    return (
        cells.groupBy("metric", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("n_cells"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min_by(F.struct("value", "file_name"), order).alias("_kept"),
        )
        .where(F.col("n_values") >= 2)
        .select(
            "metric",
            "timestamp",
            "n_cells",
            "n_values",
            "min_value",
            "max_value",
            F.col("_kept.value").alias("kept_value"),
            F.col("_kept.file_name").alias("kept_file"),
        )
    )


def _zero_length_files(spark, folder: str, pattern: str) -> list[tuple]:
    """Name, modification time and empty text of each zero-byte matching file.

    File scans produce no split, hence no row, for a zero-byte file, so these
    come from the folder listing (file metadata only) instead.
    """
    import datetime as dt
    import fnmatch

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and status.getLen() == 0 and fnmatch.fnmatchcase(name, pattern):
            stamp = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
            out.append((name, stamp, ""))
    return out


def read_export_folder(spark, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Export files of a folder as ``file_name, uploaded_at, content`` rows.

    Each file is read whole (the ``binaryFile`` source), keeping its own
    header; zero-byte files are added from the listing so that they are
    reported as failures;
    ``uploaded_at`` is the file's modification time. File names come from the
    file metadata, which percent-encodes them: ``+`` is protected before
    decoding so it is not turned into a space. An empty folder is an error,
    since an ingest of nothing is almost always a wrong path.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select(
            F.col("_metadata.file_name").alias("_name"),
            F.col("modificationTime").alias("uploaded_at"),
            F.decode(F.col("content"), "UTF-8").alias("content"),
        )
    )
    files = raw.select(
        F.url_decode(F.replace(F.col("_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        "uploaded_at",
        "content",
    )
    empty = _zero_length_files(spark, folder, pattern)
    if empty:
        files = files.unionByName(spark.createDataFrame(empty, "file_name string, uploaded_at timestamp, content string"))
    if files.isEmpty():
        raise ValueError(f"no export files matching {pattern!r} in {folder}")
    return files
