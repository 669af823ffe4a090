"""Raw exported sensor logs (CSV text) to typed samples.

Exported logs come in several header layouts.  Columns are bound by header
name, never by position, so files with different column orders can be read
together: each line is joined to its own file's header.  Lines that do not
parse are kept in a quarantine with their file, line number and reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.functions.columns import clean_value, iso_timestamp
from rigsight.operators.series import materialize, number_rows

# Header names of each sample column, in the layouts exports use
# (mnemonic first, then long names).
CHANNEL_HEADERS = (
    ("block_pos", ("BPOS", "Block Height (feet)")),
    ("rpm", ("RPMA", "Rotary RPM (RPM)")),
    ("flow_in", ("MFIA", "Total Pump Output (gal_per_min)")),
    ("hook_load", ("HKLA", "Hook Load (klbs)")),
    ("bit_depth", ("Bit Depth (feet)",)),
    ("hole_depth", ("DMEA", "Hole Depth (feet)")),
    ("rop", ("ROPA", "Rate Of Penetration (ft_per_hr)")),
)
# Time columns: one ISO 8601 column, or a date and a time column joined.
ISO_TIME_HEADER = "TIME"
DATE_HEADER, CLOCK_HEADER = "YYYY/MM/DD", "HH:MM:SS"
DATE_CLOCK_FORMAT = "yyyy/MM/dd HH:mm:ssX"

Headers = Sequence[tuple[str, Sequence[str]]]
SAMPLE_COLUMNS = ("file_name", "line_no", "well_id", "ts", *(c for c, _ in CHANNEL_HEADERS))


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, ","), lambda x: F.trim(x))


def _position(header: Column, names: tuple[str, ...]) -> Column:
    """1-based position of the first of ``names`` found in the header, 0 if none."""
    pos = F.lit(0)
    for name in reversed(names):
        p = F.array_position(header, F.lit(name))
        pos = F.when(p > 0, p).otherwise(pos)
    return pos


def _field(fields: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def _number(text: Column) -> Column:
    return clean_value(F.when(text != "", text).try_cast("double"))


def parse_log_lines(lines: DataFrame, headers: Headers = CHANNEL_HEADERS) -> DataFrame:
    """Classify every line of ``(file_name, line_no, line)``.

    ``headers`` lists the header names of each channel, so that a user's own
    names can be adopted.

    Returns all lines after the first two of each file that are not blank and
    not a repeat of the header or units line, with ``reason`` NULL for a
    parsed sample (typed columns filled) or ``field count`` / ``bad time``.
    """
    trimmed = F.trim(F.col("line"))
    heads = lines.where(F.col("line_no") <= 2).groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.trim(F.col("line")))).alias("_header"),
        F.max(F.when(F.col("line_no") == 2, F.trim(F.col("line")))).alias("_units"),
    )
    heads = heads.withColumn("_h", _fields(F.col("_header")))
    body = lines.where(F.col("line_no") > 2).join(materialize(heads), "file_name")
    body = body.where(
        (trimmed != "") & ~trimmed.eqNullSafe(F.col("_header")) & ~trimmed.eqNullSafe(F.col("_units"))
    )
    fields = _fields(F.col("line"))
    h = F.col("_h")
    iso = _field(fields, _position(h, (ISO_TIME_HEADER,)))
    date_part = _field(fields, _position(h, (DATE_HEADER,)))
    clock_part = _field(fields, _position(h, (CLOCK_HEADER,)))
    ts = F.coalesce(
        iso_timestamp(iso),
        F.try_to_timestamp(F.concat(F.concat_ws(" ", date_part, clock_part), F.lit("Z")), F.lit(DATE_CLOCK_FORMAT)),
    )
    typed = {c: _number(_field(fields, _position(h, names))) for c, names in headers}
    d = body.withColumns({"_n": F.size(fields), "ts": ts, **typed})
    reason = F.when(F.col("_n") != F.size(h), F.lit("field count")).when(F.col("ts").isNull(), F.lit("bad time"))
    well = F.regexp_extract(F.col("file_name"), r"^(\d+)_", 1)
    return d.withColumns({"reason": reason, "well_id": F.when(well != "", well).cast("bigint")})


def own_headers(renames: Mapping[str, str] | None = None, aliases: Mapping[str, Sequence[str]] | None = None) -> Headers:
    """The known header names plus a user's own: ``renames`` from header to channel, ``aliases`` from channel to headers.

    The user's names come first where a file has several for one channel.
    """
    own = {c: [*(aliases or {}).get(c, ()), *(h for h, to in (renames or {}).items() if to == c)] for c, _ in CHANNEL_HEADERS}
    return [(c, (*own[c], *known)) for c, known in CHANNEL_HEADERS]


def incomplete_log_files(lines: DataFrame, required: Sequence[str], headers: Headers = CHANNEL_HEADERS) -> DataFrame:
    """Files whose header lacks the time or a required channel: ``file_name, missing``."""
    head = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.max("line").alias("line"))
    files = lines.select("file_name").distinct().join(head, "file_name", "left")
    h = F.coalesce(_fields(F.col("line")), F.array().cast("array<string>"))
    time = F.array_contains(h, ISO_TIME_HEADER) | (F.array_contains(h, DATE_HEADER) & F.array_contains(h, CLOCK_HEADER))
    lacks = [F.when(~time, F.lit("time"))]
    lacks += [F.when(~F.arrays_overlap(h, F.array(*map(F.lit, names))), F.lit(c)) for c, names in headers if c in required]
    return files.select("file_name", F.array_compact(F.array(*lacks)).alias("missing")).where(F.size("missing") > 0)


def ingest_log_lines(lines: DataFrame) -> DataFrame:
    """Typed samples of every parsed line, with canonical channel names."""
    parsed = parse_log_lines(lines).where(F.col("reason").isNull())
    return parsed.select(*SAMPLE_COLUMNS).withColumn("line_no", F.col("line_no").cast("int"))


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that did not parse: ``file_name, line_no, line, reason``."""
    return parse_log_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def read_log_files(spark, path: str) -> DataFrame:
    """Read CSV log files as ``(file_name, line_no, line)`` with 1-based line numbers per file.

    Lines are numbered per file from the file block they were read from:
    per-block counts give each block's first number, so a very large file is
    numbered by all of its blocks in parallel.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("chunk"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    numbered = number_rows(raw, key="file_name", order=("_pos",))
    return numbered.select("file_name", (F.col("seq") + 1).cast("int").alias("line_no"), "line")


def write_samples(samples: DataFrame, path: str) -> None:
    """Write ingested samples partitioned by well.

    No shuffle: each task writes its own files per well, so a well with most
    of the lines is written by many tasks.
    """
    samples.sortWithinPartitions("well_id").write.mode("overwrite").partitionBy("well_id").parquet(path)
