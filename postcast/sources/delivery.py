"""Delivered TSV files given as physical lines: records, quarantine, typed posts.

A delivery is a table of (file_name, line_no, line). Records are tab-separated
with seven fields. A field starting with '"' is quoted: it ends at a '"' that
is not followed by another, '""' inside stands for '"', and tabs and line
breaks inside belong to the field. An unquoted line end closes the record and
blank lines between records are skipped.

Whether a line starts a record depends on the quote state left by all earlier
lines of its file. Each line maps that state (inside a quoted field or not)
to the state after it, and every such map is the identity, a constant or a
flip. Maps of that kind compose associatively, so the states are found with a
two-level prefix scan: window functions within blocks of ``block_lines``
lines, then the same scan over one summary row per block. No task ever holds
more than one block of lines, whatever the size of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postcast.columns import COMMENT, CONTENT, FORWARD, LIKE, MID, TIME, UID
from postcast.functions.cleaning import clean_content, parse_time
from postcast.session import shared_dir

FILE = "file_name"
LINE_NO = "line_no"
LINE = "line"

DEFAULT_BLOCK_LINES = 1_000_000
DEFAULT_DELIVERY_NAME = "train_data.txt"
FIELD_COUNT = 7

# Body of a quoted field: anything but '"', or a doubled '""'.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
# One complete field on a line: closed quoted field (plus any text after the
# closing quote), unquoted field, or empty.
_FIELD = rf'(?:"{_QUOTED_BODY}"[^\t]*+|[^"\t][^\t]*+|)'
# A line read from a record start ends inside an open quoted field.
OPENS_FROM_START = rf'^(?:{_FIELD}\t)*+"{_QUOTED_BODY}\z'
# A line read from inside a quoted field ends inside one.
OPENS_FROM_INSIDE = rf'^(?:{_QUOTED_BODY}|{_QUOTED_BODY}"[^\t]*+\t(?:{_FIELD}\t)*+"{_QUOTED_BODY})\z'
# Successive fields of a whole record (which may hold quoted line breaks).
FIELD_TOKEN = rf'(?s)(?:^|(?<=\t))(?:"{_QUOTED_BODY}(?:"[^\t]*+)?|[^"\t][^\t]*+|)'
_QUOTED_PARTS = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'

_COUNT = r"^-?[0-9]+\z"


def _odd(count: Column) -> Column:
    return (count % 2) == 1


def _prefix_states(units: DataFrame, part: list[str], order: str) -> DataFrame:
    """State before each unit, for both possible partition start states.

    ``units`` carries ``_a`` (end state when the unit starts outside a quote)
    and ``_b`` (end state when it starts inside). Adds ``_before_out`` and
    ``_before_in`` (state before the unit when the partition starts outside or
    inside) and the matching ``_after_out`` / ``_after_in``.
    """
    ordered = Window.partitionBy(*part).orderBy(order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    is_flip = (F.col("_a") & ~F.col("_b")).cast("long")
    is_const = F.col("_a") == F.col("_b")
    step = units.withColumn("_flips", F.sum(is_flip).over(upto))
    step = step.withColumn(
        "_const", F.last(F.when(is_const, F.struct(F.col("_a").alias("v"), F.col("_flips").alias("f"))), True).over(before)
    )
    flips_before = F.col("_flips") - is_flip
    since_const = _odd(flips_before - F.col("_const.f"))
    anchored = F.col("_const.v") != since_const
    step = step.withColumns(
        {
            "_before_out": F.when(F.col("_const").isNotNull(), anchored).otherwise(_odd(flips_before)),
            "_before_in": F.when(F.col("_const").isNotNull(), anchored).otherwise(~_odd(flips_before)),
        }
    )
    return step.withColumns(
        {
            "_after_out": F.when(F.col("_before_out"), F.col("_b")).otherwise(F.col("_a")),
            "_after_in": F.when(F.col("_before_in"), F.col("_b")).otherwise(F.col("_a")),
        }
    ).drop("_flips", "_const")


def line_states(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Each line with ``_inside`` (a quoted field is open before it) and ``_after``."""
    classified = lines.select(
        FILE, LINE_NO, LINE,
        F.floor((F.col(LINE_NO) - 1) / F.lit(float(block_lines))).cast("long").alias("_block"),
        F.col(LINE).rlike(OPENS_FROM_START).alias("_a"),
        F.col(LINE).rlike(OPENS_FROM_INSIDE).alias("_b"),
    )
    # The one shuffle of the lines: by file and block. The checkpoint (in the
    # shared checkpoint folder) keeps that partitioning, so the steps below
    # reuse it instead of recomputing the scan for each branch.
    shared_dir(lines.sparkSession)
    within = _prefix_states(classified, [FILE, "_block"], LINE_NO).checkpoint()
    # One row per block: its end state for either start state, then the scan
    # over blocks (files start outside a quote).
    blocks = within.groupBy(FILE, "_block").agg(
        F.max_by(F.struct(F.col("_after_out").alias("a"), F.col("_after_in").alias("b")), F.col(LINE_NO)).alias("_end")
    ).select(FILE, "_block", F.col("_end.a").alias("_a"), F.col("_end.b").alias("_b"))
    block_starts = _prefix_states(blocks, [FILE], "_block").select(
        FILE, "_block", F.col("_before_out").alias("_block_inside")
    )
    # One small row per block: sent to every task, so the lines stay where they are.
    joined = within.join(F.broadcast(block_starts), [FILE, "_block"], "left")
    inside = F.when(F.col("_block_inside"), F.col("_before_in")).otherwise(F.col("_before_out"))
    after = F.when(F.col("_block_inside"), F.col("_after_in")).otherwise(F.col("_after_out"))
    return joined.select(FILE, LINE_NO, LINE, "_block", inside.alias("_inside"), after.alias("_after"))


def assemble_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                     states: DataFrame | None = None) -> DataFrame:
    """Records of a delivery: file_name, line_no (first line), line_count, record.

    Single-line records (the common case) need no further shuffle; only the
    lines of multi-line records are grouped by their first line. ``states``
    may pass in an already computed :func:`line_states` of ``lines``.
    """
    states = line_states(lines, block_lines) if states is None else states
    starts = ~F.col("_inside") & (F.col(LINE) != "")
    single = states.where(starts & ~F.col("_after")).select(
        FILE, LINE_NO, F.lit(1).alias("line_count"), F.col(LINE).alias("record")
    )
    multi = states.where((starts & F.col("_after")) | F.col("_inside"))
    # First line of the record each line belongs to: the latest record start
    # at or before it, within the block or else carried from earlier blocks.
    start_line = F.when(starts, F.col(LINE_NO))
    ordered = Window.partitionBy(FILE, "_block").orderBy(LINE_NO).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    multi = multi.withColumn("_first", F.max(start_line).over(ordered))
    carried = (
        states.groupBy(FILE, "_block").agg(F.max(start_line).alias("_last_start"))
        .withColumn(
            "_carried",
            F.max("_last_start").over(Window.partitionBy(FILE).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(FILE, "_block", "_carried")
    )
    orphans = multi.where(F.col("_first").isNull()).join(F.broadcast(carried), [FILE, "_block"], "left").select(
        FILE, LINE_NO, LINE, F.col("_carried").alias("_first")
    )
    placed = multi.where(F.col("_first").isNotNull()).select(FILE, LINE_NO, LINE, "_first").unionByName(orphans)
    # Lines before any record start of a file (an impossible state for
    # well-formed files) cannot belong to a record.
    placed = placed.where(F.col("_first").isNotNull())
    grouped = placed.groupBy(FILE, "_first").agg(
        F.sort_array(F.collect_list(F.struct(F.col(LINE_NO), F.col(LINE)))).alias("_parts")
    )
    joined = grouped.select(
        FILE,
        F.col("_first").alias(LINE_NO),
        F.size("_parts").alias("line_count"),
        F.array_join(F.transform("_parts", lambda p: p[LINE]), "\n").alias("record"),
    )
    return single.unionByName(joined)


def _unquote(field: Column) -> Column:
    body = F.regexp_extract(field, _QUOTED_PARTS, 1)
    rest = F.regexp_extract(field, _QUOTED_PARTS, 2)
    return F.when(field.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def split_fields(record: Column) -> Column:
    """The record's field values, quotes removed and '""' unescaped."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_TOKEN), 0), _unquote)


def valid_count(text: Column) -> Column:
    return text.rlike(_COUNT) & text.try_cast("int").isNotNull()


def parse_records(records: DataFrame) -> DataFrame:
    """Typed fields and the first failing rule (``reason``; null when valid)."""
    fields = records.withColumn("_f", split_fields(F.col("record")))
    f = F.col("_f")
    n = F.size(f)
    time = parse_time(f[2], compact_dates=True)
    counts_ok = valid_count(f[3]) & valid_count(f[4]) & valid_count(f[5])
    reason = (
        F.when(n != FIELD_COUNT, F.lit("field_count"))
        .when(~counts_ok, F.lit("count"))
        .when(time.isNull(), F.lit("time"))
    )
    def empty_to_null(c: Column) -> Column:
        return F.when(c != "", c)

    typed = F.when(reason.isNull(), F.struct(
        empty_to_null(f[0]).alias(UID),
        empty_to_null(f[1]).alias(MID),
        time.alias(TIME),
        f[3].try_cast("int").alias(FORWARD),
        f[4].try_cast("int").alias(COMMENT),
        f[5].try_cast("int").alias(LIKE),
        clean_content(f[6]).alias(CONTENT),
    ))
    return fields.select(FILE, LINE_NO, "line_count", reason.alias("reason"), typed.alias("_post"))


def parsed_delivery(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    return parse_records(assemble_records(lines, block_lines))


def valid_posts(parsed: DataFrame) -> DataFrame:
    """Valid records as typed labelled posts, keyed by file and first line."""
    return parsed.where(F.col("reason").isNull()).select(FILE, LINE_NO, "_post.*")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Invalid records with their position, physical line count and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(FILE, LINE_NO, "line_count", "reason")


def selected_files(lines: DataFrame, name: str = DEFAULT_DELIVERY_NAME) -> DataFrame:
    """The files a delivery name resolves to, with ``read_order`` from 1.

    The file itself if present; otherwise its '<name>.part*' files in
    code-point order of their names. One row per file (a small table).
    """
    files = lines.select(FILE).distinct()
    has_exact = files.where(F.col(FILE) == name).select(F.count(F.lit(1)) > 0).scalar()
    chosen = files.where(F.when(has_exact, F.col(FILE) == name).otherwise(F.col(FILE).startswith(name + ".part")))
    # One row per file: ordering the file list needs no partitioning.
    return chosen.withColumn("read_order", F.row_number().over(Window.orderBy(FILE)))


def require_files(files: DataFrame, name: str) -> None:
    if files.limit(1).count() == 0:
        raise FileNotFoundError(f"no file named {name!r} and no '{name}.part*' files in the delivery")


def first_records(records: DataFrame, n: int, block_lines: int = 50_000) -> DataFrame:
    """The first ``n`` records by file (``read_order``) and line, in no set order.

    Blocks of lines are counted and the counts summed up; rows are numbered only
    within the blocks that begin below ``n``, so no task holds more than a block.
    """
    block = ["read_order", "_block"]
    placed = records.withColumn("_block", F.floor(F.col(LINE_NO) / block_lines))
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy(*block).agg(F.count(F.lit(1)).alias("_n")).select(
        *block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin")).where(F.col("_begin") < int(n))
    place = F.row_number().over(Window.partitionBy(*block).orderBy(LINE_NO))
    return placed.join(begins, block).withColumn("_place", F.col("_begin") + place).where(
        F.col("_place") <= int(n)).drop("_block", "_begin", "_place")
