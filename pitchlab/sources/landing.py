"""Landed deliveries: loading, file-name routing and line validation.

A delivery is one newline-delimited JSON file named
``<dir>/<game_id>_<kind>.json``, where kind is ``tracking`` or ``metadata``.
Every landed line carries three file columns: ``source_file``,
``file_modified`` (when that delivery landed) and ``line_no`` (1-based).
The game id of a tracking line exists only in its file name.

Lines are validated, never silently dropped: :func:`read_tracking` and
:func:`read_metadata` return the accepted lines, and :func:`rejected_lines`
returns the others with the reason, for a quarantine table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlab.functions.clock import is_valid_clock, parse_clock
from pitchlab.operators.sizing import small_side
from pitchlab.plans.workspace import work_dir
from pitchlab.schemas import (
    EVENT_DDL,
    LANDED_METADATA_DDL,
    LANDED_TRACKING_DDL,
    METADATA_LINE_DDL,
    STEP_LOG_DDL,
    TRACKING_LINE_DDL,
    column_names,
    struct_type,
)

KINDS = ("tracking", "metadata")


class Landing:
    """The landed inputs of one job: tracking lines, match documents, the event
    feed and the audit log of earlier loads.

    Each table is opened on first use, so a job pays only for the tables it
    reads; every table is a lazy scan whose filters and column choices reach
    the Parquet reader.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._spark = spark
        self._base = tables_dir.rstrip("/")

    def _open(self, name: str, ddl: str) -> DataFrame:
        return read_landed_table(self._spark, f"{self._base}/{name}.parquet", ddl)

    @cached_property
    def frames(self) -> DataFrame:
        return self._open("match_frames", LANDED_TRACKING_DDL)

    @cached_property
    def sheets(self) -> DataFrame:
        return self._open("match_sheets", LANDED_METADATA_DDL)

    @cached_property
    def events(self) -> DataFrame:
        return self._open("match_events", EVENT_DDL)

    @cached_property
    def step_log(self) -> DataFrame:
        return self._open("step_log", STEP_LOG_DDL)


def read_landed_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Scan a Parquet table of landed lines with the fixed schema; columns and fields go by name."""
    schema = struct_type(ddl)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def load_landing(spark: SparkSession, tables_dir: str) -> Landing:
    """Open the landed tables kept as Parquet under ``tables_dir``."""
    return Landing(spark, tables_dir)


def read_json_deliveries(spark: SparkSession, paths, kind: str) -> tuple[DataFrame, DataFrame]:
    """The lines of newline-delimited JSON deliveries of one kind, and those that do not parse.

    Each line is parsed once, with the fixed schema of its kind (no inference), and gets
    the three file columns. ``file_modified`` is the file's modification time as a UTC
    wall-clock value. Lines that do not parse come as quarantine rows with the reason
    ``bad_json``. Blank lines are left out but counted.

    Large files are read in several splits. A line's number is its place in its split plus
    the lines of the splits before. The parsed lines are stored first, so that both are
    taken from the same splits, even if the number of executors changes in between.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")
    line_ddl = TRACKING_LINE_DDL if kind == "tracking" else METADATA_LINE_DDL
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    modified = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    path = work_dir(spark, f"json_{kind}")
    spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.convert_timezone(F.lit(session_tz), F.lit("UTC"), modified).alias("file_modified"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        (F.length(F.regexp_replace("value", r"\s", "")) == 0).alias("blank"),
        F.from_json("value", f"{line_ddl}, broken string", {"columnNameOfCorruptRecord": "broken"}).alias("j"),
    ).write.parquet(path)
    lines = spark.read.parquet(path)
    before = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("source_file", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines")).select(
        "source_file", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    numbered = lines.where("NOT blank").join(small_side(splits), ["source_file", "split"]).withColumn("line_no", F.col("place") + F.col("shift"))
    good = numbered.where("j.broken IS NULL").select("source_file", "file_modified", "line_no", "j.*").drop("broken")
    broken = numbered.where("j.broken IS NOT NULL").select(
        F.lit(kind).alias("kind"), "source_file", "file_modified", "line_no",
        F.lit("bad_json").alias("reason"), F.col("j.broken").alias("raw_value"),
    )
    return good, broken


def file_name(source_file) -> Column:
    """The part of a path after the last '/', or all of it."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.substring_index(c, "/", -1)


def _only_digits(text: Column) -> Column:
    return (text != "") & (F.translate(text, "0123456789", "") == "")


def name_game_id(name: Column, kind: str) -> Column:
    """Game id of a file name of the given kind, NULL when the name does not fit.

    The name must be exactly digits + '_' + kind + '.json' (case-sensitive); an id
    too large for a bigint makes the name unfit. Plain string functions are
    used instead of a regular expression because this runs for every line.
    """
    suffix = f"_{kind}.json"
    digits = F.substring(name, F.lit(1), F.length(name) - F.lit(len(suffix)))
    fits = name.endswith(suffix) & _only_digits(digits)
    return F.when(fits, digits.try_cast("bigint"))


def route_files(frames: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per delivery: file name, game id, kind and target path.

    A name that is not digits + '_tracking.json' or digits + '_metadata.json' is
    not accepted, whichever table it came from.
    """
    deliveries = (
        frames.select("source_file", "file_modified")
        .unionByName(sheets.select("source_file", "file_modified"))
        .groupBy("source_file", "file_modified")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    name = file_name("source_file")
    kind_text = F.regexp_extract(name, r"^[0-9]+_(tracking|metadata)\.json$", 1)
    game_id = F.when(kind_text != "", F.regexp_extract(name, r"^([0-9]+)_", 1).try_cast("bigint"))
    accepted = game_id.isNotNull()
    return deliveries.select(
        "source_file",
        "file_modified",
        name.alias("file_name"),
        game_id.alias("game_id"),
        F.when(accepted, kind_text).alias("kind"),
        F.when(accepted, F.concat(kind_text, F.lit("/"), name)).alias("target"),
        accepted.alias("accepted"),
        F.col("lines").cast("bigint"),
    )


def _tracking_checks(frames: DataFrame) -> DataFrame:
    name = file_name("source_file")
    return frames.withColumns(
        {
            "game_id": name_game_id(name, "tracking"),
            "_name_ok": name_game_id(name, "tracking").isNotNull(),
            "_clock_ok": F.col("timestamp").isNull() | F.coalesce(is_valid_clock("timestamp"), F.lit(False)),
        }
    )


def read_tracking(frames: DataFrame) -> DataFrame:
    """Accepted tracking lines with their game id and ``clock_us``.

    Every delivery and repeated line is kept; nested columns are unchanged.
    Lines whose file name does not fit or whose clock text is invalid are left
    out here and reported by :func:`rejected_lines`.
    """
    checked = _tracking_checks(frames)
    cols = ["game_id"] + column_names(LANDED_TRACKING_DDL)
    cols.insert(cols.index("timestamp") + 1, "clock_us")
    return (
        checked.where(F.col("_name_ok") & F.col("_clock_ok"))
        .withColumn("clock_us", parse_clock("timestamp"))
        .select(*cols)
    )


def _metadata_checks(sheets: DataFrame) -> DataFrame:
    name = file_name("source_file")
    gid = name_game_id(name, "metadata")
    return sheets.withColumns(
        {
            "game_id": gid,
            "_name_ok": gid.isNotNull(),
            "_id_ok": F.coalesce(F.col("id") == gid, F.lit(False)),
        }
    )


def read_metadata(sheets: DataFrame) -> DataFrame:
    """Accepted match documents with the game id of their file name.

    A document is accepted when its file name fits and its ``id`` equals the id
    in the name; a mismatch is quarantined, never loaded under either id.
    """
    checked = _metadata_checks(sheets)
    return checked.where(F.col("_name_ok") & F.col("_id_ok")).select(
        "game_id", *column_names(LANDED_METADATA_DDL)
    )


def rejected_lines(frames: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every landed line that ingest refuses, with the reason (quarantine report).

    Reasons: ``bad_name`` (file name does not fit its kind), ``bad_clock``
    (tracking clock text invalid) and ``id_mismatch`` (document id NULL or not
    the file-name id). ``raw_value`` holds the offending text.
    """
    t = _tracking_checks(frames)
    tracking = t.where(~(F.col("_name_ok") & F.col("_clock_ok"))).select(
        F.lit("tracking").alias("kind"),
        "source_file",
        "file_modified",
        "line_no",
        F.when(~F.col("_name_ok"), F.lit("bad_name")).otherwise(F.lit("bad_clock")).alias("reason"),
        F.when(~F.col("_name_ok"), file_name("source_file"))
        .otherwise(F.col("timestamp"))
        .alias("raw_value"),
    )
    m = _metadata_checks(sheets)
    metadata = m.where(~(F.col("_name_ok") & F.col("_id_ok"))).select(
        F.lit("metadata").alias("kind"),
        "source_file",
        "file_modified",
        "line_no",
        F.when(~F.col("_name_ok"), F.lit("bad_name")).otherwise(F.lit("id_mismatch")).alias("reason"),
        F.when(~F.col("_name_ok"), file_name("source_file"))
        .otherwise(F.col("id").cast("string"))
        .alias("raw_value"),
    )
    return tracking.unionByName(metadata)


# Expected-result SQL (DuckDB dialect) over the landed tables registered as views
# ``match_frames`` and ``match_sheets``: the accepted lines of each kind.
ACCEPTED_TRACKING_SQL = r"""
SELECT game_id, source_file, file_modified, line_no, timestamp,
       CASE WHEN timestamp IS NOT NULL THEN
            CAST(substr(core, 1, 2) AS BIGINT) * 3600000000
          + CAST(substr(core, 4, 2) AS BIGINT) * 60000000
          + CAST(substr(core, 7, 2) AS BIGINT) * 1000000
          + CASE WHEN length(core) > 9 THEN CAST(rpad(substr(core, 10, 6), 6, '0') AS BIGINT) ELSE 0 END
       END AS clock_us,
       image_corners_projection, period, frame, possession, data
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_extract(source_file, '([^/]*)$', 1), '[0-9]+_tracking\.json')
              THEN TRY_CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^([0-9]+)_', 1) AS BIGINT)
         END AS game_id,
         regexp_extract(timestamp, '^\s*(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)\s*$', 1) AS core
  FROM match_frames
) t
WHERE game_id IS NOT NULL AND (timestamp IS NULL OR core <> '')
"""

ACCEPTED_METADATA_SQL = r"""
SELECT * FROM (
  SELECT CASE WHEN regexp_full_match(regexp_extract(source_file, '([^/]*)$', 1), '[0-9]+_metadata\.json')
              THEN TRY_CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^([0-9]+)_', 1) AS BIGINT)
         END AS game_id, *
  FROM match_sheets
) t
WHERE game_id IS NOT NULL AND id IS NOT NULL AND id = game_id
"""

ROUTE_FILES_SQL = r"""
WITH d AS (
  SELECT source_file, file_modified, count(*) AS lines
  FROM (SELECT source_file, file_modified FROM match_frames
        UNION ALL SELECT source_file, file_modified FROM match_sheets) u
  GROUP BY ALL
), n AS (
  SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS file_name FROM d
), k AS (
  SELECT *, regexp_extract(file_name, '^[0-9]+_(tracking|metadata)\.json$', 1) AS kind_text,
         CASE WHEN regexp_full_match(file_name, '[0-9]+_(tracking|metadata)\.json')
              THEN TRY_CAST(regexp_extract(file_name, '^([0-9]+)_', 1) AS BIGINT) END AS gid
  FROM n
)
SELECT source_file, file_modified, file_name, gid AS game_id,
       CASE WHEN gid IS NOT NULL THEN kind_text END AS kind,
       CASE WHEN gid IS NOT NULL THEN kind_text || '/' || file_name END AS target,
       gid IS NOT NULL AS accepted, lines
FROM k
"""

REJECTED_LINES_SQL = r"""
WITH t AS (
  SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS file_name,
         CASE WHEN regexp_full_match(regexp_extract(source_file, '([^/]*)$', 1), '[0-9]+_tracking\.json')
              THEN TRY_CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^([0-9]+)_', 1) AS BIGINT)
         END AS gid,
         regexp_extract(timestamp, '^\s*(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)\s*$', 1) AS core
  FROM match_frames
), m AS (
  SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS file_name,
         CASE WHEN regexp_full_match(regexp_extract(source_file, '([^/]*)$', 1), '[0-9]+_metadata\.json')
              THEN TRY_CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^([0-9]+)_', 1) AS BIGINT)
         END AS gid
  FROM match_sheets
)
SELECT 'tracking' AS kind, source_file, file_modified, line_no,
       CASE WHEN gid IS NULL THEN 'bad_name' ELSE 'bad_clock' END AS reason,
       CASE WHEN gid IS NULL THEN file_name ELSE timestamp END AS raw_value
FROM t WHERE gid IS NULL OR (timestamp IS NOT NULL AND core = '')
UNION ALL
SELECT 'metadata', source_file, file_modified, line_no,
       CASE WHEN gid IS NULL THEN 'bad_name' ELSE 'id_mismatch' END,
       CASE WHEN gid IS NULL THEN file_name ELSE CAST(id AS VARCHAR) END
FROM m WHERE gid IS NULL OR id IS NULL OR id <> gid
"""
