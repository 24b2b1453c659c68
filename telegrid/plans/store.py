"""Jobs over the time-series store (``stored_points.parquet``) and aligned output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import history, points as ops
from ..operators.align import AlignSpec, aligned_points, point_lines
from ..operators.decode import explode_readings, parse_messages
from ..operators.field_types import repair_types
from ..operators.replay import audit_store
from ..schemas import POINT_FIELD_COLUMNS
from ..session import new_work_dir, written
from ..sinks import read_partitioned, write_partitioned, write_table, write_text_lines
from ..sinks.timeseries import HttpLineTransport, RecordedStore, send_lines
from ..sources import read_stored_points
from ..sources.line_protocol import line_fields, parse_lines, read_lines, unreadable_lines
from .telemetry import FIVE_SECONDS, messages, telemetry_align_batch


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_points(spark, f"{data_dir.rstrip('/')}/stored_points.parquet")


def stored_point_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.point_fields(stored(spark, data_dir))


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.series_cardinality(stored(spark, data_dir))


def stored_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stored_series_gaps(stored(spark, data_dir))


def latest_stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_stored_points(stored(spark, data_dir))


def gap_fill_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gap_fill_points(stored(spark, data_dir))


def point_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.point_line_protocol(stored(spark, data_dir))


def points_file_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stored points with one folder per measurement and read them back in long form."""
    out = out_dir or new_work_dir(spark, "points-sink")
    pts = stored(spark, data_dir)
    write_partitioned(pts, f"{out}/points", "name")
    return ops.point_fields(read_partitioned(spark, f"{out}/points", pts.schema, "name"))


def _aligned_points(spark: SparkSession, data_dir: str, spec: AlignSpec = FIVE_SECONDS) -> DataFrame:
    return aligned_points(explode_readings(parse_messages(messages(spark, data_dir))), spec)


def send_aligned_points(spark: SparkSession, data_dir: str, transport: HttpLineTransport, spec: AlignSpec = FIVE_SECONDS) -> None:
    """Align all messages of the folder and send every point to a time-series store."""
    send_lines(point_lines(_aligned_points(spark, data_dir, spec)), transport)


def received_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What a ``RecordedStore`` accepted: each ``line`` once, with one of the requests it came in.

    Only hashes of the lines are shuffled, and those lines whose hash occurs more than once.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("value").alias("line"), F.regexp_extract(F.input_file_name(), r"([0-9a-f]+)\.lp(\.gz)?$", 1).alias("request_id"),
        F.xxhash64("value").alias("_hash"))
    # Written, so that its size is known and a small table is broadcast instead of shuffling the lines.
    repeated = written(lines.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated-lines")
    once = lines.join(repeated, "_hash", "left_anti").select("line", "request_id")
    return once.unionByName(lines.join(repeated, "_hash", "left_semi").groupBy("line").agg(F.min("request_id").alias("request_id")))


def points_http_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """A trial run of sending all aligned points: a busy stand-in takes the place of the store,
    and what it accepted is returned."""
    folder = f"{new_work_dir(spark, 'store-requests')}/accepted"
    send_aligned_points(spark, data_dir, HttpLineTransport(
        "http://store.invalid:8086", "telemetry", wait_s=0.01, attempts=20, opener=RecordedStore(folder, busy=0.2, compressed=True)))
    return received_lines(spark, folder)


def telemetry_points_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aligned points as line protocol, written as text with one folder per measurement.

    Successive lines of a device are much alike, so both copies are written compressed.
    """
    out = out_dir or new_work_dir(spark, "points-export")
    lines = point_lines(_aligned_points(spark, data_dir))
    write_partitioned(lines, f"{out}/points", "name", compression="zstd")
    exported = read_partitioned(spark, f"{out}/points", lines.schema, "name")
    write_text_lines(exported, f"{out}/lines", "line", "name", compression="gzip")
    return exported.select("name", "device_id", "time_ms", "line")


def points_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the aligned points into the store; write the merged store and return it in long form."""
    out = out_dir or new_work_dir(spark, "points-upsert")
    points = ops.merge_points(stored(spark, data_dir), ops.aligned_point_structs(_aligned_points(spark, data_dir)))
    write_partitioned(points, f"{out}/store", "name")
    return ops.point_fields(read_partitioned(spark, f"{out}/store", points.schema, "name")).select(*POINT_FIELD_COLUMNS)


def store_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points that are missing, unexpected or different against the aligned messages."""
    return audit_store(explode_readings(parse_messages(messages(spark, data_dir))), stored(spark, data_dir), FIVE_SECONDS)


def _kept(df: DataFrame, path: str, partition_col: str | None = None) -> DataFrame:
    """``df`` after writing it as a table."""
    write_table(df, path, partition_col=partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def points_downsample(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly figures of all numeric fields, written to outlive the fine points."""
    return _kept(history.numeric_figures(stored(spark, data_dir)), f"{out_dir or new_work_dir(spark, 'downsample')}/hourly")


def stored_value_stretches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stretches of unchanged value of all fields, written to outlive the fine points."""
    return _kept(history.value_stretches(stored(spark, data_dir)), f"{out_dir or new_work_dir(spark, 'stretches')}/stretches")


def catch_up(spark: SparkSession, messages_df: DataFrame, stored_df: DataFrame, added: str) -> DataFrame:
    """Write the points that continue the store to ``added/points``; returns them in long form.

    The store is ``stored_df`` and what earlier runs added; a run takes both and a new folder.
    """
    readings = explode_readings(parse_messages(messages_df))
    return ops.point_fields(_kept(history.catch_up_points(readings, stored_df, FIVE_SECONDS), f"{added}/points"), "is_filled")


def store_catch_up(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The points that an incremental run adds to the store."""
    return catch_up(spark, messages(spark, data_dir), stored(spark, data_dir), out_dir or new_work_dir(spark, "catch-up"))


def points_type_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aligned values with one type per field, written with a folder for each status, so those
    set aside lie apart from those the store accepts."""
    out = out_dir or new_work_dir(spark, "type-repair")
    return _kept(repair_types(telemetry_align_batch(spark, data_dir, f"{out}/aligned")), f"{out}/repaired", "status")


def import_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read exported line protocol files back into typed fields; unreadable lines are set aside."""
    out = out_dir or new_work_dir(spark, "line-import")
    parsed = written(parse_lines(read_lines(spark, folder)).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))), "lines")
    write_table(unreadable_lines(parsed), f"{out}/unreadable")
    return _kept(line_fields(parsed), f"{out}/fields")


# The store summaries stated in SQL (DuckDB, table ``stored_points``); tests compare both.
_SERIES = "name, device_id, direction, equipment_id, gateway_id, tenant_id"

SERIES_CARDINALITY_SQL = f"""
  SELECT name, count(DISTINCT ({_SERIES})) AS n_series, count(*) AS n_points,
         min(time_ms) AS first_ms, max(time_ms) AS last_ms
  FROM stored_points GROUP BY name"""

STORED_SERIES_GAPS_SQL = f"""
  SELECT {_SERIES}, min(time_ms) AS first_ms, max(time_ms) AS last_ms, count(*) AS n_points,
         (max(time_ms) - min(time_ms)) // 5000 + 1 - count(*) AS n_missing
  FROM stored_points GROUP BY ALL"""

STORED_POINT_FIELDS_SQL = f"""
  SELECT {_SERIES}, time_ms, fields[i] AS field, kind[i] AS kind, l[i] AS l, d[i] AS d, b[i] AS b, s[i] AS s
  FROM (SELECT *, unnest(range(1, len(fields) + 1)) AS i FROM stored_points)"""

LATEST_STORED_POINTS_SQL = f"""
  SELECT {_SERIES}, time_ms, CAST(len(fields) AS INTEGER) AS n_fields,
         CASE WHEN list_position(fields, 'storage_time') > 0
              THEN l[list_position(fields, 'storage_time')] END AS storage_time
  FROM (SELECT *, row_number() OVER (PARTITION BY {_SERIES} ORDER BY time_ms DESC) AS rn FROM stored_points)
  WHERE rn = 1"""

GAP_FILL_POINTS_SQL = f"""
  WITH series AS (SELECT {_SERIES}, min(time_ms) AS lo, max(time_ms) AS hi FROM stored_points GROUP BY ALL),
  grid AS (SELECT {_SERIES}, unnest(generate_series(lo, hi, 5000)) AS time_ms FROM series),
  src AS (
    SELECT g.*, p.time_ms AS src_ms, p.fields, p.kind, p.l, p.d, p.b, p.s
    FROM grid g ASOF JOIN stored_points p
      ON g.name IS NOT DISTINCT FROM p.name AND g.device_id IS NOT DISTINCT FROM p.device_id
     AND g.direction IS NOT DISTINCT FROM p.direction AND g.equipment_id IS NOT DISTINCT FROM p.equipment_id
     AND g.gateway_id IS NOT DISTINCT FROM p.gateway_id AND g.tenant_id IS NOT DISTINCT FROM p.tenant_id
     AND g.time_ms >= p.time_ms)
  SELECT {_SERIES}, time_ms, fields[i] AS field, kind[i] AS kind, l[i] AS l, d[i] AS d, b[i] AS b, s[i] AS s,
         src_ms <> time_ms AS is_filled
  FROM (SELECT *, unnest(range(1, len(fields) + 1)) AS i FROM src)"""

POINTS_DOWNSAMPLE_SQL = f"""
  WITH numbers AS (
    SELECT {_SERIES}, time_ms, fields[i] AS field, CASE kind[i] WHEN 'long' THEN CAST(l[i] AS DOUBLE) WHEN 'double' THEN d[i] END AS x
    FROM (SELECT *, unnest(range(1, len(fields) + 1)) AS i FROM stored_points))
  SELECT {_SERIES}, time_ms // 3600000 * 3600000 AS hour_ms, field, count(*) AS n_values,
         min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, arg_max(x, time_ms) AS last_value
  FROM numbers WHERE field <> 'storage_time' AND isfinite(x) GROUP BY ALL"""

STORED_VALUE_STRETCHES_SQL = f"""
  WITH f AS ({STORED_POINT_FIELDS_SQL}),
  marked AS (
    SELECT *, lag(time_ms) OVER w IS DISTINCT FROM time_ms - 5000 OR lag(kind) OVER w IS DISTINCT FROM kind
              OR lag(l) OVER w IS DISTINCT FROM l OR lag(d) OVER w IS DISTINCT FROM d
              OR lag(b) OVER w IS DISTINCT FROM b OR lag(s) OVER w IS DISTINCT FROM s AS is_new
    FROM f WHERE field <> 'storage_time' WINDOW w AS (PARTITION BY {_SERIES}, field ORDER BY time_ms)),
  numbered AS (SELECT *, sum(is_new::INT) OVER (PARTITION BY {_SERIES}, field ORDER BY time_ms) AS stretch FROM marked)
  SELECT {_SERIES}, field, min(time_ms) AS from_ms, max(time_ms) AS to_ms, count(*) AS n_points,
         any_value(kind) AS kind, any_value(l) AS l, any_value(d) AS d, any_value(b) AS b, any_value(s) AS s
  FROM numbered GROUP BY {_SERIES}, field, stretch"""
