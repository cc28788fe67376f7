"""Ingest jobs: landed CSV lines into typed tables, with a quarantine for lines that do not parse.

One pass classifies every line and writes a single Parquet table partitioned
by ``outcome`` (``parsed`` or ``rejected``).  Readers of either side then
prune to their partition, so the landed lines are read and split once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorstats.operators.merging import merged_rows
from sensorstats.session import fresh_output_dir
from sensorstats.sources import landed_lines as lines
from sensorstats.sources import tables

# Of landed rows with the same key, the last one counts.
_LANDING_ORDER = ("file_name", "line_no")


def with_outcome(classified: DataFrame) -> DataFrame:
    """Add ``outcome``; only rejected lines keep their original text."""
    rejected = F.col("reason").isNotNull()
    outcome = F.when(rejected, F.lit("rejected")).otherwise(F.lit("parsed"))
    return classified.withColumn("line", F.when(rejected, F.col("line"))).withColumn("outcome", outcome)


def read_outcome(spark: SparkSession, path: str, schema: StructType, outcome: str, columns) -> DataFrame:
    """One side (parsed or rejected) of an ingested line table; ``schema`` also describes a table without lines."""
    return spark.read.schema(schema).parquet(path).filter(F.col("outcome") == F.lit(outcome)).select(*columns)


def _ingest(classified: DataFrame, path: str) -> StructType:
    table = with_outcome(classified)
    table.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return table.schema


def ingest_measurement_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Parse landed measurement lines into a readings table and a quarantine; return the table folder."""
    path = out_dir or fresh_output_dir(spark, "measurement-lines")
    _ingest(lines.classify_measurement_lines(tables.raw_lines(spark, data_dir)), path)
    return path


def ingest_wind_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Parse landed wind lines into a wind table and a quarantine; return the table folder."""
    path = out_dir or fresh_output_dir(spark, "wind-lines")
    _ingest(lines.classify_wind_lines(tables.raw_lines(spark, data_dir)), path)
    return path


def measurement_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from landed measurement lines (bad lines go to the quarantine partition)."""
    path = fresh_output_dir(spark, "measurement-lines")
    schema = _ingest(lines.classify_measurement_lines(tables.raw_lines(spark, data_dir)), path)
    return read_outcome(spark, path, schema, "parsed", lines.MEASUREMENT_COLUMNS)


def merged_readings(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Stored readings with newly landed ones in place of those of the same station and time, written under ``root``."""
    stored = tables.readings(spark, data_dir)
    schema = _ingest(lines.classify_measurement_lines(tables.raw_lines(spark, data_dir)), f"{root}/measurement-lines")
    landed = read_outcome(spark, f"{root}/measurement-lines", schema, "parsed", lines.MEASUREMENT_COLUMNS)
    merged = merged_rows(stored, landed, ("station", "measured_at"), _LANDING_ORDER)
    merged.write.option("maxRecordsPerFile", 1_000_000).parquet(f"{root}/readings")  # files that many tasks can share
    return spark.read.schema(merged.schema).parquet(f"{root}/readings")


def merged_wind(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Stored wind rows with newly landed ones in place of those of the same site, time and period, written under ``root``."""
    stored = tables.wind(spark, data_dir)
    schema = _ingest(lines.classify_wind_lines(tables.raw_lines(spark, data_dir)), f"{root}/wind-lines")
    landed = read_outcome(spark, f"{root}/wind-lines", schema, "parsed", (*lines.WIND_LINE_COLUMNS, "location"))
    merged = merged_rows(stored, landed, ("location", "measured_at", "measurement_period"), _LANDING_ORDER)
    merged.write.parquet(f"{root}/wind")
    return spark.read.schema(merged.schema).parquet(f"{root}/wind")


def landed_readings_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold newly landed measurement files into the stored readings; re-delivered station hours replace the old values.

    Lines that do not parse go to the quarantine beside the merged table.  A row without a
    station replaces nothing.  Merging the same files again changes nothing.
    """
    return merged_readings(spark, data_dir, out_dir or fresh_output_dir(spark, "merged-readings"))


def measurement_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed measurement lines that do not parse, with their original text and a reason."""
    return lines.measurement_rejects(tables.raw_lines(spark, data_dir))


def wind_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed wind rows from landed wind lines, location dropped, every period code kept."""
    path = fresh_output_dir(spark, "wind-lines")
    schema = _ingest(lines.classify_wind_lines(tables.raw_lines(spark, data_dir)), path)
    return read_outcome(spark, path, schema, "parsed", lines.WIND_LINE_COLUMNS)


def wind_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed wind lines that do not parse, with their original text and a reason."""
    return lines.wind_rejects(tables.raw_lines(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text of landed measurement lines, how it parses and how many lines carry it."""
    return lines.date_text_parses(tables.raw_lines(spark, data_dir))


def skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line except line 1 of each file."""
    return lines.skip_header(tables.raw_lines(spark, data_dir))


# SQL (DuckDB) of the expected rows for the ingest jobs.
SKIP_HEADER_SQL = "SELECT file_name, line_no, line FROM raw_lines WHERE line_no <> 1"
_DATA = (
    "data AS (SELECT file_name, line_no, line, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text "
    "FROM raw_lines WHERE line_no > 1 AND starts_with(file_name, '{prefix}'))"
)
_PARSE_TS = (
    "CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
    "THEN coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y-%m-%d %H:%M')) END"
)
PARSE_TIMESTAMP_SQL = (
    "WITH " + _DATA.format(prefix="landing/measurement_") + ",\n"
    "texts AS (SELECT split_part(text, ',', 1) AS date_text, count(*) AS lines FROM data WHERE text <> '' "
    "GROUP BY ALL)\n"
    "SELECT date_text, " + _PARSE_TS.format(t="date_text") + " AS parsed, lines FROM texts"
)


def _measurement_sql() -> str:
    items = ("so2", "no2", "o3", "co", "pm10", "pm2_5")
    dec = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    num = "CASE WHEN regexp_full_match({f}, " + dec + ") THEN TRY_CAST({f} AS DOUBLE) END"
    fields = (
        "string_split(array_to_string(list_transform(string_split(text, '\"'), "
        "lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', ';') ELSE x END), ''), ',')"
    )
    item_cols = ", ".join(
        f"CASE WHEN f[{6 + i}] = '' THEN NULL ELSE {num.format(f=f'f[{6 + i}]')} END AS {c}" for i, c in enumerate(items)
    )
    item_bad = " OR ".join(
        f"(f[{6 + i}] <> '' AND {num.format(f=f'f[{6 + i}]')} IS NULL)" for i, c in enumerate(items)
    )
    return (
        "WITH " + _DATA.format(prefix="landing/measurement_") + ",\n"
        f"split AS (SELECT file_name, line_no, line, {fields} AS f FROM data WHERE text <> ''),\n"
        "typed AS (SELECT file_name, line_no, line, len(f) AS n, "
        + _PARSE_TS.format(t="f[1]") + " AS measured_at, "
        "CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS station, "
        "f[3] AS address, " + num.format(f="f[4]") + " AS latitude, " + num.format(f="f[5]") + " AS longitude, "
        + item_cols + f", ({item_bad}) AS bad_item FROM split)\n"
    )


_MEASUREMENT_TYPED = _measurement_sql()
_MEASUREMENT_OK = (
    "n = 11 AND measured_at IS NOT NULL AND station IS NOT NULL AND latitude IS NOT NULL "
    "AND longitude IS NOT NULL AND NOT bad_item"
)
MEASUREMENT_LINES_PARSE_SQL = (
    _MEASUREMENT_TYPED + "SELECT file_name, line_no, measured_at, station, address, latitude, longitude, "
    f"so2, no2, o3, co, pm10, pm2_5 FROM typed WHERE {_MEASUREMENT_OK}"
)
MEASUREMENT_LINES_REJECTS_SQL = (
    _MEASUREMENT_TYPED + "SELECT file_name, line_no, line, CASE WHEN n <> 11 THEN 'field count' "
    "WHEN measured_at IS NULL THEN 'bad date' WHEN station IS NULL THEN 'non-integer station' "
    "WHEN latitude IS NULL OR longitude IS NULL THEN 'non-numeric coordinate' "
    "ELSE 'non-numeric item value' END AS reason FROM typed "
    f"WHERE NOT coalesce({_MEASUREMENT_OK}, false)"
)


def _wind_sql() -> str:
    def integer(f: str) -> str:
        return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END"

    return (
        "WITH " + _DATA.format(prefix="landing/wind_") + ",\n"
        "split AS (SELECT file_name, line_no, line, string_split(text, ',') AS f FROM data WHERE text <> ''),\n"
        "typed AS (SELECT file_name, line_no, line, f[1] AS location, len(f) AS n, " + _PARSE_TS.format(t="f[2]") + " AS measured_at, "
        f"f[3] AS measurement_period, {integer('f[4]')} AS avg_wind_dir, "
        f"CASE WHEN f[5] = '' THEN NULL ELSE {integer('f[5]')} END AS avg_inst_wind_speed, "
        f"(f[5] <> '' AND {integer('f[5]')} IS NULL) AS bad_speed, "
        f"{integer('f[6]')} AS max_wind_angle, {integer('f[7]')} AS max_wind_speed FROM split)\n"
    )


_WIND_TYPED = _wind_sql()
_WIND_OK = (
    "n = 7 AND measured_at IS NOT NULL AND avg_wind_dir IS NOT NULL AND NOT bad_speed "
    "AND max_wind_angle IS NOT NULL AND max_wind_speed IS NOT NULL"
)
WIND_LINES_PARSE_SQL = (
    _WIND_TYPED + "SELECT file_name, line_no, measured_at, measurement_period, avg_wind_dir, avg_inst_wind_speed, "
    f"max_wind_angle, max_wind_speed FROM typed WHERE {_WIND_OK}"
)
WIND_LINES_REJECTS_SQL = (
    _WIND_TYPED + "SELECT file_name, line_no, line, CASE WHEN n <> 7 THEN 'field count' "
    "WHEN measured_at IS NULL THEN 'bad date' ELSE 'non-integer wind field' END AS reason FROM typed "
    f"WHERE NOT coalesce({_WIND_OK}, false)"
)


def _merged_sql(table: str, landed: str, keys: tuple[str, ...], columns: str) -> str:
    same = " AND ".join(f"n.{k} = o.{k}" for k in keys)
    return (
        f"SELECT {columns} FROM {table} o WHERE NOT EXISTS (SELECT 1 FROM ({landed}) n WHERE {same}) UNION ALL "
        f"SELECT {columns} FROM (SELECT * FROM ({landed}) QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} "
        "ORDER BY file_name DESC, line_no DESC) = 1)"
    )


LANDED_READINGS_MERGE_SQL = _merged_sql(
    "readings", MEASUREMENT_LINES_PARSE_SQL, ("station", "measured_at"),
    "measured_at, station, address, latitude, longitude, so2, no2, o3, co, pm10, pm2_5",
)
MERGED_WIND_SQL = _merged_sql(
    "wind", _WIND_TYPED + f"SELECT * FROM typed WHERE {_WIND_OK}", ("location", "measured_at", "measurement_period"),
    "location, measured_at, measurement_period, avg_wind_dir, avg_inst_wind_speed, max_wind_angle, max_wind_speed",
)
