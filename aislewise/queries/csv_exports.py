"""Queries over the archived CSV exports, stored one line per row in `event_csv_lines`."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans.ingest import ingest, store_raw_log
from aislewise.queries.inputs import RATING
from aislewise.sources.csv_files import write_lines
from aislewise.sources.csv_profile import describe_columns
from aislewise.sources.event_csv import EventFiles
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.tables import load_table

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'


def _is_invalid_id_sql(column: str) -> str:
    is_integer = f"regexp_full_match({column}, '-?[0-9]+') AND try_cast({column} AS BIGINT) IS NOT NULL"
    return f"({column} <> '' AND NOT ({is_integer}))"


_SPLIT_LINES_CTE = f"""
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1)] END AS fields
        FROM event_csv_lines)"""

_VALIDATED_LINES_CTE = f"""{_SPLIT_LINES_CTE},
    headers AS (
        SELECT file_name, line_no AS header_no, coalesce(fields, []) AS names,
               concat_ws(',', if('event' IN names, NULL, 'event'),
                              if('itemid' IN names, NULL, 'itemid'),
                              if('visitorid' IN names, NULL, 'visitorid')) AS missing_columns
        FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)),
    checked AS (
        SELECT file_name, line_no, fields[list_position(names, 'event')] AS event,
               fields[list_position(names, 'visitorid')] AS visitor,
               fields[list_position(names, 'itemid')] AS item,
               fields[list_position(names, 'timestamp')] AS time,
               CASE WHEN missing_columns <> '' THEN NULL
                    WHEN line_text = '' THEN 'empty'
                    WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
                    WHEN {_is_invalid_id_sql("visitor")} OR {_is_invalid_id_sql("item")} THEN 'bad_id'
                    WHEN {RATING} IS NULL THEN 'unknown_event'
                    ELSE 'loadable' END AS verdict
        FROM split JOIN headers USING (file_name) WHERE line_no > header_no)"""


def scan_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports into a raw event log, quarantining invalid lines with a reason."""
    event_files = EventFiles(load_table(spark, data_dir, "event_csv_lines"))
    columns = ["timestamp", "visitorid", "event", "itemid"]
    return store_raw_log(event_files, columns, new_scratch_path(spark, "log"))


SCAN_EVENTS_CSV_SQL = f"""{_VALIDATED_LINES_CTE}
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id,
           try_cast(time AS BIGINT) AS timestamp,
           try_cast(visitor AS BIGINT) AS visitorid, event, try_cast(item AS BIGINT) AS itemid
    FROM checked
    WHERE verdict IN ('unknown_event', 'loadable') AND {_is_invalid_id_sql("time")} IS NOT TRUE"""


def audit_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV export's loadable lines, and its rejected lines by reason."""
    return EventFiles(load_table(spark, data_dir, "event_csv_lines")).audit()


AUDIT_EVENT_CSV_SQL = f"""{_VALIDATED_LINES_CTE}
    SELECT file_name, missing_columns = '' AS accepted, missing_columns, count(line_no) AS n_lines,
           count(*) FILTER (verdict = 'empty') AS n_empty,
           count(*) FILTER (verdict = 'malformed') AS n_malformed,
           count(*) FILTER (verdict = 'bad_id') AS n_bad_id,
           count(*) FILTER (verdict = 'unknown_event') AS n_unknown_event,
           count(*) FILTER (verdict = 'loadable') AS n_loadable
    FROM headers LEFT JOIN checked USING (file_name) GROUP BY file_name, missing_columns"""


def ingest_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the exports as CSV files and ingest them, quarantining invalid records."""
    scratch_dir = new_scratch_path(spark, "ingest")
    write_lines(load_table(spark, data_dir, "event_csv_lines"), f"{scratch_dir}/files")
    return ingest(spark, f"{scratch_dir}/files", f"{scratch_dir}/output")


INGEST_EVENT_CSV_SQL = f"""{_VALIDATED_LINES_CTE}
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, file_name,
           try_cast(visitor AS BIGINT) AS user_id, try_cast(item AS BIGINT) AS item_id,
           {RATING} AS rating
    FROM checked WHERE verdict = 'loadable'"""


def describe_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV export's column types and compute statistics for its numeric columns."""
    return describe_columns(load_table(spark, data_dir, "event_csv_lines"))


DESCRIBE_EVENT_CSV_SQL = f"""{_SPLIT_LINES_CTE},
    columns AS (
        SELECT file_name, line_no AS header_no, line_text AS header, len(fields) AS width,
               generate_subscripts(fields, 1)::INT AS column_no,
               coalesce(unnest(fields), '') AS column_name
        FROM (FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name))
        WHERE line_text <> ''),
    cells AS (
        SELECT c.file_name, column_no, column_name, line_no,
               line_text NOT IN ('', header) AND len(fields) IS NOT DISTINCT FROM width AS is_data,
               if(is_data, nullif(fields[column_no], ''), NULL) AS text,
               regexp_full_match(text, '[+-]?[0-9]+')
                   AND try_cast(text AS BIGINT) NOT NULL AS whole,
               if(regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) AS number
        FROM columns c LEFT JOIN split s ON s.file_name = c.file_name AND line_no > header_no),
    typed AS (
        SELECT *, CASE WHEN count(text) OVER own NOT BETWEEN 1 AND count(number) OVER own
                       THEN 'string'
                       WHEN count(text) OVER own = count_if(whole) OVER own THEN 'bigint'
                       ELSE 'double' END AS data_type,
               if(data_type = 'string', NULL, number) AS x
        FROM cells WINDOW own AS (PARTITION BY file_name, column_no))
    SELECT file_name, column_no, column_name, data_type,
           count(line_no) FILTER (NOT is_data) AS n_skipped, count(text) AS n_filled,
           count(*) FILTER (is_data AND text IS NULL) AS n_null, avg(x) AS mean,
           stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS q25,
           quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
    FROM typed GROUP BY ALL"""
