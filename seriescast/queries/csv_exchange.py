"""Import and export of the CSV logs and ledgers used by standalone loggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriescast import schemas
from seriescast.operators.csv_lines import HISTORY_CSV, LEDGER_CSV, history_file_status
from seriescast.operators.merges import reconcile
from seriescast.plans import exports, imports
from seriescast.plans.store import Store
from seriescast.queries.shared_sql import LEDGER_CTE, LOG_CTE
from seriescast.sources.csv_files import read_data_lines
from seriescast.sources.inputs import Inputs


def _lines_sql(files_table: str, columns: StructType, date_suffix: str = "") -> str:
    """Build the CSV parsing CTEs, including ``headers``, ``lines`` (non-empty data lines) and ``accepted``."""
    select_exprs, required_columns = [], ["location"]
    for column in columns:
        expr = f"fields[list_position(header, '{column.name}')]"
        if column.dataType == schemas.DATE:
            is_date = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d{date_suffix}')"
            expr = f"if({is_date}, try_cast(left({expr}, 10) AS DATE), NULL)"
            required_columns.append(column.name)
        elif column.dataType == schemas.DOUBLE:
            expr = f"if(isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"
        select_exprs.append(f"{expr} AS {column.name}")
    return rf"""numbered AS (
        SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
        FROM (SELECT file_id, regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') AS texts FROM {files_table})
    ), split AS (
        SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
        FROM numbered
    ), headers AS (SELECT file_id, fields AS header FROM split WHERE line_no = 1),
    lines AS (
        SELECT file_id, line_no, {", ".join(select_exprs)},
            len(string_split(line, '"')) % 2 = 1 AS quotes_close, len(fields) = len(header) AS fits
        FROM split JOIN headers USING (file_id) WHERE line_no > 1 AND line <> ''
    ), accepted AS (
        SELECT * EXCLUDE (quotes_close, fits) FROM lines
        WHERE quotes_close AND fits AND {" AND ".join(f"{name} IS NOT NULL" for name in required_columns)}
    )"""


def _line_sql(columns: StructType) -> str:
    """Build the SQL expression that serializes a row as a CSV line."""
    quote_template = """if(regexp_matches({0}, '[,"\\r\\n]'), '"' || replace({0}, '"', '""') || '"', {0})"""
    field_exprs = (
        (quote_template if c.dataType == schemas.STRING else "{0}::VARCHAR").format(
            c.name
        )
        for c in columns
    )
    return " || ',' || ".join(f"coalesce({expr}, '')" for expr in field_exprs)


_HISTORY_LINES = _lines_sql("history_files", schemas.READING)
_LEDGER_LINES = _lines_sql("ledger_files", schemas.LEDGER, "( 00:00:00)?")


def history_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV logs with varying headers into typed readings, quarantining invalid lines."""
    return imports.import_history(
        Store.scratch(spark), Inputs(spark, data_dir).history_files()
    ).read()


HISTORY_CSV_IMPORT_SQL = f"WITH {_HISTORY_LINES} SELECT * FROM accepted"


def history_csv_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each CSV log, any missing columns required for forecasting and the number of invalid lines."""
    return history_file_status(Inputs(spark, data_dir).history_files())


HISTORY_CSV_SCHEMA_CHECK_SQL = f"""
WITH {_HISTORY_LINES}, facts AS (
    SELECT file_id,
        [name FOR name IN {["date", "location", *schemas.MEASURES]} IF NOT list_contains(header, name)] AS missing,
        list_contains(header, 'conditions') AS has_conditions,
        (SELECT count(*) FROM lines WHERE file_id = h.file_id) AS n_lines,
        (SELECT count(*) FROM accepted WHERE file_id = h.file_id) AS n_accepted
    FROM headers h
)
SELECT file_id,
    CASE WHEN n_lines = 0 THEN 'empty'
        WHEN list_has_any(missing, ['date', 'location', 'temperature_c']) THEN 'unreadable'
        WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    has_conditions, n_accepted, n_lines - n_accepted AS n_rejected
FROM facts
"""


def ledger_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV ledgers into typed forecasts, keeping pending ones and quarantining invalid lines."""
    return imports.import_ledgers(
        Store.scratch(spark), Inputs(spark, data_dir).ledger_files()
    ).read()


LEDGER_CSV_IMPORT_SQL = (
    f"WITH {_LEDGER_LINES} SELECT *, actual_temp_c IS NULL AS is_pending FROM accepted"
)


def rejected_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV log lines with their file, line number and reason, for reporting to the data owners."""
    store = Store.scratch(spark)
    imports.import_history(store, Inputs(spark, data_dir).history_files())
    return store.table("rejected_history_lines").read()


REJECTED_HISTORY_LINES_SQL = f"""
WITH {_HISTORY_LINES}
SELECT file_id, line_no, file_name, line,
    CASE WHEN NOT quotes_close THEN 'open_quote' WHEN NOT fits THEN 'field_count'
        WHEN location IS NULL THEN 'no_location' ELSE 'bad_date' END AS reason
FROM lines ANTI JOIN accepted USING (file_id, line_no)
JOIN numbered USING (file_id, line_no) JOIN history_files USING (file_id)
"""


def history_merge_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CSV readings that are not already in the log, and return the inserted rows."""
    inputs = Inputs(spark, data_dir)
    inserted = imports.merge_history(
        Store.scratch(spark, log=inputs.path("observations")), inputs.history_files()
    )
    return inserted.select("file_id", "line_no", *schemas.READING.names)


HISTORY_MERGE_IMPORTS_SQL = f"""
WITH {_HISTORY_LINES}
SELECT * FROM accepted a
ANTI JOIN observations o ON a.location = o.location AND a.date = o.date AND a.time_utc IS NOT DISTINCT FROM o.time_utc
QUALIFY row_number() OVER (PARTITION BY a.location, a.date, a.time_utc ORDER BY file_id, line_no) = 1
"""


def ledger_merge_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CSV ledgers into the ledger, deduplicating by location and target date."""
    inputs = Inputs(spark, data_dir)
    return imports.merge_ledgers(
        Store.scratch(spark, ledger=inputs.path("forecast_ledger")),
        inputs.ledger_files(),
    )


LEDGER_MERGE_IMPORTS_SQL = f"""
WITH {_LEDGER_LINES}, {LEDGER_CTE}
SELECT * EXCLUDE (line_no) FROM (SELECT * FROM ledger UNION ALL BY NAME SELECT * FROM accepted)
QUALIFY row_number() OVER (
    PARTITION BY location, target_date
    ORDER BY actual_temp_c IS NULL, file_id IS NOT NULL, file_id, line_no,
        predicted_on, predicted_temp_c, actual_temp_c, abs_error_c
) = 1
"""


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as CSV files that a standalone logger can append to, and return their data lines."""
    store = Store.scratch(spark, log=Inputs(spark, data_dir).path("observations"))
    return read_data_lines(spark, HISTORY_CSV, *exports.export_history(store))


HISTORY_CSV_EXPORT_SQL = (
    f"WITH {LOG_CTE} SELECT {_line_sql(schemas.READING)} AS line FROM log"
)


def ledger_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ledger's CSV export and return its data lines. Pending forecasts have empty fields."""
    store = Store.scratch(spark, ledger=Inputs(spark, data_dir).path("forecast_ledger"))
    return read_data_lines(spark, LEDGER_CSV, exports.export_ledger(store))


LEDGER_CSV_EXPORT_SQL = (
    f"WITH {LEDGER_CTE} SELECT {_line_sql(schemas.LEDGER)} AS line FROM ledger"
)


def ledger_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger to CSV, reimport it, and return reconciliation counts per location."""
    store = Store.scratch(spark, ledger=Inputs(spark, data_dir).path("forecast_ledger"))
    return reconcile(
        store.table("ledger").read(),
        imports.import_ledgers(store, exports.export_ledger(store)).read(),
    )


LEDGER_CSV_ROUND_TRIP_SQL = f"""
WITH {LEDGER_CTE}, fates AS (
    SELECT location, location = '' OR contains(location, chr(10)) AS is_rejected,
        (isinf(predicted_temp_c) OR isinf(actual_temp_c) OR isinf(abs_error_c)) IS TRUE AS is_changed
    FROM ledger
)
SELECT location, count(*) AS n_exported, count(*) FILTER (NOT is_rejected) AS n_returned,
    count(*) FILTER (is_rejected) AS n_rejected, count(*) FILTER (is_changed AND NOT is_rejected) AS n_changed
FROM fates GROUP BY location
"""
