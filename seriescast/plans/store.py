"""Schemas and storage layouts of a deployment's tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, StructType

from seriescast.operators.features import BASE_FEATURES, HISTORY_FEATURES
from seriescast.plans.versions import RetentionPolicy
from seriescast.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LEDGER,
    LONG,
    OBSERVATIONS,
    READING,
    RESPONSES,
    STRING,
    double_columns,
    schema,
)
from seriescast.sources.files import create_scratch_folder
from seriescast.sources.table import Layout, Table

_LINE = schema(file_id=LONG, line_no=LONG)
_REJECTED_LINE = schema(_LINE, file_name=STRING, line=STRING, reason=STRING)
_FEATURES = schema(
    OBSERVATIONS, **double_columns("doy_sin", "doy_cos", *HISTORY_FEATURES)
)
_BACKTEST_SCORES = schema(n_examples=LONG, model_mae=DOUBLE, naive_mae=DOUBLE)
_READINESS = schema(n_days=LONG, n_train=LONG, status=STRING, missing_columns=STRING)
_PREDICTION = schema(**double_columns("target_min", "target_max", "predicted_temp_c"))
_COVERAGE = schema(n_ranges=LONG, share_held=DOUBLE, half_width_c=DOUBLE)


def _period_totals_schema(*value_columns: str) -> StructType:
    totals = (
        schema(**{f"n_{name}": LONG, f"sum_{name}": DOUBLE}) for name in value_columns
    )
    return schema(
        schema(
            location=STRING, grain=STRING, period=DATE, first_day=DATE, last_day=DATE
        ),
        *totals,
    )


TABLES: dict[str, StructType] = {
    # The two source-of-truth tables. Each logged reading references its source response or file line.
    "log": schema(OBSERVATIONS, _LINE, response_id=LONG),
    "ledger": LEDGER,
    # Requests, imports and rejected records.
    "requests": schema(location=STRING, query=STRING),
    "rejected_responses": schema(RESPONSES, reason=STRING),
    "imported_readings": schema(_LINE, READING),
    "imported_forecasts": schema(_LINE, LEDGER, is_pending=BOOLEAN),
    "rejected_history_lines": _REJECTED_LINE,
    "rejected_ledger_lines": _REJECTED_LINE,
    # Derived from the log.
    "daily": OBSERVATIONS,
    "features": schema(
        _FEATURES,
        **double_columns("lag_4", "lag_6", "target"),
        next_date=DATE,
        revision=LONG,
    ),
    "training_inputs": schema(
        location=STRING,
        date=DATE,
        **double_columns(*BASE_FEATURES),
        cond_onehot=ArrayType(DOUBLE),
        label_index=INT,
        n_features=INT,
        target=DOUBLE,
    ),
    "weekly_means": schema(
        location=STRING,
        week_end=DATE,
        n_values=LONG,
        sum_temp_c=DOUBLE,
        mean_temp_c=DOUBLE,
    ),
    # Reports and their underlying aggregates.
    "trend_totals": _period_totals_schema("temperature_c"),
    "accuracy_totals": _period_totals_schema("predicted", "actual", "error"),
    "error_totals": schema(location=STRING, n_forecasts=LONG, error_sum=DOUBLE),
    "trend": schema(location=STRING, grain=STRING, period=DATE, temperature_c=DOUBLE),
    "accuracy": schema(
        location=STRING,
        series=STRING,
        label=STRING,
        grain=STRING,
        period=DATE,
        value=DOUBLE,
        overall_mae=DOUBLE,
    ),
    "location_errors": schema(
        location=STRING, n_forecasts=LONG, mae=DOUBLE, mae_text=STRING
    ),
    "forecast_ranges": schema(
        schema(
            location=STRING,
            predicted_on=DATE,
            target_date=DATE,
            **double_columns("predicted_temp_c", "actual_temp_c"),
        ),
        schema(
            n_errors=LONG,
            **double_columns("half_width_c", "lower_c", "upper_c"),
            is_covered=BOOLEAN,
        ),
    ),
    "location_coverage": schema(schema(location=STRING), _COVERAGE),
    "overall_coverage": _COVERAGE,
    "skipped_locations": schema(
        schema(location=STRING, predicted_on=DATE, last_date=DATE), _READINESS
    ),
    "location_backtest_scores": _BACKTEST_SCORES,
    "pooled_backtest_scores": _BACKTEST_SCORES,
    "replayed_ledger": schema(
        schema(
            location=STRING,
            predicted_on=DATE,
            target_date=DATE,
            input_date=DATE,
            n_train=LONG,
        ),
        _PREDICTION,
        **double_columns("naive_temp_c", "actual_temp_c", "abs_error_c"),
    ),
    "replayed_location_scores": schema(schema(location=STRING), _BACKTEST_SCORES),
    "replayed_scores": _BACKTEST_SCORES,
    # Legacy CSV logs, each stored and forecast independently.
    "adopted_logs": schema(_LINE, READING, missing_columns=STRING),
    "adopted_ledgers": schema(schema(file_id=LONG), LEDGER),
    "adopted_outcomes": schema(
        schema(file_id=LONG, location=STRING),
        _READINESS,
        schema(target_date=DATE),
        _PREDICTION,
    ),
    # CSV exports for standalone loggers.
    "history_csv": READING,
    "ledger_csv": LEDGER,
    # Maintained by streaming jobs.
    "latest_features": schema(
        _FEATURES, is_complete=BOOLEAN, recent_days=ArrayType(OBSERVATIONS)
    ),
    "live_ledger": schema(LEDGER, is_settled=BOOLEAN),
    "live_forecasts": schema(
        location=STRING, target_date=DATE, predicted_temp_c=DOUBLE
    ),
    "live_actuals": schema(
        ingest_seq=LONG,
        date=DATE,
        time_utc=STRING,
        location=STRING,
        temperature_c=DOUBLE,
    ),
    "live_errors": schema(
        target_date=DATE, n_forecasts=LONG, n_matched=LONG, mae=DOUBLE
    ),
}

# Partitioning and bucketing for tables that grow over time. The others are overwritten in full.
LAYOUTS = {
    "log": Layout(monthly_by="date", is_record=True),
    # Scored forecasts are immutable, so the ledger stores them separately and rewrites only pending ones.
    "ledger": Layout(
        monthly_by="target_date", is_record=True, closed_by="actual_temp_c"
    ),
    # Every cycle needs each location's full series, so bucket by location to co-locate it for the fitting task.
    "daily": Layout(monthly_by="date", bucketed_by="location"),
    "features": Layout(monthly_by="date"),
    "weekly_means": Layout(monthly_by="week_end"),
    "trend_totals": Layout(monthly_by="period"),
    "accuracy_totals": Layout(monthly_by="period"),
    "live_ledger": Layout(monthly_by="target_date"),
    "live_forecasts": Layout(monthly_by="target_date"),
    "live_actuals": Layout(monthly_by="date"),
}


@dataclass(frozen=True)
class Store:
    """A root folder on any file system shared by the cluster, with one subfolder per table in :data:`TABLES`.

    If ``retention`` is set, streaming jobs expire old versions of their tables after every batch.
    """

    spark: SparkSession
    root: str
    retention: RetentionPolicy | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, **table_paths: str) -> Store:
        """Create a temporary store for the application's lifetime. Named tables start from existing Parquet paths."""
        store = cls(spark, create_scratch_folder(spark))
        for name, path in table_paths.items():
            store.table(name).adopt(path)
        return store

    def table(self, name: str) -> Table:
        """Open the current version of a table."""
        return Table.open(
            self.spark, f"{self.root}/{name}", TABLES[name], LAYOUTS.get(name, Layout())
        )
