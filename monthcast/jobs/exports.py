"""Jobs for CSV exports: ingestion with line- or file-level validation, model training and estimation."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.jobs.training import TrainingData, train_and_save
from monthcast.models.scoring import LEVEL, Model, resolve_level_scale, require_features
from monthcast.models.trained import DEFAULT_LEARNER, Learner
from monthcast.operators.monthly import monthly_totals
from monthcast.plans.estimates import Estimates, estimate_levels
from monthcast.plans.features import TWO_INPUT_FEATURES
from monthcast.reporting import report_issues
from monthcast.schemas import DATE, METRICS, SITE
from monthcast.sinks.base import Sink
from monthcast.sources.exports import (
    select_valid_lines,
    parse_exports,
    select_rejected_lines,
)
from monthcast.sources.feeds import Feeds
from monthcast.storage import Location, materialize


class InvalidExportError(ValueError):
    """Raised when an all-or-nothing load encounters a validation error."""


@dataclass(frozen=True)
class ExportEstimates(Estimates):
    """Estimates, plus each failed site's invalid files with rejection reasons and the exports' ``monthly_totals``."""

    failures: DataFrame
    totals: DataFrame


def read_exports(files: DataFrame, quarantine: Sink) -> DataFrame:
    """Return the valid lines of ``files`` and append rejected lines and files to ``quarantine``."""
    parsed_df = materialize(parse_exports(files), "export-lines")
    quarantine.append(select_rejected_lines(parsed_df))
    return select_valid_lines(parsed_df)


def validate_exports(files: DataFrame, quarantine: Sink) -> None:
    """Append rejected lines and files to ``quarantine`` without materializing the valid lines."""
    quarantine.append(select_rejected_lines(parse_exports(files)))


def load_valid_files(
    files: DataFrame, table: Sink, *, fail_on_fault: bool = False
) -> DataFrame:
    """Append the lines of every valid file to ``table`` and return a load summary with one row per file.

    Invalid headers, malformed lines and empty metrics are validation errors, each reported with its file, line and
    reason. With ``fail_on_fault``, any error aborts the load before anything is written. A file's ``status`` is
    ``loaded`` or the reason for its first error. Its statistics are read back from the table, and sums that overflow
    64 bits are null.
    """
    parsed_df = materialize(parse_exports(files, allow_null=False), "export-lines")
    errors_df = report_issues(select_rejected_lines(parsed_df), "faults in exports")
    if fail_on_fault and (error := errors_df.first()):
        raise InvalidExportError(
            f"Line {error.line_no} of file {error.file_id} has the fault {error.reason}"
        )
    invalid_files_df = errors_df.groupBy("file_id").agg(
        F.min_by("reason", "line_no").alias("status"),
        F.count("*").alias("faults"),
        F.min("line_no").alias("first_fault_line"),
    )
    table.append(
        select_valid_lines(parsed_df).join(invalid_files_df, "file_id", "left_anti")
    )

    load_stats_df = (
        table.read()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            *(
                F.sum(F.col(metric).cast("decimal(28)"))
                .try_cast("bigint")
                .alias(metric)
                for metric in METRICS
            ),
        )
    )
    summary_df = (
        files.select("file_id", SITE)
        .join(invalid_files_df, "file_id", "left")
        .join(load_stats_df, "file_id", "left")
    )
    return summary_df.fillna({"status": "loaded", "faults": 0, "loaded_rows": 0})


def estimate_from_exports(
    *, daily: DataFrame, monthly: DataFrame, model: Model, scale: float | None = None
) -> ExportEstimates:
    """Score daily and monthly exports with a level model. Any invalid header or line fails the whole site."""
    require_features(model, TWO_INPUT_FEATURES)
    scale = resolve_level_scale(model, scale)
    return _estimate(*_read_feeds(daily, monthly), model, scale)


def train_from_exports(
    *,
    daily: DataFrame,
    monthly: DataFrame,
    last_month: int,
    location: Location,
    learner: Learner = DEFAULT_LEARNER,
) -> ExportEstimates:
    """Train a level model on the months through ``last_month``, save it, and estimate with the reloaded model.

    Sites that fail validation are excluded from both training and estimation.
    """
    feeds, failures_df = _read_feeds(daily, monthly)
    training_data = TrainingData.of(feeds)
    valid_data = replace(
        training_data,
        timeline=training_data.timeline.join(failures_df, SITE, "left_anti"),
    )
    model = train_and_save(
        valid_data, LEVEL, location, before_month=last_month + 1, learner=learner
    )
    return _estimate(feeds, failures_df, model)


def _read_feeds(daily: DataFrame, monthly: DataFrame) -> tuple[Feeds, DataFrame]:
    files = daily.withColumn("target_table", F.lit("daily")).unionByName(
        monthly.withColumn("target_table", F.lit("monthly"))
    )
    parsed_df = materialize(parse_exports(files), "export-lines")
    grouped_errors = select_rejected_lines(parsed_df).groupBy(SITE, "file_id", "reason")
    failures_df = report_issues(
        grouped_errors.agg(
            F.count("*").alias("lines"), F.min("line_no").alias("first_line_no")
        ),
        "faults of failed sites",
    )
    return (
        Feeds(
            daily=select_valid_lines(parsed_df, "daily"),
            monthly=select_valid_lines(parsed_df, "monthly"),
        ),
        failures_df,
    )


def _estimate(
    feeds: Feeds, failures_df: DataFrame, model: Model, scale: float | None = None
) -> ExportEstimates:
    estimates = estimate_levels(feeds, model, scale)
    # Drop failed sites after the rollup to avoid skew: joining raw lines by site would send a large site to one task.
    daily_estimates_df = estimates.days.join(failures_df, SITE, "left_anti")
    return ExportEstimates(
        daily_estimates_df, estimates.keys, failures_df, monthly_totals(feeds.monthly)
    )
