"""Helpers for reporting skipped records and job metrics to operators."""

import logging

from pyspark.sql import DataFrame

from monthcast.storage import write_and_reload, make_work_folder_path

logger = logging.getLogger("monthcast")


def report_issues(issues_df: DataFrame, subject: str) -> DataFrame:
    """Write an arbitrarily large set of issues to the shared directory and log the row count and path."""
    location = make_work_folder_path(issues_df.sparkSession, subject.replace(" ", "-"))
    saved_df = write_and_reload(issues_df, location)
    count = saved_df.count()
    logger.log(
        logging.WARNING if count else logging.INFO,
        "%d %s, listed in %s",
        count,
        subject,
        location.path,
    )
    return saved_df


def report_summary(summary_df: DataFrame, subject: str) -> list[dict]:
    """Collect, save, log and return a summary. Its size must not grow with the data (e.g. one row per feed or month)."""
    rows = [row.asDict() for row in summary_df.collect()]
    summary_file = (
        make_work_folder_path(
            summary_df.sparkSession, subject.lower().replace(" ", "-")
        )
        / "figures.json"
    )
    summary_file.create_json(rows)
    # Log at WARNING so operators see the report: Python suppresses lower levels unless logging is configured.
    for row in rows:
        logger.warning("%s: %s, saved in %s", subject, row, summary_file.path)
    return rows
