"""Run reports: summary metrics that a job logs and saves alongside its output."""

import json
import logging

from pyspark.sql import SparkSession

from samewise.sources.filesystem import HadoopFileSystem

REPORT_FILE = "report.json"

log = logging.getLogger("samewise")


def publish_report(spark: SparkSession, folder: str, report: dict) -> dict:
    """Log ``report``, save it in ``folder`` and return it."""
    log.info("%s: %s", folder, json.dumps(report))
    HadoopFileSystem(spark).write_json(f"{folder}/{REPORT_FILE}", report)
    return report
