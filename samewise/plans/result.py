"""The result of a completed linkage job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LinkageResult:
    """The stored ``links`` and the job's ``report``, which includes evaluation metrics if gold pairs were given."""

    links: DataFrame
    report: dict
