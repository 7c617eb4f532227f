"""Restore raw files archived in a table with columns ``side``, ``file_name``, ``line_no`` and ``line``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samewise.functions.text import strip_blanks
from samewise.sources.filesystem import HadoopFileSystem
from samewise.storage import checkpoint_sized

LINES_PER_CHUNK = 1_000_000
CHUNK_KEY_COLUMNS = ["input", "file_name", "piece"]


def restore_files(
    lines: DataFrame,
    folder: str,
    names_by_side: Mapping[str, str],
    has_header: bool,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> dict[str, str]:
    """Restore the files for each side in ``names_by_side`` and return each side's path.

    Each side is written to a folder whose path ends in its mapped name. Large files are split into chunks
    to spread the write across tasks. If the file has a header, it is repeated in every chunk.
    """
    rows = lines.where(F.col("side").isin(*names_by_side)).replace(
        dict(names_by_side), subset="side"
    )
    rows = rows.selectExpr(
        "side AS input",
        "file_name",
        f"(line_no - 1) DIV {lines_per_piece} AS piece",
        "line_no",
        "line",
    )
    if has_header:
        rows = _with_headers(rows)
    chunks = rows.repartition(*CHUNK_KEY_COLUMNS).sortWithinPartitions(
        *CHUNK_KEY_COLUMNS, "line_no"
    )
    chunks.drop("line_no").write.partitionBy(*CHUNK_KEY_COLUMNS).text(folder)

    fs = HadoopFileSystem(lines.sparkSession)
    paths = {side: f"{folder}/input={name}" for side, name in names_by_side.items()}
    for path in paths.values():
        if not fs.exists(path):
            fs.create(f"{path}/empty.txt")
    return paths


def _with_headers(rows: DataFrame) -> DataFrame:
    """Add a header to each chunk that lacks one, so that readers do not skip its first record."""
    is_header = F.expr("line_no = 1") & (strip_blanks("line") != "")
    headerless = checkpoint_sized(
        rows.groupBy(*CHUNK_KEY_COLUMNS)
        .agg(F.bool_or(is_header).alias("headed"))
        .where("NOT headed")
    )
    if not headerless.rows:
        return rows
    headers = rows.where(is_header).drop("piece", "line_no")
    new_headers = headerless.frame.join(headers, ["input", "file_name"], "left")
    return rows.unionByName(
        new_headers.selectExpr(
            *CHUNK_KEY_COLUMNS, "0 AS line_no", "coalesce(line, 'unnamed') AS line"
        )
    )
