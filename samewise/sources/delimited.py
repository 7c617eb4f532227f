"""Record tables and gold pairs in comma- or tab-separated files.

A path may be a file, a glob or a folder. Folders are read recursively.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# A non-empty CSV field: quoted, with inner quotes doubled, or free of quotes and commas.
NON_EMPTY_FIELD = r'(?:"((?:[^"]++|"")++)"|([^",]++))'
CSV_PAIR = rf"\A{NON_EMPTY_FIELD},{NON_EMPTY_FIELD}\z"
CONTROL_CHARS_ONLY = r"\A *+[\x00-\x20]++\z"


def require_csv(path: str) -> None:
    """Raise ``ValueError`` if the path does not end in ``.csv``."""
    if not path.rstrip("/").endswith(".csv"):
        raise ValueError(f"expected a .csv input, not {path}")


def read_records(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files with headers. All fields are read as strings, preserving values such as ``007``.

    Fields are mapped by position and named by ``columns``, or by the header if omitted. Empty and missing
    fields are null, extra fields are ignored and nothing is trimmed. Lines containing only spaces are skipped.
    """
    require_csv(path)
    schema = columns and StructType(
        [StructField(name, StringType()) for name in columns]
    )
    records = spark.read.csv(
        path, schema=schema, header=True, escape='"', recursiveFileLookup=True
    )
    if not records.columns:
        raise ValueError(f"{path} has no header line")
    # Spark's CSV reader skips a line of tabs or other control characters as blank, although it contains an id.
    skipped_lines = spark.read.text(path, recursiveFileLookup=True).where(
        F.col("value").rlike(CONTROL_CHARS_ONLY)
    )
    return records.union(
        skipped_lines.selectExpr(
            "value", *["string(NULL)"] * (len(records.columns) - 1)
        )
    )


def read_gold_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id_a`` and ``id_b`` from CSV files with headers, dropping malformed lines."""
    require_csv(path)
    # Use a delimiter that cannot occur within a line, so the CSV reader skips headers without splitting lines.
    lines = spark.read.csv(
        path,
        schema="line string",
        header=True,
        sep="\n",
        quote="",
        recursiveFileLookup=True,
    )
    return parse_gold_csv(lines)


def read_gold_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id_a`` and ``id_b`` from TSV files without headers, dropping malformed lines."""
    return parse_gold_tsv(spark.read.text(path, recursiveFileLookup=True).toDF("line"))


def parse_gold_csv(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` that has exactly two non-empty, properly quoted fields."""

    def extract_field(quoted_group: int, name: str):
        quoted, unquoted = (
            F.regexp_extract("line", CSV_PAIR, group)
            for group in (quoted_group, quoted_group + 1)
        )
        return F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted).alias(
            name
        )

    return lines.where(F.col("line").rlike(CSV_PAIR)).select(
        extract_field(1, "id_a"), extract_field(3, "id_b")
    )


def parse_gold_tsv(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` that has exactly two non-empty fields. Quotes are treated as literal characters."""
    return (
        lines.select(F.split("line", "\t").alias("fields"))
        .where("size(fields) = 2 AND NOT array_contains(fields, '')")
        .selectExpr("get(fields, 0) AS id_a", "get(fields, 1) AS id_b")
    )


def write_matches(pairs: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the first two columns as ``(a,b)`` text lines. The output folder must not already exist.

    ``single_file`` repartitions the output to one partition, so use it only for small results.
    """
    lines = pairs.select(F.format_string("(%s,%s)", pairs[0], pairs[1]))
    (lines.repartition(1) if single_file else lines).write.text(path)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_matches`` output into a ``line`` column. Names may contain commas, so lines are not split."""
    return spark.read.text(path, lineSep="\n").toDF("line")
