"""Jobs that read or write raw CSV and N-Triples files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samewise.operators import audits
from samewise.operators.cascade import match_entities
from samewise.operators.evaluation import SCORE_SCHEMA
from samewise.operators.identity import sameas_triples
from samewise.operators.sides import union_sides, create_literal_df, union_with_label
from samewise.operators.skew import repartition_small_scan
from samewise.operators.vocabulary import FEATURE_WIDTH
from samewise.plans.file_linkage import FileLinkage, LinkageMode
from samewise.plans.graph_linkage import GraphLinkage
from samewise.queries.dataset import LINK_DISTANCE, PAPER_ATTRIBUTES, Dataset
from samewise.sources import delimited, ntriples
from samewise.storage import checkpoint, write_table

CSV_COLUMNS = ("id", *PAPER_ATTRIBUTES)

# The sameAs predicate IRI in the RDF vocabulary used by both graphs.
SAME_AS = "http://vocab.example/owl#sameAs"


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read both sources' CSV files, keeping ragged rows and leaving ids unchanged."""
    paths = Dataset(spark, folder).csv_files("a", "b")
    return union_sides(
        *(delimited.read_records(spark, path, CSV_COLUMNS) for path in paths)
    )


def read_gold_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the gold CSV files, skipping malformed lines."""
    return delimited.read_gold_csv(spark, *Dataset(spark, folder).csv_files("gold"))


def read_gold_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the gold TSV files, skipping malformed lines."""
    return delimited.read_gold_tsv(spark, *Dataset(spark, folder).dump_files("gold"))


def read_gold_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the gold CSV and TSV files and count the occurrences of each pair per format."""
    pairs = union_with_label(
        "file_format",
        {"csv": read_gold_csv(spark, folder), "tsv": read_gold_tsv(spark, folder)},
    )
    return pairs.groupBy(*pairs.columns).agg(F.expr("count(*) AS n_lines"))


def read_ntriples(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dumps, write valid triples to a table and quarantine malformed lines."""
    dataset = Dataset(spark, folder)
    parsed = checkpoint(_parse_dumps(dataset))
    output = dataset.output("parsed")
    ntriples.malformed_lines(parsed).write.parquet(f"{output}/quarantine")
    return write_table(ntriples.valid_triples(parsed, "side"), f"{output}/triples")


def audit_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid, malformed and duplicate lines in each dump file."""
    return audits.audit_dump_files(_parse_dumps(Dataset(spark, folder)))


def link_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Link the CSV files on two attributes, write the links and evaluate them against the gold files."""
    dataset = Dataset(spark, folder)
    job = _build_record_job(
        dataset, dataset.csv_files("a", "b", "gold"), LinkageMode.TWO_ATTRIBUTES
    )
    return job.run(spark, dataset.stop_words, CSV_COLUMNS).links


def link_ntriples_files(spark: SparkSession, folder: str) -> DataFrame:
    """Link the dumps, evaluate the matches against the gold files and return the lines of the match file."""
    job = _build_graph_job(Dataset(spark, folder))
    job.run(spark, single_file=True)
    return delimited.read_matches(spark, f"{job.output}/matches")


def run_entry_point(spark: SparkSession, folder: str) -> DataFrame:
    """Run the entry point on the raw files in each linkage mode and return six evaluation metrics per mode."""
    dataset = Dataset(spark, folder)
    paths = dataset.csv_files("a", "b", "gold")
    jobs = [
        _build_record_job(dataset, paths, mode)
        for mode in (LinkageMode.ONE_ATTRIBUTE, LinkageMode.TWO_ATTRIBUTES)
    ]
    jobs.append(_build_graph_job(dataset))
    reports = [
        {
            "run_option": job.option,
            **job.run(spark, dataset.stop_words, CSV_COLUMNS).report,
        }
        for job in jobs
    ]
    return create_literal_df(spark, reports, f"run_option int, {SCORE_SCHEMA}")


def write_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Write the matches between the two graphs as text, in parallel, and return the written lines."""
    dataset = Dataset(spark, folder)
    output = dataset.output("matches")
    GraphLinkage().run(*dataset.graphs, output)
    return delimited.read_matches(spark, f"{output}/matches")


def write_sameas_links(spark: SparkSession, folder: str) -> DataFrame:
    """Write the matches as an N-Triples link set, then read back and return its triples."""
    dataset = Dataset(spark, folder)
    output = dataset.output("sameas")
    ntriples.write_ntriples(
        sameas_triples(
            match_entities(dataset.graph_profiles), dataset.triples, SAME_AS
        ),
        output,
    )
    return ntriples.read_ntriples(spark, output).select(
        "subject", "predicate", "object"
    )


def _parse_dumps(dataset: Dataset) -> DataFrame:
    return ntriples.parse_lines(
        repartition_small_scan(dataset.table("dump_lines").where("side IN ('a', 'b')"))
    )


def _build_record_job(
    dataset: Dataset, paths: list[str], mode: LinkageMode
) -> FileLinkage:
    params = {"threshold1": LINK_DISTANCE, "threshold2": LINK_DISTANCE, "factor": 1.0}
    return FileLinkage(
        *paths,
        **params,
        feature_width=FEATURE_WIDTH,
        output=dataset.output("links"),
        option=mode,
    )


def _build_graph_job(dataset: Dataset) -> FileLinkage:
    paths = dataset.dump_files("a", "b", "gold")
    params = {"threshold1": 0.3, "threshold2": 0.5, "factor": 0.5}
    return FileLinkage(
        *paths,
        **params,
        feature_width=FEATURE_WIDTH,
        output=dataset.output("matches"),
        option=LinkageMode.GRAPHS,
    )
