import json
from dataclasses import replace

import pytest

from samewise.__main__ import main
from samewise.operators.cascade import Thresholds
from samewise.operators.similarity import MinHash
from samewise.plans.file_linkage import FileLinkage
from samewise.plans.graph_linkage import GraphLinkage
from samewise.plans.record_linkage import RecordLinkage
from samewise.plans.retraction import LinkedCorpus
from samewise.plans.staged_linkage import StagedGraphLinkage
from tests.helpers import row_multiset, make_graph_df, list_stored_dirs, table

RECORDS_SCHEMA = "id string, title string, authors string"
CATALOGUE = [("1", "Acme Turntable PX-350", "Smith,Jones")] * 2 + [
    ("2", "The Art of Joins", None),
    ("3", None, None),
]
CRAWL = [
    ("11", "acme turntable PX-350 black", "Smith"),
    ("12", "Art of Joins", "Lee"),
    ("13", "Garden Hose", None),
]
TITLE_LINKAGE = RecordLinkage(attributes=1, stop_words=["the", "of"])

VALID_FILE_LINKAGE = FileLinkage(
    "a.csv", "b.csv", "gold.csv", 0.45, 0.3, 1.0, 1_000, "out", 1
)


@pytest.fixture
def sources(spark):
    return table(spark, RECORDS_SCHEMA, CATALOGUE), table(spark, RECORDS_SCHEMA, CRAWL)


def test_record_linkage_writes_links_and_report(spark, sources, tmp_path):
    output = tmp_path / "out"
    result = TITLE_LINKAGE.run(
        *sources,
        str(output),
        table(spark, "a string, b string", [("1", "11"), ("3", "13")]),
    )
    assert row_multiset(spark.read.parquet(str(output / "links"))) == row_multiset(
        [("1", "11", 0.2), ("2", "12", 0.0)]
    )
    expected = {
        "profiles_a": 3,
        "profiles_b": 3,
        "vocabulary_size": 9,
        "true_positives": 1,
        "f1_pct": 50,
    }
    assert result.report.items() >= expected.items()
    assert json.loads((output / "report.json").read_text()) == result.report
    with pytest.raises(FileExistsError):
        TITLE_LINKAGE.run(*sources, str(output))


def test_linkage_jobs_clean_up_intermediate_data(spark, sources, tmp_path):
    dirs_before = list_stored_dirs(spark)
    assert TITLE_LINKAGE.run(*sources, f"{tmp_path}/records").links.count() == 2
    assert list_stored_dirs(spark) == dirs_before
    triples = make_graph_df(spark, [("Ann_Lee", "born", "1970")])
    assert GraphLinkage().run(triples, triples, f"{tmp_path}/graphs").links.count() == 1
    assert len(list_stored_dirs(spark) - dirs_before) == 1


def test_two_attributes_are_combined_into_one_token_set(sources):
    assert row_multiset(
        replace(TITLE_LINKAGE, attributes=2).links(*sources)
    ) == row_multiset([("1", "11", 0.25), ("2", "12", 0.4)])


@pytest.mark.parametrize(
    "names, shared, own", [(2, 12, 5), (2, 3, 2), (2, 1, 1), (7, 1, 3), (4, 0, 1)]
)
def test_auto_tuned_minhash_maintains_recall_when_matches_depend_on_attribute_names(
    spark, names, shared, own
):
    def make_records_df(side: str):
        words = [f"both{n}" for n in range(shared)] + [f"{side}{n}" for n in range(own)]
        rows = [
            (i, " ".join(f"{word}-{i}" for word in words), *[""] * (names - 1))
            for i in range(300)
        ]
        return table(
            spark,
            "id int, " + ", ".join(f"field{n} string" for n in range(names)),
            rows,
        )

    source_dfs = make_records_df("a"), make_records_df("b")
    exact_links = row_multiset(RecordLinkage(names, []).links(*source_dfs))
    minhash_links = row_multiset(
        RecordLinkage(names, [], method=MinHash()).links(*source_dfs)
    )
    assert exact_links.total() >= 300 and minhash_links <= exact_links
    assert minhash_links.total() >= 0.9 * exact_links.total()


def test_vocabulary_pruning_drops_rarest_tokens(sources):
    assert row_multiset(
        replace(TITLE_LINKAGE, vocabulary_factor=0.8).links(*sources)
    ) == row_multiset([("1", "11", 0.0), ("2", "12", 0.0)])
    with pytest.raises(ValueError, match="leaves none"):
        replace(TITLE_LINKAGE, vocabulary_factor=0.1).links(*sources)


@pytest.mark.parametrize(
    "change",
    [
        {"option": 4},
        {"gold": None},
        {"output": ""},
        {"input_b": "b.tsv"},
        {"gold": "gold.txt"},
        {"threshold1": 1.2},
        {"factor": 0},
        {"feature_width": 0},
        {"option": 3, "factor": 1.5},
    ],
    ids=str,
)
def test_file_linkage_rejects_invalid_arguments_on_init(change):
    with pytest.raises(ValueError):
        replace(VALID_FILE_LINKAGE, **change)


def build_cli_args(tmp_path, files: dict[str, str], options: str) -> list[str]:
    arguments = [
        *options.split(),
        "--feature-width",
        "1000",
        "--output",
        str(tmp_path / "out"),
    ]
    for flag, (name, content) in zip(
        ("--input-a", "--input-b", "--gold"), files.items()
    ):
        (tmp_path / name).write_text(content)
        arguments += [flag, str(tmp_path / name)]
    return arguments


@pytest.mark.parametrize(
    "choice, predicted",
    [("--option 1", 1), ("--option 2", 0), ("--option 1 --minhash 3 1", 1)],
)
def test_cli_record_options_use_corresponding_thresholds(
    spark, tmp_path, capsys, choice, predicted
):
    files = {
        "a.csv": "id,title,by\n007,The Joins,Lee\n",
        "b.csv": "id,title,by\nx,Joins,Kim\n",
        "g.csv": "a,b\n007,x\n",
    }
    main(
        build_cli_args(
            tmp_path, files, f"{choice} --threshold1 0.45 --threshold2 0.3 --factor 1"
        )
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["actual"], report["predicted"], report["true_positives"]) == (
        1,
        predicted,
        predicted,
    )


def test_cli_graph_option_counts_malformed_lines_and_writes_matches(
    spark, tmp_path, capsys
):
    # The last line of a.nt is intentionally malformed.
    files = {
        "a.nt": '<http://a/Big_Cat> <http://a/p> "x y" .\n<http://a/Big_Cat> <http://a/q> "z" .\n<http://a/cut\n',
        "b.nt": '<http://b/Cat_Big> <http://b/o#p> "y x" .\n',
        "gold.tsv": "Big_Cat\tCat_Big\n",
    }
    options = "--option 3 --threshold1 0.1 --threshold2 1 --factor 0.5 --minhash 3 1 --single-file"
    main(build_cli_args(tmp_path, files, options))
    report = json.loads(capsys.readouterr().out)
    assert (
        report.items()
        >= {"malformed_lines_a": 1, "malformed_lines_b": 0, "f1_pct": 100}.items()
    )
    assert [file.read_text() for file in tmp_path.glob("out/matches/part-*")] == [
        "(Big_Cat,Cat_Big)\n"
    ]


def test_cli_rejects_missing_required_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["--option", "1"])
    assert "--input-a" in capsys.readouterr().err


def test_staged_linkage_recomputes_only_stale_or_uncommitted_stages(spark, tmp_path):
    triples = [("Cat", "eats", "fish"), ("Dog", "eats", "meat bones")]

    def make_job(right_triples=triples, linkage=GraphLinkage()) -> StagedGraphLinkage:
        return StagedGraphLinkage(
            make_graph_df(spark, triples),
            make_graph_df(spark, right_triples),
            str(tmp_path),
            linkage,
        )

    def count_attempts() -> list[int]:
        return [
            len(list(tmp_path.glob(f"{stage}-*/*")))
            for stage in ("profiles", "names", "matches")
        ]

    make_job().name_candidates()
    assert count_attempts() == [1, 1, 0]

    # Delete the commit marker to simulate an interrupted write in the names stage.
    (commit_marker,) = tmp_path.glob("names-*/*/_COMMITTED")
    commit_marker.unlink()
    assert make_job().matches().count() == 2 and count_attempts() == [1, 2, 1]
    assert make_job(triples[::-1]).matches().count() == 2 and count_attempts() == [
        1,
        2,
        1,
    ]

    make_job(linkage=GraphLinkage(Thresholds(min_object_similarity=0.9))).matches()
    assert count_attempts() == [1, 2, 2]
    assert make_job(
        [triples[0], ("Dog", "eats", "grass")]
    ).matches().count() == 1 and count_attempts() == [2, 3, 3]


def test_feature_width_controls_name_hash_collisions(spark, tmp_path):
    graphs = make_graph_df(spark, [("Cat", "eats", "fish")]), make_graph_df(
        spark, [("Otter", "eats", "fish")], host="b"
    )
    link_counts = [
        GraphLinkage(method=MinHash(3), feature_width=width)
        .run(*graphs, f"{tmp_path}/{width}")
        .links.count()
        for width in (1, 1_000_000)
    ]
    assert link_counts == [1, 0]


def test_retraction_updates_links_splits_clusters_and_is_idempotent(spark, tmp_path):
    catalogue = table(
        spark, "id string, name string", [("1", "red desk lamp"), ("2", "oak table")]
    )
    crawl_rows = [
        ("x", "red desk lamp", 1),
        ("x", "oak table", 2),
        ("x", "red lamp", 3),
        ("y", "oak table", 1),
    ]
    crawl = table(spark, "id string, name string, crawled_at int", crawl_rows)
    deletions = table(
        spark,
        "id string, deleted_at int",
        [("x", 2), ("x", 1), ("y", 0), (None, 9), ("z", 9)],
    )
    initial = latest = LinkedCorpus.build(
        RecordLinkage(["name"], []), catalogue, crawl, f"{tmp_path}/1"
    )
    for version in (2, 3):
        latest = latest.retract(catalogue, crawl, deletions, f"{tmp_path}/{version}")
        assert row_multiset(latest.links) == row_multiset(
            [("1", "x", 0.25), ("2", "y", 0.0)]
        )
    expected_clusters = {"a:1": "a:1", "b:x": "a:1", "a:2": "a:2", "b:y": "a:2"}
    assert row_multiset(latest.changes_since(initial)) == row_multiset(
        (node, "a:1", cluster_id, 1, "split")
        for node, cluster_id in expected_clusters.items()
    )
