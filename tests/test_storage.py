from pathlib import Path
from types import SimpleNamespace

import pytest

from samewise.sources.commits import CommitStore
from samewise.sources.filesystem import HadoopFileSystem
from samewise.storage import (
    checkpoint,
    checkpoint_sized,
    checkpoint_with_subset,
    new_scratch_path,
    scratch,
    get_shared_dir,
    checkpoint_to_parquet,
    write_table,
)
from tests.helpers import row_multiset, list_stored_dirs, table


def test_checkpoints_and_scratch_paths_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpoint_sized(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > checkpoints_before
    assert Path(new_scratch_path(spark, "x")).parent == checkpoint_dir


def test_scratch_cleans_up_only_its_own_intermediate_results_on_failure(
    spark, tmp_path
):
    existing_dfs = [
        checkpoint(spark.range(2)),
        checkpoint_to_parquet(spark.range(2), "earlier"),
    ]
    dirs_before = list_stored_dirs(spark)
    with pytest.raises(KeyError), scratch(spark):
        intermediate_df = checkpoint_to_parquet(checkpoint(spark.range(2)), "passing")
        result_dfs = [
            checkpoint(intermediate_df, lasting=True),
            write_table(intermediate_df, f"{tmp_path}/output"),
        ]
        raise KeyError
    assert len(list_stored_dirs(spark) - dirs_before) == 1
    assert [df.count() for df in existing_dfs + result_dfs] == [2] * 4


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_size_estimate_includes_nested_data(spark):
    df = table(
        spark,
        "name string, tags array<string>",
        [("x" * 1_000, ["y" * 5_000]), (None, None)],
    )
    sized = checkpoint_sized(df, named="count(name)")
    assert (sized.rows, sized.measures) == (2, {"named": 1})
    assert 6_000 < sized.bytes < 6_100
    _, subset = checkpoint_with_subset(df, "name IS NULL")
    assert subset.rows == subset.frame.count() == 1 and subset.bytes < 100


def test_empty_table_has_zero_rows_and_bytes(spark):
    sized = checkpoint_sized(spark.range(5).where("id > 9").groupBy("id").count())
    assert (sized.rows, sized.bytes) == (0, 0)


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    commits = CommitStore(spark, str(tmp_path / "odd [name]"))
    with pytest.raises(Exception, match="lost"):
        commits.write(
            "part",
            spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS id"),
        )
    assert commits.finished() == {}
    assert row_multiset(
        commits.read_or_build("part", lambda: spark.range(2))
    ) == row_multiset([(0,), (1,)])
    assert commits.read_or_build("part", lambda: spark.range(9)).count() == 2


def test_files_are_never_overwritten(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    path = str(tmp_path / "report.json")
    fs.write_json(path, {"name": "é"})
    with pytest.raises(Exception, match="exists"):
        fs.write_json(path, {})
    assert fs.read_json(path) == {"name": "é"}
