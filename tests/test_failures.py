"""Test that task retries do not change results and that jobs keep scratch data on shared storage."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from cohortwise import runtime
from cohortwise.functions.trees import TreeEnsemble
from cohortwise.plans.explanation import train_surrogate
from cohortwise.plans.segmentation import segment
from cohortwise.settings import Settings


def test_task_retries_do_not_double_count(book, monkeypatch):
    settings = Settings.preset(
        "minibatch", k_max=6, mbk_batch_size=32, forest_trees=8, forest_depth=2
    )
    map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if (
                TaskContext.get().partitionId() == 0
                and TaskContext.get().attemptNumber() == 0
            ):
                raise OSError("lost on the first attempt")

        return map_in_arrow(df, fail_first_attempt, schema)

    def run_pipeline() -> tuple:
        result = segment(book.export, settings)
        forest = train_surrogate(
            result.members, result.keys, result.model.recipe, settings
        ).forest
        leaf_values = TreeEnsemble(*forest.groups[0].value).shares.tolist()
        return (
            sorted(result.assignments.collect()),
            result.clustering.quality.silhouette,
            leaf_values,
        )

    assignments, silhouette, leaf_values = run_pipeline()
    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    assert run_pipeline() == (assignments, pytest.approx(silhouette), leaf_values)


def _make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_non_local_master_requires_checkpoint_dir():
    assert (
        runtime.shared_folder(
            _make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(_make_fake_session("yarn", {}))
