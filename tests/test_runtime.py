import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import fail_first_attempt
from tillroll import runtime


def make_fake_cluster_session(settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        runtime.shared_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.shared_root(make_fake_cluster_session({}))


def test_materialize_writes_to_shared_root_without_double_counting_metrics_on_retry(
    spark,
):
    materialized_df, metrics = runtime.materialize_with_metrics(
        fail_first_attempt(spark.range(100)), total=F.sum("id")
    )
    assert (materialized_df.count(), metrics) == (100, {"total": 4950})
    assert all(
        urlparse(runtime.shared_root(spark)).path in file
        for file in materialized_df.inputFiles()
    )


def test_temporary_folder_is_deleted_on_failure(spark):
    with pytest.raises(InterruptedError), runtime.temporary_folder(
        spark, "test"
    ) as folder:
        folder.publish_text("note", "text")
        raise InterruptedError
    path = Path(urlparse(folder.uri).path)
    assert path.parent.exists()
    assert not path.exists()


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert runtime.repartition_if_needed(partitioned_df) is partitioned_df
    assert runtime.repartition_if_needed(
        spark.range(100, numPartitions=1)
    ).rdd.getNumPartitions() == (parallelism if parallelism >= 4 else 1)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(time.sleep(0.2))]
        )
    assert finished


def test_iteration_materializer_retains_only_latest_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "shared_root", lambda session: str(tmp_path))
    materializer = runtime.IterationMaterializer()
    state_df = spark.range(3)
    for _ in range(3):
        state_df, metrics = materializer.advance(
            state_df.selectExpr("id * 2 as id"), total=F.sum("id")
        )
    assert sorted(state_df.collect()) == [(0,), (8,), (16,)] and metrics == {
        "total": 24
    }
    assert len(list(tmp_path.iterdir())) == 1
