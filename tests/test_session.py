from pathlib import Path
from types import SimpleNamespace

import pytest

from tallymill.session import (
    materialize,
    run_concurrently,
    scratch_path,
    apply_job_settings,
)
from tests.support.checks import configured


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(file.startswith(checkpoint_uri) for file in materialized_df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_apply_job_settings_preserves_user_overrides(spark):
    conf_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with configured(spark, {conf_key: "9"}):
        assert apply_job_settings(spark).conf.get(conf_key) == "9"


def test_one_failing_action_does_not_stop_the_others(spark):
    results = []
    actions = {
        "broken": lambda: 1 / 0,
        "fine": lambda: results.append(spark.range(2).count()),
    }
    with pytest.raises(ExceptionGroup, match="failed: broken"):
        run_concurrently(spark, actions)
    assert results == [2]
