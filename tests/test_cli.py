"""The command-line runner resolves jobs by name and writes their result."""

from __future__ import annotations

import pytest

from sensorstats.__main__ import main, resolve
from sensorstats.plans import levels
from tests.conftest import as_bag


def test_resolve_names():
    assert resolve("levels.level_share") is levels.level_share
    with pytest.raises(SystemExit):
        resolve("levels._not_a_job")
    with pytest.raises(SystemExit):
        resolve("os.system")


def test_run_writes_the_result(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    out = f"{scratch_dir}/shares"
    assert main(["levels.level_share", data_dir, "--out", out]) == 0
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(levels.level_share(spark, data_dir).collect())
    with pytest.raises(Exception):
        main(["levels.level_share", data_dir, "--out", out])
