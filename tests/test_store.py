"""Test the shared scratch directory used to materialize intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from silverpay.storage.scratch import materialize, get_scratch_root


def test_materialize_writes_under_scratch_root(spark):
    file_uri, *_ = materialize(spark.range(3)).inputFiles()
    assert Path(urlparse(file_uri).path).is_relative_to(
        urlparse(get_scratch_root(spark)).path
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    stub_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=stub_sc))
