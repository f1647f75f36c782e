"""Where intermediate tables go."""

from unittest.mock import MagicMock

import pytest

from riskwise.session import checkpoint_root


def session(master, **conf):
    spark = MagicMock()
    spark.sparkContext.master = master
    spark.sparkContext._jsc.sc().getCheckpointDir().isDefined.return_value = False
    spark.conf.get.side_effect = lambda key, default: conf.get(key.replace(".", "_"), default)
    return spark


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session("spark://host:7077", spark_sql_warehouse_dir="/own/disk"))
    assert checkpoint_root(session("spark://host:7077", spark_checkpoint_dir="/shared/")) == "/shared"


def test_a_local_session_uses_its_warehouse():
    assert checkpoint_root(session("local[2]", spark_sql_warehouse_dir="/own/disk")) == "/own/disk/_checkpoints"
