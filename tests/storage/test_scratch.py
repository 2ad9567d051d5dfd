from unittest.mock import Mock

import pytest

from lakewright.storage import filesystem
from lakewright.storage.scratch import scratch_folder, shared_folder, stage, workspace


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "trial")
    assert scratch_folder(spark, "trial") != scratch_folder(spark, "trial")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "sparkContext.getCheckpointDir.return_value": None,
            "conf.get.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark, "trial") as stage_in_workspace:
        temp_df = stage_in_workspace(spark.range(5))
        retained_df = stage(temp_df.filter("id > 1"))
        temp_files = temp_df.inputFiles()
    assert temp_files and not any(filesystem.exists(spark, file) for file in temp_files)
    assert retained_df.count() == 3
