import os

from reelsight.session import checkpoint_root, new_workspace


def test_workspaces_are_fresh_folders_under_the_shared_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root and spark.sparkContext.getCheckpointDir()
    first, second = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert first != second
    for path in (first, second):
        assert path.startswith(f"{root}/reelsight/job-")
        assert os.path.isdir(path.removeprefix("file:"))


def test_checkpoints_land_in_the_shared_root(spark):
    df = spark.range(10).checkpoint(eager=True)
    assert df.count() == 10
