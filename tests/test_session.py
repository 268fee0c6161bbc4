import os

from wattwise.session import checkpoint_dir, work_dir


def test_work_folders_are_absolute_and_inside_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    folder = work_dir(spark, "probe")
    assert os.path.isabs(folder) and os.path.isdir(folder)
    assert not folder.startswith("file:")
    assert folder.startswith(root.replace("file:", "", 1))
    assert not os.path.abspath(folder).startswith(os.getcwd() + os.sep + "file:")
