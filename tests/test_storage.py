from types import SimpleNamespace

import pytest

from monthcast.storage import materialize, get_shared_folder


def make_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_session_without_checkpoint_dir("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(session).path == "hdfs:///shared"


def test_only_local_session_falls_back_to_temporary_folder():
    local_session = make_session_without_checkpoint_dir("local[2]")
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_checkpoint_dir("yarn"))


def test_materialized_dataframe_reads_from_shared_folder(spark):
    df = materialize(spark.range(3), "test")
    assert df.count() == 3
    assert all(get_shared_folder(spark).name in path for path in df.inputFiles())


def test_create_json_does_not_overwrite_existing_file(folder):
    (folder / "a.json").create_json({"ñ": 1})
    with pytest.raises(FileExistsError):
        (folder / "a.json").create_json({})
    assert (folder / "a.json").read_json() == {"ñ": 1}
