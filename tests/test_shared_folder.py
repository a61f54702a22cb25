from pathlib import Path
from types import SimpleNamespace

import pytest

from shopwarden.sources.scratch import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    shared_folder,
)


def make_stub_session(spark, master: str, conf: dict[str, str]):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_space_uses_configured_shared_folder(spark, tmp_path):
    session = make_stub_session(spark, "yarn", {SHARED_FOLDER_SETTING: str(tmp_path)})
    assert Path(get_shared_folder(session, "work").path).parent == tmp_path
    assert session.sparkContext.getCheckpointDir() == str(tmp_path)


def test_local_session_creates_and_reuses_default_folder(spark):
    session = make_stub_session(spark, "local[2]", {})
    folder = shared_folder(session)
    assert folder.exists() and shared_folder(session).path == folder.path


def test_cluster_session_requires_shared_folder_setting(spark):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_stub_session(spark, "yarn", {}))
