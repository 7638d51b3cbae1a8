"""Where intermediate tables may lie."""

from __future__ import annotations

import pytest

from tagstar.session import shared_folder


@pytest.mark.parametrize(("master", "folder", "shared"), [
    ("local[4]", "/tmp/warehouse", True), ("local[4]", "file:/tmp/warehouse", True), ("yarn", "hdfs://name/warehouse", True),
    ("yarn", "/tmp/warehouse", False), ("spark://host:7077", "file:/tmp/warehouse", False), ("local-cluster[2,1,1024]", "/tmp/warehouse", False),
])
def test_local_folders_are_shared_on_one_machine_only(master, folder, shared):
    assert shared_folder(master, folder) is shared
