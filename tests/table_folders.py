"""The folders of test tables, below the one that TEST_DATA_DIR names."""

from __future__ import annotations

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)
