"""Corpus operators must not rely on node-local state, and the rest of the library must not depend on them."""

import re
from pathlib import Path

import stridelake.llm


def test_core_library_does_not_import_llm_package():
    llm_dir = Path(stridelake.llm.__file__).parent
    core_files = [
        file for file in llm_dir.parent.rglob("*.py") if llm_dir not in file.parents
    ]
    assert core_files and not any(
        re.search(r"\bllm\b", file.read_text()) for file in core_files
    )
