"""Locate and read tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a `tokenizers` JSON file from `folder` (default: `$TOKENIZER_DIR`). Executors don't need the file."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text(
        encoding="utf-8"
    )
