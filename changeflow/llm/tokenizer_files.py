"""Locate and read public tokenizer files."""

import os
from pathlib import Path


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder`` (default: the ``TOKENIZER_DIR`` environment variable).

    Only the driver reads the file; tasks receive the data they need in their closures.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(folder, name).read_text(encoding="utf-8")
