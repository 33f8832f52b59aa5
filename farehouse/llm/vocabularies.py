"""Locate and read tokenizer files."""

import os
from pathlib import Path


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR``.

    The file is read once on the driver and its contents are serialized with the tasks.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
