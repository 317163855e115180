"""Locate and read tokenizer files for distribution to executors."""

from __future__ import annotations

import base64
import os
from pathlib import Path


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file; operators broadcast its contents.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}
