"""Resolve paths to public tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from tierwell.errors import InvalidArgumentError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; executors receive its contents.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise InvalidArgumentError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(folder, name)
