"""Vocabulary files that every task of a job needs."""

from __future__ import annotations

import os


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """One vocabulary file (a few MB at most) from ``folder``, by default ``$TOKENIZER_DIR``.

    The driver reads it and ships the bytes, so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
