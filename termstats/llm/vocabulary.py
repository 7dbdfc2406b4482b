"""Reading a published word-level BPE vocabulary (a ``tokenizers`` JSON file)."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default that of ``$TOKENIZER_DIR/word_bpe_49k.json``.

    It is read once, by the program that plans the job, and travels to the workers from there.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text(encoding="utf-8")
