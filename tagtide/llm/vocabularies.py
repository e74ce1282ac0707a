"""Load vocabulary files for public tokenizers. Each is read once and shipped with the tasks."""

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a BPE rank file into a mapping from token bytes to rank, which is also the token id."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}
