"""Locate and read the vocabulary files of public tokenizers."""

import base64
import os
from collections.abc import Sequence
from pathlib import Path

import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex for GPT-2-style byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR.

    Only the submitting process reads the file; the vocabulary is serialized to executors with the tasks.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"give the folder of {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(directory) / filename)


def read_encoding(path: str, special_tokens: Sequence[str] = ()) -> tiktoken.Encoding:
    """Load a tokenizer from a file of BPE ranks. ``special_tokens`` get the ids after the highest rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_ids = {
        token: token_id
        for token_id, token in enumerate(special_tokens, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special_ids
    )
