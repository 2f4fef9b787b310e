"""Load the vocabularies of pretrained tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import sentencepiece

WORD_START = b" "


def tokenizer_file(filename: str) -> str:
    """Return a file's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file as a mapping from token to rank, which is also the token id."""
    entries = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


def read_pieces(path: str) -> dict[bytes, float]:
    """Read the pieces of a SentencePiece model that can occur within a word, with their scores.

    Word-initial pieces start with ``WORD_START``. Byte-fallback pieces get the lowest score.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores, fallback_bytes = {}, []
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            fallback_bytes.append(
                bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            )
        elif not (
            model.is_control(piece_id) or model.is_unknown(piece_id) or "▁" in piece[1:]
        ):
            scores[piece.encode().replace("▁".encode(), WORD_START)] = model.get_score(
                piece_id
            )
    return dict.fromkeys(fallback_bytes, min(scores.values())) | scores
