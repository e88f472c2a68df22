"""Load trained tokenizers and check where their input can be split safely."""

from __future__ import annotations

import os

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

WORD_BOUNDARY_MARKER = "▁"

# Covers what normalizers tend to change: whitespace, case, control characters, compatibility forms.
_NORMALIZATION_PROBE = "  A\tb  \n\x01 ﬁ①Ａ é  "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def load_sentencepiece_model(content: bytes) -> SentencePieceProcessor:
    """Load a SentencePiece tokenizer from the contents of a `.model` file."""
    return SentencePieceProcessor(model_proto=content, num_threads=1)


def can_split_at_markers(model: SentencePieceProcessor) -> bool:
    """Check whether encoding each marker-prefixed word separately matches encoding the full text.

    This holds if normalization only replaces spaces with markers and prepends one, and no piece
    crosses into the next word's marker.
    """
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    return (
        model.normalize(_NORMALIZATION_PROBE)
        == WORD_BOUNDARY_MARKER
        + _NORMALIZATION_PROBE.replace(" ", WORD_BOUNDARY_MARKER)
        and WORD_BOUNDARY_MARKER in pieces
        and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
    )


def load_json_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer from the contents of a `.json` file, disabling truncation and padding."""
    # Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def can_split_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether splitting a text before the space between two words preserves its tokens."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.pre_tokenizer is not None
        and pre_tokenize("one two") == pre_tokenize("one") + pre_tokenize(" two")
        and not any(" " in token.content or token.rstrip for token in added_tokens)
    )
