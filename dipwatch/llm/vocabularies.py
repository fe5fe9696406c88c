"""Readers for the vocabulary files of public tokenizers. In every piece, a space marks the start of a word."""

import base64
import os
from collections.abc import Iterable
from pathlib import Path

from sentencepiece import SentencePieceProcessor

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
BYTE_PAIR_FILE = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def read_ranks(path: Path) -> dict[bytes, int]:
    """Read a BPE rank file into a mapping from piece to id."""
    return {
        base64.b64decode(piece): int(rank)
        for piece, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def surfaces(model: SentencePieceProcessor) -> list[bytes]:
    """Return the decoded bytes for each id of a SentencePiece model. Special ids decode to empty bytes."""

    def decode_piece(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        )
        return b"" if is_special else piece.replace("▁", " ").encode()

    return [decode_piece(piece_id) for piece_id in range(len(model))]


def read_word_pieces(path: Path) -> set[bytes]:
    """Read pieces from a SentencePiece ``.model``, a ``.tiktoken`` rank file, or a WordPiece list with ``##`` markers."""
    if path.suffix == ".model":
        pieces = surfaces(SentencePieceProcessor(model_file=str(path)))
    elif path.suffix == ".tiktoken":
        pieces = read_ranks(path)
    else:
        pieces = [
            line[2:] if line.startswith(b"##") else b" " + line
            for line in path.read_bytes().split()
        ]
    return set(pieces) - {b""}


def build_trie(pieces: Iterable[bytes]) -> tuple[dict[bytes, int], dict[int, int]]:
    """Assign node ids to all piece prefixes, shortest first, and map each edge ``parent << 8 | byte`` to its child."""
    prefixes = {
        b"",
        *(piece[:end] for piece in pieces for end in range(1, len(piece) + 1)),
    }
    nodes = {
        prefix: node
        for node, prefix in enumerate(
            sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        )
    }
    return nodes, {
        nodes[prefix[:-1]] << 8 | prefix[-1]: node
        for prefix, node in nodes.items()
        if prefix
    }
