"""A common interface to byte-level BPE and SentencePiece tokenizers: encode texts to ids, and map ids to bytes."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from txlake.llm.tokens import SHIFTED_BYTES, Encoder

# SentencePiece represents a space with this character.
_PIECE_SPACE = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """``encode`` tokenizes each text with a leading space and no special tokens. ``spellings`` maps ids to bytes."""

    encode: Callable[[list[str]], list[np.ndarray]]
    spellings: pa.LargeBinaryArray

    def spell(self, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """Decode ids to their concatenated bytes and the token boundary offsets, starting at 0."""
        _, offsets, data = self.spellings.take(ids).buffers()
        return memoryview(data or b""), np.frombuffer(offsets, np.int64, len(ids) + 1)

    def reproduces(
        self, encoded: Sequence[np.ndarray], contents: Sequence[bytes]
    ) -> np.ndarray:
        """Return whether each text's tokens decode to exactly its content with a leading space."""
        data, offsets = self.spell(joined(encoded))
        bounds = pairwise(offsets[np.cumsum([0, *map(len, encoded)])].tolist())
        return np.array(
            [
                bytes(data[begin:end]) == b" " + text
                for (begin, end), text in zip(bounds, contents)
            ],
            bool,
        )


def joined(encoded: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.int32), *encoded], dtype=np.int32, casting="unsafe"
    )


def load_byte_level_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Load a byte-level BPE vocabulary from ``tokenizers`` JSON. Special tokens are treated as ordinary text."""
    config = json.loads(tokenizer_json)
    config["added_tokens"] = [
        token for token in config.get("added_tokens") or [] if not token["special"]
    ]
    encoder = Encoder(json.dumps(config))
    to_latin1 = dict(enumerate(SHIFTED_BYTES, 0x100))
    id_to_bytes = {
        token_id: token.translate(to_latin1).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    token_bytes = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )
    return Vocabulary(
        lambda texts: encoder.encode([f" {text}".encode() for text in texts]),
        token_bytes,
    )


def load_sentencepiece_vocabulary(model: bytes) -> Vocabulary:
    """Load a vocabulary from a serialized SentencePiece model, which adds the leading space itself."""
    processor = SentencePieceProcessor(model_proto=model)

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )

    token_bytes = pa.array(
        map(decode_token, range(processor.get_piece_size())), pa.large_binary()
    )
    return Vocabulary(
        lambda texts: [np.array(processor.encode(text), np.int32) for text in texts],
        token_bytes,
    )
