"""Tokenizing documents and cutting them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from txlake.llm.task_memory import releasing_memory
from txlake.llm.windows import concat_ranges, iter_rows

# How many bytes of text a task encodes at a time, and how many encoded words it remembers.
SLAB_BYTES = 2 << 20
WORD_CACHE_SIZE = 600_000

# Byte-level BPE writes these bytes as the characters of the same number, and the others, in order, from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SHIFTED_BYTES = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
_ALPHABET = "".join(
    chr(0x100 + SHIFTED_BYTES.index(byte) if byte in SHIFTED_BYTES else byte)
    for byte in range(256)
)

# Latin, Greek or Cyrillic letters after at most one space, which the byte-level splitter always leaves in one piece.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")


def _supports_word_level_encoding(definition: dict) -> bool:
    """Whether this is plain byte-level BPE, whose tokens cover every byte and never reach past the end of a word."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added = definition.get("added_tokens") or []
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not (splitter.get("add_prefix_space") or definition.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s,.]", token["content"])
            for token in added
        )
    )


class Encoder:
    """Gives the ids of a ``tokenizers`` definition, several times faster by encoding each distinct word once."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_level_encoding(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        # A byte-level token is written with one character for each of its bytes.
        lengths = {
            number: len(token) for token, number in self._tokenizer.get_vocab().items()
        }
        added = {
            number: token.content
            for number, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        lengths |= {number: len(token.encode()) for number, token in added.items()}
        self._has_added_words = any(map(_PLAIN_WORD.fullmatch, added.values()))
        self._token_bytes = np.zeros(max(lengths) + 1, np.int64)
        self._token_bytes[list(lengths)] = list(lengths.values())

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of each text, which must be valid UTF-8."""
        data = b"".join(texts)
        if not self._by_word or not data:
            encodings = self._tokenizer.encode_batch_fast(
                [text.decode() for text in texts], add_special_tokens=False
            )
            return [np.array(encoding.ids, np.uint32) for encoding in encodings]
        text_edges = np.cumsum([0, *map(len, texts)])
        edges = self._word_edges(np.frombuffer(data, np.uint8), text_edges)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        ).dictionary_encode()

        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self._known]
        for mixed in batched(
            new if self._has_added_words else self._learn_plain(new), 256
        ):
            self._learn(mixed)
        encoded = list(map(self._known.__getitem__, distinct))
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        which = words.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges((np.cumsum(counts) - counts)[which], counts[which])
        ]
        before = np.r_[0, np.cumsum(counts[which])]
        return np.split(ids, before[np.searchsorted(edges, text_edges[1:-1])])

    def _learn_plain(self, words: Sequence[bytes]) -> list[bytes]:
        """Give the words that need no splitting straight to the BPE model, at half the cost. Returns the others."""
        merge, others = self._tokenizer.model.tokenize, []
        for word in words:
            if _PLAIN_WORD.fullmatch(word.decode()):
                spelling, _ = charmap_decode(word, "strict", _ALPHABET)
                self._known[word] = array(
                    "I", [token.id for token in merge(spelling)]
                ).tobytes()
            else:
                others.append(word)
        return others

    def _learn(self, words: Sequence[bytes]) -> None:
        """Encode many words in one call, and tell their ids apart by the bytes that these cover."""
        split = [[word.decode() for word in words]]
        [encoding] = self._tokenizer.encode_batch_fast(
            split, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        ends = (
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]),
                np.cumsum([*map(len, words)]),
                "right",
            )
            * 4
        )
        packed = ids.tobytes()
        self._known.update(
            zip(
                words,
                [packed[begin:end] for begin, end in pairwise([0, *ends.tolist()])],
            )
        )

    @staticmethod
    def _word_edges(data: np.ndarray, text_edges: np.ndarray) -> np.ndarray:
        """Where no token can span: after a word, before its own space, and around the line feed that leads to it."""
        space = data == ord(" ")
        line_feed = data == ord("\n")
        visible = (data > 0x20) & (data < 0x7F)
        letter = (data | 0x20) - np.uint8(ord("a")) < 26
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = (space | line_feed)[1:] & visible[:-1]
        edge[1:-1] |= ((data == ord(",")) | (data == ord(".")))[1:] & letter[:-1]
        # White space at the end of a text doesn't lead to the first word of the next.
        letter[text_edges[text_edges < len(data)]] = False
        edge[1:-1] |= line_feed[:-1] & letter[1:]
        edge[:-2] |= (space | line_feed)[:-1] & letter[1:]
        edge[text_edges] = True
        return np.flatnonzero(edge)


def _iter_chunks(
    rows: Iterator[tuple[int, bytes]],
) -> Iterator[list[tuple[int, bytes]]]:
    slab, held = [], 0
    for row in rows:
        slab.append(row)
        held += len(row[1]) + 64
        if held >= SLAB_BYTES:
            yield slab
            slab, held = [], 0
    if slab:
        yield slab


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``: each document's tokens and then ``end_id``.

    Only a document of more than ``capacity`` tokens is cut, into full pieces after a first one that holds the
    remainder. ``ids`` are little-endian unsigned 32-bit numbers. ``tokenizer_path`` is a ``tokenizers`` JSON
    file, which only the machine that submits the job needs to have.

    A null or empty text is one piece holding ``end_id``. Every row is tokenized, whether its ``doc_id`` is
    repeated or null. Other columns are ignored, and no rows give no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    @releasing_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        ending = np.array([end_id], "<u4").tobytes()
        for slab in _iter_chunks(iter_rows(batches)):
            pieces = []
            for (doc_id, _), ids in zip(
                slab, encoder.encode([text for _, text in slab])
            ):
                packed = ids.astype("<u4").tobytes() + ending
                total = len(ids) + 1
                for piece, end in enumerate(
                    range((total - 1) % capacity + 1, total + 1, capacity)
                ):
                    start = max(end - capacity, 0)
                    pieces.append(
                        (doc_id, piece, start, end - start, packed[4 * start : 4 * end])
                    )
            columns = [
                pa.array(values, kind) for values, kind in zip(zip(*pieces), types)
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    content = make_valid_utf8(coalesce("text", lit(""))).cast("binary")
    texts = documents.select(col("doc_id").cast("long"), content.alias("content"))
    return texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )
