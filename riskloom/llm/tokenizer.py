"""Cached word-by-word tokenization that produces exactly the same ids as the tokenizers library.

A BPE tokenizer never merges across the whitespace before a word or the punctuation after it, so a
text's ids are the concatenation of its words' ids. Most words recur, which makes this many times
faster than encoding each text. Special tokens in the input are recognized, but none are added.
"""

import json
import os
from functools import partial
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Tokenizer

from riskloom.llm.arrays import (
    iter_blocks,
    from_byte_buffers,
    to_byte_buffers,
    is_whitespace,
    lists,
)
from riskloom.shipping import Batches, map_batches

ID_TYPE = np.dtype("<u4")
BLOCK_BYTES = 8 * 2**20

# Bytes above 0x20 that can start a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_KNOWN_NON_WHITESPACE = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_MARK = np.array([byte in b".,;:!?" for byte in range(256)])

# This delimiter contains a word boundary, so it can never appear inside a word.
_WORD_END = "<\v>"
_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 96 * 2**20

_WORD_LEVEL_NORMALIZERS = {"NFC", "NFD", "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _splits_into_words(definition: dict) -> bool:
    """Return whether the pre-tokenizer is byte-level, or drops whitespace and isolates punctuation."""
    steps = _get_component_steps(definition["pre_tokenizer"], "pretokenizers")
    if not steps or any(step.get("add_prefix_space") for step in steps):
        return False
    pieces = Tokenizer.from_str(json.dumps(definition)).pre_tokenizer.pre_tokenize_str(
        "a. b,\tc;\nd:\ve!\ff?\r"
    )
    return steps[0].get("use_regex", False) or [piece for piece, _ in pieces] == list(
        "a.b,c;d:e!f?"
    )


def _is_single_word_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not is_context_sensitive
        and len(split_words(pa.array([f"a{token['content']}a"])).positions) == 1
    )


def load_definition(path: str) -> str:
    """Load a tokenizer's JSON with truncation and padding disabled. Raises if it cannot encode word by word."""
    with open(path, encoding="utf-8") as file:
        definition = {**json.load(file), "truncation": None, "padding": None}
    normalizers = _get_component_steps(definition["normalizer"], "normalizers")
    is_supported = (
        all(
            step["type"] in _WORD_LEVEL_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in normalizers
        )
        and all(map(_is_single_word_token, definition["added_tokens"]))
        and _splits_into_words(definition)
    )
    if not is_supported:
        raise ValueError(
            f"The tokenizer {path} looks across whitespace, so its words cannot be encoded one by one."
        )
    return json.dumps(definition)


def broadcast_definition(spark: SparkSession, path: str) -> Broadcast:
    """Load a tokenizer definition on the driver and broadcast it. It is a few megabytes regardless of corpus size."""
    return spark.sparkContext.broadcast(load_definition(path))


class SplitTexts(NamedTuple):
    """Dictionary-encoded texts: distinct words, the word index at each position, and each text's starting position."""

    words: pa.Array
    positions: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> SplitTexts:
    """Split losslessly before whitespace followed by a visible character, and between a letter and punctuation."""
    data, offsets = to_byte_buffers(texts)
    whitespace_idx = np.flatnonzero(is_whitespace(data[:-1]))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_idx[_IS_KNOWN_NON_WHITESPACE[data[whitespace_idx + 1]]]] = (
        True
    )
    punctuation_idx = np.flatnonzero(_IS_MARK[data])
    is_boundary[punctuation_idx[_IS_LETTER[data[punctuation_idx - 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = from_byte_buffers(data, boundaries).dictionary_encode()
    return SplitTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def gather_token_ids(
    word_ids: pa.ListArray, positions: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Assemble each text's token ids from the token ids of the distinct words."""
    ids_by_position = word_ids.take(positions)
    return lists(ids_by_position.values, ids_by_position.offsets.to_numpy()[offsets])


class WordEncoder:
    """Encodes words to token ids, using a size-bounded cache to avoid re-encoding them."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
        self._end_id = self._tokenizer.token_to_id(_WORD_END)
        self._words = pa.chunked_array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _encode(self, words: pa.Array) -> pa.ListArray:
        id_chunks = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            text = _WORD_END.encode().join(
                [*words.slice(start, _WORDS_PER_CALL).to_numpy(False), b""]
            )
            [encoded] = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace")], add_special_tokens=False
            )
            id_chunks.append(np.array(encoded.ids, np.int32))
        ids = np.concatenate(id_chunks)
        ends = np.flatnonzero(ids == self._end_id)
        return lists(
            np.delete(ids, ends), np.concatenate(([0], ends - np.arange(len(ends))))
        )

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. ``words`` must be distinct."""
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[hits]] = hits

        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._ids) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        if self._words.nbytes + ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.chunked_array([*self._words.chunks, new_words]),
                ids,
            )
        return ids.take(cache_idx)


_ENCODERS: WeakKeyDictionary[Broadcast, WordEncoder] = WeakKeyDictionary()


def get_worker_encoder(definition: Broadcast) -> WordEncoder:
    """Return the encoder shared by a job's tasks in this Python worker, cached for the lifetime of the broadcast."""
    if definition not in _ENCODERS:
        _ENCODERS[definition] = WordEncoder(definition.value)
    return _ENCODERS[definition]


def token_batches(definition: Broadcast, end_id: int, batches: Batches) -> Batches:
    """Tokenize batches of ``doc_id`` and ``text``. See :func:`tokenize` for the output schema."""
    for block in iter_blocks(batches, "text", BLOCK_BYTES):
        words, positions, offsets = split_words(block["text"])
        ids = gather_token_ids(
            get_worker_encoder(definition).ids_of(words), positions, offsets
        )
        id_offsets = ids.offsets.to_numpy().astype(np.int64)
        values = np.insert(ids.values.to_numpy().view(ID_TYPE), id_offsets[1:], end_id)
        packed_ids = from_byte_buffers(
            values, (id_offsets + np.arange(len(id_offsets))) * ID_TYPE.itemsize
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "ids": packed_ids.cast(pa.binary())}
        )


def tokenize(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and binary ``ids``: token ids followed by ``end_id``, as little-endian 32-bit integers."""
    tokenize_partition = partial(
        token_batches, broadcast_definition(docs.sparkSession, path), end_id
    )
    return map_batches(
        docs.select("doc_id", "text"), tokenize_partition, "doc_id long, ids binary"
    )
