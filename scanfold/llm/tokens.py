"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from scanfold.llm.arrays import (
    map_batches,
    offsets,
    concat_ranges,
    split_words,
    slice_by_text_bytes,
)
from scanfold.sources import storage

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 48 * 2**20
_BYTES_PER_CALL = 2**16
# Latin-1 only: some other letters normalize to a base letter plus an accent, which merges with trailing punctuation.
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
# The word cache is enabled only if per-word and whole-text encoding produce the same ids for this text.
_PROBE_TEXT = " It's a  Test,\tof 12\n\nWORDS .\r\n'll \x0bCaf\xe9?! \u0301x\x0c- - "


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and split into chunks of at most ``max_length`` tokens.

    Each output row has the ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` offset in the
    document's tokens, its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. ``tokenizer_path``
    points to a file in the ``tokenizers`` library format. It is broadcast, so executors don't need a local copy.

    Null or empty text yields only ``end_id``. Rows are chunked independently, so ``doc_id`` may be null or
    duplicated. Other columns are ignored, and empty input yields an empty DataFrame.
    """
    definition = storage.read_file(*storage.locate(tokenizer_path)).decode()
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return map_batches(
        texts,
        _tokenize_batches,
        schema,
        shared=shared,
        end_id=end_id,
        max_length=max_length,
    )


class CachingEncoder:
    """Tokenizer wrapper that returns identical ids, caching them per word if words are encoded independently.

    The cache stops growing at a fixed size. Frequent words tend to appear early, so they are cached before it fills.
    """

    def __init__(self, definition: str) -> None:
        # Import lazily: only packing needs this optional dependency, so the other operators can load without it.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.list_(pa.uint32()))
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([f"{_PROBE_TEXT} {added_tokens} {added_tokens.swapcase()}"])
        self._by_word = self._ask(probe).equals(self._word_by_word(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return (
            self._word_by_word(texts)
            if self._by_word
            else self._ask(texts.fill_null(""))
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words, n_words = split_words(texts)
        ids = self._of_words(words.dictionary.cast(pa.string())).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets(n_words)), ids.values)

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, lowercasing and splitting off trailing punctuation so that variants share a cache entry."""
        stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        is_latin = pc.match_substring_regex(stems, _LATIN_WORD)
        normalized = pc.if_else(is_latin, pc.ascii_lower(words), words)
        # Split each word's bytes into a stem and a possibly empty punctuation suffix.
        stem_lengths = pc.binary_length(pc.if_else(is_latin, stems, words)).to_numpy()
        word_lengths = pc.binary_length(words).to_numpy()
        part_offsets = offsets(
            np.column_stack([stem_lengths, word_lengths - stem_lengths]).ravel()
        ).astype(np.int32)
        parts = pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(part_offsets), normalized.buffers()[2]
        )
        dict_encoded = parts.dictionary_encode()
        ids = self._of_parts(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets[::2], ids.values)

    def _of_parts(self, words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_ids = self._ask(words.take(miss_indices))
        all_ids = pa.concat_arrays(
            [*self._ids.filter(match_indices.is_valid()).chunks, new_ids]
        )
        if (
            len(miss_indices)
            and self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES
        ):
            self._words = pa.chunked_array(
                [*self._words.chunks, words.take(miss_indices)]
            )
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return all_ids.take(order)

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        batches = slice_by_text_bytes(
            [pa.record_batch({"text": texts})], _BYTES_PER_CALL
        )
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        ids = (
            [encoding.ids for encoding in encode(batch["text"].to_pylist())]
            for batch in batches
        )
        return pa.concat_arrays(
            [
                pa.array(id_lists, pa.list_(pa.uint32()))
                for id_lists in itertools.chain([[]], ids)
            ]
        )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    for batch in slice_by_text_bytes(batches, 4 * 2**20):
        encoded = shared.value["encoder"].encode(batch["text"])
        ids = encoded.values.to_numpy()
        doc_offsets = encoded.offsets.to_numpy()
        ids = np.insert(ids, doc_offsets[1:], end_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
        n_chunks = -(-doc_lengths // max_length)
        row_indices = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_lengths = np.minimum(
            doc_lengths[row_indices] - chunk_indices * max_length, max_length
        )
        buffers = [
            None,
            pa.py_buffer(offsets(chunk_lengths * _TOKEN_ID_DTYPE.itemsize)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * max_length,
                "length": chunk_lengths,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(row_indices), buffers
                ).cast(pa.binary()),
            }
        )
