"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import functools
import itertools
import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripmill.llm.arrays import split_words
from tripmill.llm.tasks import split_batches

_BATCH_BYTES = 4 << 20
_REMEMBERED_BYTES = 24 << 20
_ENCODE_BATCH_SIZE = 1024
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,;:!?]{{0,3}})")
# Fast paths are enabled only if the tokenizer produces the same ids for this text with and without them.
_PROBE_TEXT = f" It's 12 o'clock,\tCafé\n\n(x_y)  ... \r\nÜber\x0b\x0c世界 camelCase, a. No?! so;: {_LETTERS} end "


class EncodedBatch(NamedTuple):
    """A batch of tokenized documents: document ids, per-document token counts and concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


class Encoder:
    """Encodes texts without truncation or added special tokens, and appends ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast, so executors do not need access to it.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(end_id, _get_max_token_id(definition))
        self.end_id = end_id
        self.id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode batches of ``doc_id`` and ``text``. Runs inside a Spark task."""
        tokenizer = _tokenizer(self._definition, self.id_type)
        for batch in split_batches(batches, _BATCH_BYTES):
            lengths, ids = tokenizer.encode(batch["text"].cast(pa.string()))
            pa.default_memory_pool().release_unused()
            yield EncodedBatch(
                batch["doc_id"],
                lengths + 1,
                np.insert(ids, np.cumsum(lengths), self.end_id),
            )


class _CachingTokenizer:
    """Caches token ids per word if whitespace acts only as a separator; otherwise encodes each text whole."""

    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._ending_ids = functools.cache(self._library_ids)
        self._spelling = str.maketrans(
            {letter: self._as_the_model_sees(letter) for letter in _LETTERS}
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_text = " ".join(
            [_PROBE_TEXT, *added_tokens, *(f"a{token}a" for token in added_tokens)]
        )
        words = probe_text.split()
        word_ids = list(map(self._library_ids, words))
        self._is_wordwise = self._library_ids(probe_text) == list(
            itertools.chain(*word_ids)
        )
        self._encode_word = (
            self._model_ids
            if list(map(self._model_ids, words)) == word_ids
            else self._library_ids
        )
        self._words, self._word_ids = pa.array([], pa.string()), self._as_lists([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._is_wordwise:
            ids = self._as_lists(map(self._library_ids, texts.to_pylist()))
            return (
                pc.list_value_length(ids).to_numpy().astype(np.int64),
                ids.flatten().to_numpy(),
            )
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        lengths = np.bincount(
            words.text_nos, pc.list_value_length(ids).to_numpy(), len(texts)
        )
        return lengths.astype(np.int64), ids.flatten().to_numpy()

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses.

        A full cache evicts its newest entries, since the oldest ones include the common words.
        """
        while self._words.nbytes > _REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._as_lists(map(self._encode_word, new_words.to_pylist()))
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._word_ids, new_ids])
        return self._word_ids.take(cache_indices)

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        """Encode a plain word directly with the model, falling back to the full tokenizer for other words.

        Normalization and pre-tokenization dominate the library's runtime, and a plain word needs only a
        per-character translation.
        """
        if match := _PLAIN_WORD.fullmatch(word):
            tokens = self._model.tokenize(match[1].translate(self._spelling))
            return [token.id for token in tokens] + self._ending_ids(match[2])
        return self._library_ids(word)

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            normalizer.normalize_str(letter) if normalizer is not None else letter
        )
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer is not None
            else normalized
        )

    def _as_lists(self, id_lists: Iterable[list[int]]) -> pa.ListArray:
        list_type = pa.list_(pa.from_numpy_dtype(self._id_type))
        chunks = (
            pa.array(batch, list_type)
            for batch in itertools.batched(id_lists, _ENCODE_BATCH_SIZE)
        )
        return pa.concat_arrays([pa.array([], list_type), *chunks])


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: Broadcast, id_type: np.dtype) -> _CachingTokenizer:
    """Return the Python worker's cached tokenizer, so its word cache is reused across a job's tasks."""
    return _CachingTokenizer(definition.value, id_type)


def _get_max_token_id(definition: str) -> int:
    config = json.loads(definition)
    vocabulary = config["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max(itertools.chain(ids, (token["id"] for token in config["added_tokens"])))
