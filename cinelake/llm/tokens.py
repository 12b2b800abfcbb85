"""Encode texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cinelake.llm.batches import TokenizedTexts, as_numpy, split_words

ID_TYPE = np.dtype("<u4")
_SEPARATOR = "^"
_TRAILING_PUNCTUATION = "([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:;?]+)$"
_PROBE_TEXT = " Two  words,\tit's 42\n\nlines. \r\n"
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_WORDS_PER_CALL = 256
_MAX_CHUNKS = 256


@dataclass
class Encoder:
    """A tokenizer that is serialized with each task, so executors do not need the tokenizer file.

    With `by_word`, each distinct word is encoded once, which is several times faster. The ids match whole-text
    encoding only if the tokenizer drops whitespace and never merges across it or merges letters with punctuation.
    Each Python worker caches up to `remembered_words` words in Arrow buffers (about 35 MB per million words).
    """

    name: str
    definition: str = field(repr=False)
    by_word: bool = False
    remembered_words: int = 1_000_000
    _known: pa.Table = field(
        default_factory=lambda: _WORD_IDS_SCHEMA.empty_table(), init=False, repr=False
    )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _word_ids(self, words: Sequence[str]) -> list[bytes]:
        """Encode separator-delimited words in one call, falling back to one call per word if the split is ambiguous."""
        separator_ids = self._ids(_SEPARATOR)
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        offsets = (
            (np.flatnonzero(ids == separator_ids) * ids.itemsize).tolist()
            if len(separator_ids) == 1
            else []
        )
        if len(offsets) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        data = ids.tobytes()
        return [
            data[start + ids.itemsize : end]
            for start, end in zip([-ids.itemsize, *offsets], [*offsets, len(data)])
        ]

    def _learn(self, words: pa.Array) -> pa.Table:
        """Encode new words and cache them up to the limit. Nothing is evicted, as common words tend to appear first."""
        batches = (
            words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = pa.chunked_array(
            (self._word_ids(as_numpy(batch)) for batch in batches), pa.binary()
        )
        new_entries = pa.table([words, ids.combine_chunks()], schema=_WORD_IDS_SCHEMA)
        if len(new_entries) and len(self._known) < self.remembered_words:
            cache = pa.concat_tables([self._known, new_entries]).slice(
                0, self.remembered_words
            )
            self._known = (
                cache.combine_chunks()
                if cache["word"].num_chunks > _MAX_CHUNKS
                else cache
            )
        return new_entries

    def _vocabulary_ids(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word in `vocabulary`, tokenizing only cache misses."""
        cached = self._known.filter(pc.is_in(self._known["word"], vocabulary))
        lookup = pa.concat_tables(
            [
                cached,
                self._learn(
                    vocabulary.filter(pc.invert(pc.is_in(vocabulary, cached["word"])))
                ),
            ]
        )
        return (
            lookup["ids"].combine_chunks().take(pc.index_in(vocabulary, lookup["word"]))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's untruncated token ids as little-endian uint32 bytes. A null text yields no ids."""
        if not self.by_word:
            return pa.array(
                [self._ids(text).tobytes() for text in as_numpy(texts.fill_null(""))],
                pa.binary(),
            )
        words = split_words(texts)
        parts = split_words(
            pc.replace_substring_regex(
                words.vocabulary, _TRAILING_PUNCTUATION, r"\1 \2"
            )
        )
        return _concat_token_ids(
            words,
            _concat_token_ids(
                parts, self._vocabulary_ids(parts.vocabulary.cast(pa.string()))
            ),
        )

    def for_tasks(self, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
        """Wrap `encode` for executors. Python workers reuse broadcasts across tasks, which preserves the word cache."""
        worker_cache = spark.sparkContext.broadcast({})
        return lambda texts: worker_cache.value.setdefault("encoder", self).encode(
            texts
        )


def _concat_token_ids(words: TokenizedTexts, ids: pa.Array) -> pa.Array:
    """Concatenate the token ids of each text's words, given the `ids` of each vocabulary entry."""
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.append(0, np.cumsum(words.counts)), ids.take(words.codes)
        ),
        b"",
    )


def load_encoder(
    filename: str, folder: str | None = None, by_word: bool = False
) -> Encoder:
    """Load a `tokenizers` JSON file from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
    definition = path.read_text(encoding="utf-8")
    if by_word:
        text_ids, *word_ids = (
            Encoder(path.stem, definition)
            .encode(pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()]))
            .to_pylist()
        )
        if text_ids != b"".join(word_ids):
            raise ValueError(
                f"{filename} encodes white space, so it cannot be applied word by word"
            )
    return Encoder(path.stem, definition, by_word)
