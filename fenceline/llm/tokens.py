"""Tokenization of documents into chunks of token ids that fit a training sequence."""

from __future__ import annotations

import functools
import string
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fenceline.llm.columns import null_to_empty
from fenceline.session import add_package_to_worker_path

BYTES_PER_ID = 4

# A full cache takes about 90 MB in each Python worker.
MAX_CACHED_WORDS = 600_000

# Texts are encoded in batches of about this size. Each distinct word is looked up once per batch.
_BYTES_PER_BATCH = 2**20

# End of the Latin Unicode blocks. No letter below this code point combines with its neighbours.
_LATIN_END = 0x250

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file readable by every executor, and the end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace and encodes each run of letters independently. Each distinct word
    is then encoded once and cached, which produces the same ids many times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Return each text's token ids followed by ``end_id``, as little-endian unsigned 32-bit integers."""
        return [
            ids + _serialize_token_ids([self.end_id])
            for ids in _load_encoder(self.path, self.by_word)(texts)
        ]


def tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Return ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).

    Reads ``doc_id`` and ``text`` without truncation. The end token is appended to every document, so null or empty
    text yields only that token. Only documents longer than ``max_length`` are split, into full chunks and a remainder.
    Every row yields its own chunks, even if its id is null or duplicated. Empty input returns no rows.
    """
    add_package_to_worker_path(docs.sparkSession)
    schema = StructType.fromDDL(_PIECES_SCHEMA)
    chunk_bytes = max_length * BYTES_PER_ID

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            vocabulary.encode(batch["text"].cast(pa.string())),
        ):
            for chunk_index, start in enumerate(range(0, len(ids), chunk_bytes)):
                chunk = ids[start : start + chunk_bytes]
                yield doc_id, chunk_index, start // BYTES_PER_ID, len(
                    chunk
                ) // BYTES_PER_ID, chunk

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sub_batch_ids = (
                pc.binary_length(batch["text"]).to_numpy().cumsum() // _BYTES_PER_BATCH
            )
            for start, end in pairwise(
                [*np.unique(sub_batch_ids, return_index=True)[1], len(batch)]
            ):
                yield pa.record_batch(
                    [list(column) for column in zip(*iter_chunks(batch[start:end]))],
                    to_arrow_schema(schema),
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return texts.mapInArrow(tokenize, schema)


class _EncodingCache(dict):
    """Encodes strings on a cache miss. When full, evicts the newest entries, since frequent words appear early."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            for _ in range(MAX_CACHED_WORDS // 4):
                self.popitem()
        ids = self[word] = self._encode(word)
        return ids

    def look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        dict_encoded = words.dictionary_encode()
        ids = list(
            map(
                self.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)


class _WordEncoder:
    """Encodes texts word by word.

    Normalization and pre-tokenization cost several times as much as the merges. For Latin letters they reduce to a
    per-character mapping, which is precomputed from the tokenizer. Words made of these letters go directly to the
    tokenizer's model. Only trailing punctuation and other words go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        char_map, tokenize = {}, tokenizer.model.tokenize
        for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
            normalized = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer
                else letter
            )
            if (
                len(pre_tokens := tokenizer.pre_tokenizer.pre_tokenize_str(normalized))
                == 1
            ):
                char_map[ord(letter)] = pre_tokens[0][0]
        self._letters = "".join(map(chr, char_map))
        self._ignores_case = char_map[ord("A")] == char_map[ord("a")]
        self._stems = _EncodingCache(
            lambda stem: _serialize_token_ids(
                [token.id for token in tokenize(stem.translate(char_map))]
            )
        )
        self._rests = _EncodingCache(functools.partial(_encode, tokenizer))

    def __call__(self, texts: pa.StringArray) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        stems = pc.ascii_rtrim(
            pc.ascii_lower(words) if self._ignores_case else words, string.punctuation
        )
        is_latin = pc.match_substring_regex(stems, f"^[{self._letters}]+$")
        stem_ids = self._stems.look_up(pc.if_else(is_latin, stems, ""))
        remainder_ids = self._rests.look_up(
            pc.if_else(is_latin, pc.utf8_ltrim(words, self._letters), words)
        )
        ordered_ids = pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ordered_ids), b""
        ).to_pylist()


@functools.lru_cache(maxsize=1)
def _load_encoder(path: str, by_word: bool) -> Callable[[pa.StringArray], list[bytes]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _WordEncoder(tokenizer)
        if by_word
        else lambda texts: [_encode(tokenizer, text.as_py()) for text in texts]
    )


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _serialize_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _serialize_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
