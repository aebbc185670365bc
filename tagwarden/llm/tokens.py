"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tagwarden.functions.text import cell
from tagwarden.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    segment_ids,
    segment_positions,
)
from tagwarden.llm.memory import releasing_memory
from tagwarden.llm.words import iter_chunks, utf8_bytes

# Pre-tokenizer pattern that byte-level BPE uses to split text before merging bytes.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Tokenizer options that change how text is split or merged.
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word")
_MAX_WHITESPACE_CODE_POINT = 0x3000
_CHUNK_BYTES = 1 << 20
_CALL_BYTES = 1 << 17
_LONG_WORD_THRESHOLD = 1_000


class Encoder:
    """Encodes text using a `tokenizers` JSON definition, without adding special tokens."""

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer: tokenizers.Tokenizer | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty strings."""
        ids = [self._ids(text or "") for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )

    def _ids(self, text: str) -> list[int]:
        # Load lazily, because a worker never fully reclaims the tokenizer's memory.
        if self._tokenizer is None:
            self._tokenizer = tokenizers.Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class ByteLevelEncoder(Encoder):
    """Produces the same ids as `Encoder` several times faster, for plain byte-level BPE accepted by `suits`.

    A space that follows a non-whitespace character always starts a new token. Texts are split at those spaces,
    each distinct word is encoded once, and ordinary words are encoded in bulk by `tiktoken`'s merge loop.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        # The vocabulary represents printable bytes as themselves and other bytes as code points from 256 upwards.
        printable = [code for code in range(33, 256) if chr(code).isprintable()]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary
            if token not in self._added
        }
        self._merger = tiktoken.Encoding(
            "bulk", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)

        # Whitespace lookup table, indexed by a character's last two UTF-8 bytes.
        self._may_be_space = np.zeros((256, 256), bool)
        for space in (
            chr(code).encode()
            for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
            if chr(code).isspace()
        ):
            self._may_be_space[
                space[-2] if len(space) > 1 else slice(None), space[-1]
            ] = True

    @staticmethod
    def suits(definition: str) -> bool:
        """Check that the tokenizer applies byte-level BPE to unmodified text and that its ids follow merge order."""
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            return False
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(model.get, _MODEL_OPTIONS),
        ]
        unsupported += [
            " " in token["content"] or any(map(token.get, _TOKEN_OPTIONS))
            for token in config["added_tokens"]
        ]
        merge_ids = [
            model["vocab"].get("".join(merge).replace(" ", ""), -1)
            for merge in model["merges"]
        ]
        bpe_tokens = model["vocab"].keys() - {
            token["content"] for token in config["added_tokens"]
        }
        return (
            not any(unsupported)
            and len(bpe_tokens) == 256 + len(merge_ids)
            and all(a < b for a, b in pairwise(merge_ids))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty strings."""
        data, text_offsets = utf8_bytes(texts)
        is_word_start = np.append(data == ord(" "), False)
        is_word_start[is_word_start] = ~self._follows_space(
            data, np.flatnonzero(is_word_start)
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids, counts = flatten_lists(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, np.diff(
            sizes_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids(self, text: str) -> list[int]:
        use_fast_path = len(text) <= _LONG_WORD_THRESHOLD and not any(
            token in text for token in self._added
        )
        return (
            self._merger.encode_ordinary(text) if use_fast_path else super()._ids(text)
        )

    def _follows_space(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._may_be_space[
            data.take(positions - 2, mode="clip"), data.take(positions - 1, mode="clip")
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        bulk_mask = (data[offsets[:-1]] == ord(" ")) & ~self._follows_space(
            data, offsets[1:]
        )
        bulk_mask &= np.diff(offsets) <= _LONG_WORD_THRESHOLD
        for token in self._added:
            bulk_mask &= ~pc.match_substring(words, token).to_numpy(
                zero_copy_only=False
            )

        bulk_words = words.filter(bulk_mask)
        chunks = (
            utf8_bytes(chunk)[0].tobytes().decode()
            for chunk in iter_chunks(bulk_words, _CALL_BYTES)
        )
        bulk_ids = np.concatenate(
            [
                self._merger.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )
        bulk_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[bulk_ids]), utf8_bytes(bulk_words)[1]
        )
        fallback_ids, fallback_counts = super().encode(words.filter(~bulk_mask))
        id_lists = pa.concat_arrays(
            [
                to_list_array(bulk_ids, bulk_offsets),
                to_list_array(fallback_ids, sizes_to_offsets(fallback_counts)),
            ]
        )
        return id_lists.take(
            np.where(
                bulk_mask, np.cumsum(bulk_mask), len(bulk_words) + np.cumsum(~bulk_mask)
            )
            - 1
        )


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_tokens: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each row, append `end_id`, and split the result into pieces of at most `max_tokens` tokens.

    Returns the key, `start` (the piece's token offset in the document), `length`, `doc_tokens` and `ids`
    (packed as little-endian uint32). A null or empty text produces one piece containing only `end_id`.
    Rows with null or duplicate keys are kept, and other columns are ignored. The tokenizer file is read
    on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = ByteLevelEncoder if ByteLevelEncoder.suits(definition) else Encoder
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    @releasing_memory
    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_cls(broadcast_definition.value)
            row_offset = 0
            for texts in iter_chunks(batch[1], _CHUNK_BYTES):
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(
                    "<u4", copy=False
                )
                counts = counts + 1
                piece_counts = (counts - 1) // max_tokens + 1
                doc_indices = segment_ids(piece_counts)
                starts = segment_positions(piece_counts) * max_tokens
                lengths = np.minimum(counts[doc_indices] - starts, max_tokens)
                columns = [
                    batch[0].take(row_offset + doc_indices),
                    starts,
                    lengths,
                    counts[doc_indices],
                    to_binary_array(ids, sizes_to_offsets(lengths)),
                ]
                yield pa.record_batch(columns, schema.names)
                row_offset += len(texts)

    fields = StructType.fromDDL("start long, length long, doc_tokens long, ids binary")
    schema = StructType([*docs.select(cell(key)).schema.toNullable(), *fields])
    return docs.select(cell(key), cell(text)).mapInArrow(tokenise_batches, schema)
