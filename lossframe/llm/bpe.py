"""Byte-pair encoding and decoding by forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so a text can be split wherever that
pair occurs. The resulting fragments are deduplicated within each batch and encoded independently, and their ids are
concatenated. The result is identical to encoding the whole text, and no shuffle is needed.

The vocabulary is loaded from a byte-level BPE file in the ``tokenizers`` format. That library is only used to normalise
and pre-tokenize texts with unusual characters; all merging and decoding is implemented here.
"""

from __future__ import annotations

import json
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from lossframe.llm import corpus
from lossframe.llm.kernels import bpe_batches
from lossframe.llm.kernels.bpe_batches import CODE_POINT_TO_BYTE, WordSplitter
from lossframe.llm.kernels.byte_pairs import N_SYMBOLS, WORD_END, MergeTable

# Capped because the vocabulary is shipped to every task.
MAX_TOKENS = 2_000_000

# The word pattern of the ByteLevel pre-tokenizer when ``use_regex`` is enabled.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_SIMPLE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE_NORMALIZER,
]


class BpeTokenizer:
    """A byte-level BPE tokenizer. ``tokenizer_file`` is read only on the driver; other tokenizer types are rejected."""

    def __init__(self, tokenizer_file: str):
        self._file = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_tokenizer(self._file)
        self._vocabulary = self._file["model"]["vocab"]
        self._suffix = self._file["model"].get("end_of_word_suffix") or ""

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``token_ids`` of the full text for every row, including duplicates.

        No special tokens are inserted, and there is no padding or truncation. Added tokens in the text map to their
        ids. Null or empty text produces no ids, and malformed UTF-8 is read as U+FFFD. Equal-rank merges are applied
        leftmost first.
        """
        added_tokens = {
            token["content"]: token["id"] for token in self._file["added_tokens"]
        }
        encode_batches = partial(
            bpe_batches.encode,
            splitter=self.splitter,
            merges=self.merges,
            added=added_tokens,
        )
        schema = StructType([docs.schema["doc_id"]]).add(
            "token_ids", ArrayType(IntegerType())
        )
        return docs.select("doc_id", corpus.text_bytes()).mapInArrow(
            encode_batches, schema
        )

    def decode(
        self, encoded: DataFrame, skip_special: bool = False, readable: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``token_ids`` and the ``text`` produced by the tokenizer's decoder for every row.

        If the tokenizer has no decoder, the raw token strings are joined with spaces. Set ``readable`` to get the
        underlying text instead, with spaces between words. Null and unknown ids are skipped, and a null list decodes to
        an empty string.
        """
        as_bytes = readable or self._file["decoder"] is not None
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._vocabulary.items()
        }
        if as_bytes:
            word_end = b" " if readable else self._suffix.encode()
            id_to_bytes = {
                token_id: raw + word_end * ends_word
                for token_id, (raw, ends_word) in self._tokens.items()
            }
        for token in self._file["added_tokens"]:
            id_to_bytes[token["id"]] = (
                None if skip_special and token["special"] else token["content"].encode()
            )
        decode_batches = partial(
            bpe_batches.decode,
            spellings=pa.array(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
            ),
            separator=b"" if as_bytes else b" ",
            trimmed=readable and bool(self._suffix),
        )
        ids_df = encoded.select("doc_id", col("token_ids").cast("array<int>"))
        return ids_df.mapInArrow(
            decode_batches, StructType([*ids_df.schema]).add("text", "string")
        )

    @cached_property
    def merges(self) -> MergeTable:
        joinable = np.zeros((N_SYMBOLS, N_SYMBOLS), bool)
        symbol_to_id = {}
        for token_id, (raw, ends_word) in self._tokens.items():
            # Without an end-of-word suffix, any token can occur both within a word and at its end.
            for end_flag in [WORD_END * ends_word] if self._suffix else [0, WORD_END]:
                symbols = [*raw[:-1], raw[-1] | end_flag]
                joinable[symbols[:-1], symbols[1:]] = True
                if len(symbols) == 1:
                    symbol_to_id[symbols[0]] = token_id
        if len(symbol_to_id) < N_SYMBOLS:
            raise ValueError("The vocabulary lacks a token for some byte.")
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in self._file["model"]["merges"]
        ]
        merges = [
            tuple(self._vocabulary[token] for token in (left, right, left + right))
            for left, right in pairs
        ]
        return MergeTable(
            [symbol_to_id[symbol] for symbol in range(N_SYMBOLS)], merges, joinable
        )

    @cached_property
    def splitter(self) -> WordSplitter:
        tokenizer = Tokenizer.from_str(
            json.dumps(
                {**self._file, "model": {"type": "BPE", "vocab": {}, "merges": []}}
            )
        )
        normalizers = _get_component_steps(self._file["normalizer"], "normalizers")
        is_simple = all(step in _SIMPLE_NORMALIZERS for step in normalizers)
        pattern = (
            _get_word_pattern(
                _get_component_steps(self._file["pre_tokenizer"], "pretokenizers")
            )
            if is_simple
            else None
        )
        return WordSplitter(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            pattern,
            _LOWERCASE_NORMALIZER in normalizers,
        )

    @cached_property
    def _tokens(self) -> dict[int, tuple[bytes, bool]]:
        """Map each token id to its bytes and whether it ends a word."""
        tokens = {}
        for token, token_id in self._vocabulary.items():
            stem = token.removesuffix(self._suffix) or token
            if stem and all(ord(character) in CODE_POINT_TO_BYTE for character in stem):
                tokens[token_id] = (
                    stem.translate(CODE_POINT_TO_BYTE).encode("latin-1"),
                    stem != token,
                )
        return tokens


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer_types = [
        step["type"]
        for step in _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    ]
    unsupported_flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * (config["normalizer"] is not None),
    ]
    checks = {
        "is not byte-level BPE": model.get("type") != "BPE"
        or pre_tokenizer_types[-1:] != ["ByteLevel"],
        "does not simply apply its merges": any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        ),
        "has a decoder that is not byte-level": config["decoder"] is not None
        and config["decoder"]["type"] != "ByteLevel",
        "matches added tokens loosely": any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        ),
        f"has over {MAX_TOKENS} tokens": len(model["vocab"]) > MAX_TOKENS,
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"The tokenizer {' and '.join(errors)}.")


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _get_word_pattern(steps: list[dict]) -> str | None:
    """Return a single word-matching regex equivalent to the pre-tokenizer steps, or None if they don't reduce to one."""
    match steps:
        case [{"use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"use_regex": False, "add_prefix_space": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    return None
