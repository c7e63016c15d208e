"""Batch BPE tokenization: encode texts to token IDs and decode them back."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from lossframe.llm.kernels.batches import rebatch_by_text_bytes
from lossframe.llm.kernels.byte_pairs import MergeTable

_CHUNK_BYTES = 1 << 20

# Byte-level vocabularies map printable bytes to themselves and the remaining bytes, in order, to U+0100 onward.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)

_PROBE_TEMPLATE = "{0}a{0}a a{0}. 1{0}1 .{0}. {0} {0}{0} '{0} '{0}e 'l{0}"


@dataclass
class WordSplitter:
    """Normalizes and pre-tokenizes text as configured in the tokenizer file.

    The normalizer and pre-tokenizer are slow, so ``pattern`` and ``lower_case`` provide an optional fast path. It is
    used only for NFC text in which every character has been checked to give the same result on both paths, because
    regex engines and Unicode versions disagree on a few characters.
    """

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    pattern: str | None
    lower_case: bool
    _alike: dict[str, bool] = field(default_factory=dict)

    def words(self, text: str) -> list[str]:
        if (
            self.pattern
            and unicodedata.is_normalized("NFC", text)
            and all(map(self._comes_out_alike, set(text)))
        ):
            return self._by_pattern(text)
        return self._by_steps(text)

    def _comes_out_alike(self, character: str) -> bool:
        if character not in self._alike:
            probe = _PROBE_TEMPLATE.format(character)
            self._alike[character] = self._by_pattern(probe) == self._by_steps(probe)
        return self._alike[character]

    def _by_pattern(self, text: str) -> list[str]:
        return regex.findall(
            self.pattern, text.lower() if self.lower_case else text, concurrent=False
        )

    def _by_steps(self, text: str) -> list[str]:
        normalized = (
            text if self.normalizer is None else self.normalizer.normalize_str(text)
        )
        pre_tokens = self.pre_tokenizer.pre_tokenize_str(normalized)
        return [
            word.translate(CODE_POINT_TO_BYTE).encode("latin-1").decode()
            for word, _ in pre_tokens
        ]


def encode(
    batches: Iterable[pa.RecordBatch],
    splitter: WordSplitter,
    merges: MergeTable,
    added: Mapping[str, int],
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``token_ids``. The ``added`` tokens are matched in the raw text and bypass BPE."""
    added_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, sorted(added, key=len, reverse=True)))})"
    )
    for batch in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        words = []
        added_positions = []
        added_ids = []
        row_offsets = [(0, 0)]
        for raw in batch["text"].to_pylist():
            text = raw.decode(errors="replace")
            for i, part in enumerate(added_pattern.split(text) if added else [text]):
                if i % 2:
                    added_positions.append(len(words))
                    added_ids.append(added[part])
                else:
                    words += splitter.words(part)
            row_offsets.append((len(words), len(added_ids)))
        ids, word_offsets = merges.encode(pa.array(words, pa.large_string()))
        n_words, n_added = np.array(row_offsets).T
        ids = np.insert(ids, word_offsets[added_positions], added_ids)
        token_ids = pa.ListArray.from_arrays(
            pa.array(word_offsets[n_words] + n_added, pa.int32()), ids
        )
        yield batch.drop_columns("text").append_column("token_ids", token_ids)


def decode(
    batches: Iterable[pa.RecordBatch],
    spellings: pa.BinaryArray,
    separator: bytes,
    trimmed: bool,
) -> Iterator[pa.RecordBatch]:
    """Decode ``token_ids`` into a new ``text`` column, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
    in_vocab = np.append(spellings.is_valid().to_numpy(zero_copy_only=False), False)
    for batch in batches:
        ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
        is_known = in_vocab[ids.clip(-1, len(spellings))]
        row_ends = np.cumsum(batch["token_ids"].value_lengths().fill_null(0).to_numpy())
        offsets = np.append(0, np.cumsum(is_known))[np.append(0, row_ends)]
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, spellings.take(ids[is_known])),
            separator,
        )
        texts = [
            raw.decode(errors="replace").removesuffix(" " if trimmed else "")
            for raw in joined.to_pylist()
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))
