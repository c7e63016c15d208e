import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lossframe.llm import token_store
from lossframe.llm.kernels import dac
from lossframe.llm.kernels.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import table

FRAGMENTS = [
    *" \n\t\r  \x85\x1c'.,!<|>é東😀aZ09",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return Tokenizer.from_file(path), Encoder(Tokenizer.from_file(path))


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_piecewise_encoding_matches_full_text_tokenization(encoders, texts):
    tokenizer, encoder = encoders
    ids, end_offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, end_offsets[:-1])
    ] == expected


@pytest.mark.parametrize("slot_bits", [1, 6, 16])
def test_encoder_handles_slot_collisions_and_shared_prefixes(slot_bits):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = Encoder(tokenizer, slot_bits)
    shared_prefix_texts = [
        " " + "a" * n + suffix
        for n in range(36)
        for suffix in ("", "\x00", "\x00\x00", "q", "東京")
    ]
    batches = [
        [make_random_text(i % 3, 600), "", "".join(shared_prefix_texts[i % 2 :: 2])]
        for i in range(6)
    ] + [[text] for text in shared_prefix_texts]
    for texts in [*batches, [""]]:
        ids, end_offsets = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, end_offsets[:-1])
        ] == expected


@pytest.mark.parametrize(
    "n, bits", [(1, 0), (7, 1), (512, 9), (513, 16), (3_000, 26), (3_000, 32)]
)
def test_dac_supports_random_access(n, bits):
    rng = np.random.default_rng(n)
    values = (rng.integers(0, 2**bits, n) >> rng.integers(0, bits + 1, n)).astype(
        np.uint32
    )
    encoded, read_sizes = dac.encode(values), []
    reader = dac.DacReader(
        lambda size, offset: read_sizes.append(size) or encoded[offset : offset + size]
    )
    assert reader.n_bytes == len(encoded)
    assert reader.between(n // 3, n).tolist() == values[n // 3 :].tolist()
    read_sizes.clear()
    assert [reader.between(i, i + 1).item() for i in range(n)] == values.tolist()
    assert max(read_sizes) <= 64


def test_dac_compresses_mostly_small_values():
    values = np.tile(np.array([1, 2, 3, 0, 1, 2, 3, 50_000], np.uint32), 1_000)
    assert dac.find_optimal_widths(values) == [2, 14]
    assert len(dac.encode(values)) < 5 * len(values) / 8


def test_token_store_round_trip(spark, tmp_path, any_limits):
    rows = [
        *EDGE_CASE_ROWS,
        *[(i * 37 % 101, make_random_text(i, 5 * i)) for i in range(60)],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    store = token_store.write_tokens(
        docs,
        str(tmp_path / "a store"),
        tokenizer_file(),
        end_id=2,
        file_text_bytes=5_000,
    )
    assert store.manifest.count() > 5

    tokenizer, stream, expected = Tokenizer.from_file(tokenizer_file()), [], []
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert store.documents().orderBy("start").collect() == expected

    valid_positions = [0, 0, len(stream) - 1, *range(1, len(stream), 499)]
    tokens_df = store.tokens_at(
        table(spark, "position bigint", [*valid_positions, -1, len(stream), None])
    )
    assert row_multiset(tokens_df, "position", "token_id") == Counter(
        (position, stream[position]) for position in valid_positions
    )


def test_store_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    (tmp_path / "tokens-000000-0000-lost.dac").write_bytes(
        b"made up: what a lost task left behind"
    )
    docs = documents(spark, [(1, "Hello")])
    assert row_multiset(
        token_store.write_tokens(docs, str(tmp_path), tokenizer_file(), 2).documents(),
        "n_tokens",
    ) == {(2,): 1}
    with pytest.raises(FileExistsError):
        token_store.write_tokens(docs, str(tmp_path), tokenizer_file(), 2)
