import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sendlane.llm.byte_bpe import byte_bpe, read_tokenizer
from sendlane.llm.token_counts import count_tokens
from sendlane.llm.token_files import digest_token_files, read_sequences, write_token_files

TEXTS = [None, "", " ", "a", "The cat  sat\n\n on it's mat. ", "x<|endoftext|>y", "naïve café 漢字 ١٢", "word " * 3000, "a", " b  c"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


def test_ids_and_counts_equal_the_library(library):
    encoder, rng = byte_bpe(read_tokenizer()), random.Random(3)
    letters = [chr(c) for c in range(0x530)] + [" "] * 300 + ["The", "idea", "'s", "\n\n", "<|endoftext|>"] * 60 + ["–", "漢", " "]
    for text in [t or "" for t in TEXTS] + ["".join(rng.choices(letters, k=12)) for _ in range(3000)]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected
        assert encoder.count(text) == len(expected)


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 500_000 + "b", "x" * 300_000])
def test_long_runs_encode_like_the_library(library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert byte_bpe(read_tokenizer()).encode(text).tolist() == expected
    assert byte_bpe(read_tokenizer()).count(text) == len(expected)


def test_counts_of_odd_documents(table, library):
    rows = count_tokens(table(enumerate(TEXTS), extra="n_tokens")).sort("doc_id").collect()
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert [r.n_tokens for r in rows] == expected
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in TEXTS]
    assert [r.over_limit for r in rows] == [n > 512 for n in expected]
    assert count_tokens(table([])).count() == 0


def test_token_files_return_every_document(table, library, tmp_path):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), len(TEXTS) * 8)
    documents = table([(i, TEXTS[n % len(TEXTS)]) for n, i in enumerate(ids)])
    files = write_token_files(documents, f"file://{tmp_path}/tokens", length=64, rows=4)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in digest_token_files(files).collect()}
    start, expected = 0, {}
    for i, n in sorted(zip(ids, range(len(ids)))):
        encoded = np.array([*library.encode(TEXTS[n % len(TEXTS)] or "", add_special_tokens=False).ids, 0], "<u4")
        expected[i] = (start, len(encoded), zlib.crc32(encoded.tobytes()))
        start += len(encoded)
    assert found == expected
    for file in files.collect():
        assert os.path.exists(file.path.removeprefix("file://"))
        batches = list(read_sequences(file.path))
        assert all(batch.num_rows == 4 for batch in batches[:-1])
        assert sum(batch.column("attention_mask").flatten().true_count for batch in batches) == file.n_tokens


def test_token_files_of_no_documents(table, tmp_path):
    assert digest_token_files(write_token_files(table([]), f"file://{tmp_path}/none")).count() == 0
