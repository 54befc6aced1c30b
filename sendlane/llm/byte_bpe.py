"""Exact token ids and counts of whole texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_RUN = re.compile(r"\s\s")
LONG_SPACE_RUN = re.compile(r"\s{1000}")  # tiktoken's pattern fails on some hundred thousand spaces in a row
# Letter classes of other scripts still change between Unicode versions; the tokenizers library encodes their texts.
OTHER_SCRIPTS = re.compile("[^\x00-ԯ -⁯€]")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteBpe:
    """Results equal the tokenizers library's with ``add_special_tokens=False``.

    Special strings inside a text become special tokens, as is that
    library's default. Plain texts take a faster path: the same merges run by
    tiktoken.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        cutter = spec["pre_tokenizer"]
        if spec["normalizer"] or cutter["type"] != "ByteLevel" or cutter["add_prefix_space"] or not cutter["use_regex"]:
            raise ValueError("only plain byte-level BPE tokenizer files are supported")
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self._merger = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._library = Tokenizer.from_str(tokenizer_json)
        self._special = [token["content"] for token in spec["added_tokens"]]
        self.id_range = range(1 + max([*ranks.values(), *(token["id"] for token in spec["added_tokens"])]))
        self.whole_tokens = self._prove_whole_tokens(ranks)

    def _prove_whole_tokens(self, ranks: dict[bytes, int]) -> frozenset[str]:
        """Vocabulary strings that, after a lone space, encode as exactly one token."""
        strings = (token[1:].decode("utf-8", "replace") for token in ranks if token[:1] == b" ")
        words = [s for s in strings if s and not re.search(r"\s|�", s)]
        return frozenset(word for word in words if len(self._merger.encode_ordinary(" " + word)) == 1)

    def _is_plain(self, text: str) -> bool:
        return not (OTHER_SCRIPTS.search(text) or LONG_SPACE_RUN.search(text) or any(token in text for token in self._special))

    def encode(self, text: str) -> np.ndarray:
        """All token ids of ``text``."""
        if self._is_plain(text):
            return self._merger.encode_to_numpy(text, disallowed_special=())
        return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def count(self, text: str) -> int:
        """The number of token ids of ``text``.

        Merging never crosses a lone space between words, so words proven to
        be whole tokens count one each and only the others are merged.
        """
        if not self._is_plain(text) or SPACE_RUN.search(text) or text[:1].isspace() or text[-1:].isspace():
            return len(self.encode(text))
        first, *words = text.split(" ")
        whole = self.whole_tokens
        others = [word for word in words if word not in whole]
        return len(words) - len(others) + len(self.encode(" ".join([first, *others])))


@lru_cache(maxsize=2)
def byte_bpe(tokenizer_json: str) -> ByteBpe:
    """This process's encoder for a tokenizer; workers keep it from task to task."""
    return ByteBpe(tokenizer_json)
