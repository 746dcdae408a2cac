"""Token ids of whole texts, with each distinct chunk of text encoded once.

Neither byte-level nor word-level splitting ever joins a character to the white
space after it, so a text can be cut in front of each run of white space without
changing its ids. Texts repeat most of these chunks.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: White space as Unicode defines it; Python's own class has four control characters more.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: The split pattern of byte-level vocabularies: contractions, words, numbers, signs, white space.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Distinct chunks that a Python worker remembers before it starts afresh.
CACHE_CHUNKS = 250_000

#: Texts are encoded in groups of about so many characters.
GROUP_CHARS = 2_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_groups(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``GROUP_CHARS``; NULL becomes empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordEncoder(dict):
    """The ids that the tokenizers library gives for a vocabulary that drops white space.

    It is a table of words and their ids as bytes, which a word enters when it is first
    looked up. A new word is split into letters and the signs around them. Latin letters
    go straight to the library's model, and everything else goes through all its steps.
    """

    #: Letters before common signs are a part, so that "word," and "word." share one.
    PART = re.compile(f"[A-Za-zÀ-ÖØ-öø-ÿ]+(?![^{SPACE},.;:!?|$&%#*])|[^{SPACE}]+")
    LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    #: Control characters at which str.split() splits too, though they are not white space.
    CONTROLS = re.compile("[\x1c-\x1f]")

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = [letter for _, letter in sorted(byte_letters().items())]

    def __missing__(self, word: str) -> bytes:
        parts = self.PART.findall(word)
        if len(parts) > 1:
            found = b"".join(map(self.__getitem__, parts))
        else:
            if self.LETTERS.fullmatch(word):
                spelt = word.lower()
                if not spelt.isascii():
                    spelt = "".join(map(self.letters.__getitem__, spelt.encode()))
                ids = [token.id for token in self.model.tokenize(spelt)]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of whole texts; NULL is empty."""
        for text in texts:
            if len(self) > CACHE_CHUNKS:
                self.clear()
            text = text or ""
            if text.isascii():
                lower = text.lower()
                # special tokens count only as written, so texts that may hold them keep their case
                text = text if any(map(lower.__contains__, self.special)) else lower
            words = re.findall(f"[^{SPACE}]+", text) if self.CONTROLS.search(text) else text.split()
            yield b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and file."""
    return WordEncoder(path)


@lru_cache(maxsize=1)
def rank_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a file of byte-level ranks; special tokens in a text are ordinary text."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
