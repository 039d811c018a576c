"""Token ids of whole texts as little-endian unsigned 32-bit bytes.

Both encoders take the JSON text of a ``tokenizers`` file, so that the driver
reads the file once and executors need no copy of it.  They return exactly the
ids ``Tokenizer.encode(text, add_special_tokens=False)`` gives with special
strings treated as ordinary text, several times faster, because most words of
a corpus have been seen before.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

# Words kept per worker process; beyond it the cache starts anew.
CACHE_WORDS = 1_000_000

# Split pattern of byte-level BPE vocabularies of the GPT-2 family.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_LETTERS = "a-zà-öø-ÿ"
# Pieces made of these letters and marks split into runs of one kind each.
_SIMPLE = re.compile(f"[{_LETTERS}!\"#$%&()*+,./:;<=>?@\\[\\]^_{{|}}~-]*")
_RUNS = re.compile(f"[{_LETTERS}]+|[^{_LETTERS}]+")


def read_tokenizer(path: str | None, name: str) -> str:
    """JSON text of a tokenizer file: ``path``, or ``name`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Ids of a byte-level BPE file whose ids follow its merge order."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        back = {char: byte for byte, char in byte_characters().items()}
        model = json.loads(tokenizer_json)
        special = {token["content"] for token in model["added_tokens"]}
        vocabulary = model["model"]["vocab"]
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks={bytes(back[c] for c in t): i for t, i in vocabulary.items() if t not in special},
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self._encoding.encode_to_numpy(text, disallowed_special=()), dtype="<u4")


class WordEncoder:
    """Ids of a BPE file that lower-cases, drops white space and ends words.

    Spaces and newlines always part words there, so each piece between them
    is encoded once and then looked up.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._bytes = byte_characters()
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        found = self._words.get(word)
        if found is None:
            tokens = self._model.tokenize(word.encode().decode("latin-1").translate(self._bytes))
            found = self._words[word] = np.array([t.id for t in tokens], dtype="<u4").tobytes()
        return found

    def _piece(self, piece: str) -> bytes:
        lower = piece.lower()
        if _SIMPLE.fullmatch(lower):
            ids = b"".join(map(self._word, _RUNS.findall(lower)))
        else:
            ids = np.array(self._tokenizer.encode(piece, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self._pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self._pieces) > CACHE_WORDS:
            self._pieces.clear()
            self._words.clear()
        pieces = text.replace("\n", " ").split(" ")
        ids = list(map(self._pieces.get, pieces))
        if None in ids:
            ids = [self._piece(p) if i is None else i for p, i in zip(pieces, ids)]
        return b"".join(ids)


@lru_cache(maxsize=2)
def encoder(kind: type, tokenizer_json: str):
    """One encoder for each worker process, kept between its tasks."""
    return kind(tokenizer_json)
