"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, four bytes an id.

    Reads a byte-level BPE file of the ``tokenizers`` library and gives that
    library's ids; none are added, and special tokens that a text spells
    out get their own ids.  Merging is left to ``tiktoken``, which
    takes a third of the time; ids in such a vocabulary follow the merge order.
    Texts whose runs of blanks are too long for it are left to ``tokenizers``.
    """

    def __init__(self, path: str):
        import tiktoken

        self._path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols, special = _byte_symbols(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self._encode = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                                         special_tokens=special).encode

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as bytes; a null text has none."""
        try:
            ids = self._encode(text or "", allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            ids = Tokenizer.from_file(self._path).encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per file and Python worker."""
    return TokenEncoder(path)
