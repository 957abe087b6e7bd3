"""Token ids of a byte-level merge vocabulary for whole texts, from those of their distinct words."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from tiffin.llm.chunks import ChunkTokens

# Byte-level vocabularies spell a byte that is no visible Latin-1 character as the next free one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_FREE = (chr(n) for n in range(256, 512))
BYTE_SIGNS = [chr(b) if b in _VISIBLE else next(_FREE) for b in range(256)]

_LETTER, _STOP, _SIGN, _AFTER_SPACE = np.zeros((4, 256), bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[[44, 46]] = True
_SIGN[33:127] = True
# First bytes of characters that are never white space.
_AFTER_SPACE[[*range(33, 127), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


class BytePieces:
    """Ids by a `tokenizers` file that splits texts into words with the space before them, numbers, signs and white space."""

    def __init__(self, path: str, plain_specials: bool):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        if any(any(map(str.isspace, t.content)) for t in self.tokenizer.get_added_tokens_decoder().values()):
            raise ValueError(f"{path} has added tokens that hold white space, where texts are cut")
        self.model = self.tokenizer.model
        self.chunks = ChunkTokens(self._tokenized)

    def _tokenized(self, chunks: list[str]) -> list[list[int]]:
        """Words of letters alone go straight to the merge model; all other chunks through the whole tokenizer."""
        out: list[list[int]] = [[]] * len(chunks)
        rest = []
        for i, chunk in enumerate(chunks):
            if chunk.removeprefix(" ").isalpha():
                out[i] = [t.id for t in self.model.tokenize("".join(map(BYTE_SIGNS.__getitem__, chunk.encode())))]
            else:
                rest.append(i)
        found = self.tokenizer.encode_batch_fast([chunks[i] for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, found):
            out[i] = encoding.ids
        return out

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Bytes before which a text can be cut.

        No token crosses from a letter to a comma or full stop, into a space before a word, or over a line break
        between two signs.
        """
        cuts = np.zeros(len(data), bool)
        if len(data) > 2:
            before, here, after = data[:-2], data[1:-1], data[2:]
            cuts[1:] = _LETTER[data[:-1]] & _STOP[data[1:]]
            cuts[:-1] |= (data[:-1] == 32) & _AFTER_SPACE[data[1:]]
            lines = (here == 10) & _SIGN[before] & _SIGN[after]
            cuts[1:-1] |= lines
            cuts[2:] |= lines
        return cuts

    def of_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and each text's bounds in them."""
        return self.chunks.of_texts(data, offsets, self.cuts(data))

    def spelled(self) -> list[bytes]:
        """The bytes of every id."""
        byte = {sign: bytes([b]) for b, sign in enumerate(BYTE_SIGNS)}
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        names = (self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size()))
        return [added[i] if i in added else b"".join(map(byte.__getitem__, name or "")) for i, name in enumerate(names)]


@lru_cache(maxsize=4)
def byte_pieces(path: str, plain_specials: bool = False) -> BytePieces:
    """The encoder of a worker. With ``plain_specials`` the strings of special tokens in a text are ordinary text."""
    return BytePieces(path, plain_specials)
