"""Token ids of texts, remembering the words already encoded."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

from sparkworks.llm.common import held

#: Bytes that always start a new token after an ASCII letter.
MARKS = b".,!?;:*$%&#|()"
#: Memory for words already encoded, in bytes per process, and what an entry takes besides its text and ids.
REMEMBERED = 96 << 20
ENTRY = 180
#: Longer words are not kept.
KEPT_WORD = 64


class WordEncoder(dict):
    """Ids of a word-level BPE tokenizer that drops case and white space.

    No token of such a tokenizer spans white space, so a text's ids are those of
    its words in turn, and each distinct word is encoded once: this dict keeps them
    as little-endian 32-bit values, up to a fixed size. The tokenizer's special tokens
    are found in the text as it is, before its case is dropped.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")
        self.held = 0

    @staticmethod
    def of(path: str) -> "WordEncoder":
        """The encoder of this process, kept between the tasks that encode."""
        return held(path, lambda: WordEncoder(path))

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        for text in texts:
            if self.held > REMEMBERED:
                self.clear()
                self.held = 0
            if self.special.search(text):
                self.tokenizer.encode_special_tokens = False
                yield self.ids(text)
            else:
                self.tokenizer.encode_special_tokens = True
                yield b"".join(map(self.__getitem__, text.lower().split()))

    def ids(self, text: bytes) -> bytes:
        return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(MARKS)
        if core.isalpha():  # ASCII letters: one token run, no normalizing
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(core.decode())]).tobytes()
            if len(core) < len(word):
                self.keep(core, ids)
                ids += self[word[len(core):]]
        else:
            ids = self.ids(word)
        self.keep(word, ids)
        return ids

    def keep(self, word: bytes, ids: bytes) -> None:
        if len(word) <= KEPT_WORD:
            self[word] = ids
            self.held += ENTRY + len(word) + len(ids)
