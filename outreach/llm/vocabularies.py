"""Tokenizer files: reading them once on the driver and using them inside tasks.

Executors never open the files: their content (one to two megabytes, whatever the corpus) is
sent along with the tasks.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Characters next to which a space may belong to a longer run of white space.
_PLAIN = r"[^\s\u180e]"
_SPACE_BETWEEN_WORDS = re.compile(f"(?<={_PLAIN}) (?={_PLAIN})")
_OTHER_CONTROLS = b"\t\v\f\r\x1c\x1d\x1e\x1f"
#: How white space beyond ASCII begins in UTF-8.
_WIDE_SPACES = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe1\xa0\x8e", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")


#: Words that are encoded as one text.
WORDS_AT_ONCE = 1000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in `folder`, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def split_at_spaces(text: bytes) -> list[bytes]:
    """The text cut before every single space between two words; the spaces are left out.

    Byte-level pre-tokenizers start a new unit at such a space in any context, so the parts
    can be encoded one by one. Longer runs of white space stay inside a part.
    """
    if (b"  " in text or b" \n" in text or b"\n " in text or text[:1] == b" " or text[-1:] == b" "
            or len(text.translate(None, _OTHER_CONTROLS)) < len(text) or any(s in text for s in _WIDE_SPACES)):
        return [p.encode() for p in _SPACE_BETWEEN_WORDS.split(text.decode())]
    return text.split(b" ")


class WordEncoder:
    """Encodes texts with a byte-level tokenizer of the `tokenizers` library, each distinct word once.

    Token ids are kept per word as little-endian 32-bit integers. The words of two generations
    of about `limit` words are remembered, which bounds a worker's memory: words that come
    again move to the newer one, the rest are forgotten and encoded anew if needed.
    """

    def __init__(self, content: bytes, limit: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content.decode())
        #: Whether an id's token begins with a space.
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self.limit = limit
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def _words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word with a space before it.

        Many words are encoded as one text, as a text of its own costs more than a word. Its ids are cut
        at tokens that begin with a space. If a word holds a space itself, each is encoded on its own.
        """
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at:at + WORDS_AT_ONCE]
            joined = b" " + b" ".join(part)
            ids = self._encode([joined])[0] if joined.count(b" ") == len(part) else b""
            starts = np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")])
            if len(starts) == len(part):
                ends = [*(4 * starts).tolist(), len(ids)]
                yield from map(ids.__getitem__, map(slice, ends[:-1], ends[1:]))
            else:
                yield from self._encode([b" " + w for w in part])

    def ids(self, texts: Sequence[bytes | None]) -> list[bytes]:
        """Each text's ids; NULL and empty texts have none."""
        parts = [split_at_spaces(t) if t else [b""] for t in texts]
        firsts = self._encode([p[0] for p in parts])
        if len(self.known) > self.limit:
            self.older, self.known = self.known, {}
        unseen = set()
        for words in parts:
            unseen.update(words[1:])
        unseen.difference_update(self.known)
        again = unseen.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        unseen = list(unseen - again)
        self.known.update(zip(unseen, self._words(unseen), strict=True))
        find = self.known.__getitem__
        return [first + b"".join(map(find, words[1:])) for first, words in zip(firsts, parts, strict=True)]


@lru_cache(maxsize=1)
def word_encoder(content: bytes) -> WordEncoder:
    """The worker's encoder for a tokenizer, kept with its known words from task to task."""
    return WordEncoder(content)
