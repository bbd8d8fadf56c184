"""Fast exact encoding of whole texts with a tokenizer file.

A tokenizer that splits texts at white space encodes each stretch of text
between such splits by itself. Texts are cut at the safe places, each distinct
stretch is encoded once per task, and a document's ids are the joined bytes.
New stretches are encoded as one text, whose ids are cut where as many bytes
are spelled as the stretches have.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Iterable

import numpy as np

#: White space as the tokenizers' own patterns read it (Unicode's White_Space property).
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNITS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: Texts without any of these, and without white space at either end, hold single spaces and line breaks between words only.
_UNEVEN = ("  ", " \n", "\n ", "\n\n", *"\t\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
#: Marks a stretch that has no space before it; no text can hold this character.
_BARE = "\ud800"

#: Encoded stretches that one worker process remembers; the memory is emptied when it is full.
REMEMBERED = 1_000_000
#: Texts whose new stretches are encoded together, and stretches in one call.
TEXTS, TOGETHER = 200, 2000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def vocabulary_size(tokenizer: str) -> int:
    spec = json.loads(tokenizer)
    return 1 + max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])


class UnitEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers.

    ``known`` maps stretches of text to their ids. Its keys leave out the space that
    stands before most stretches.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        model = json.loads(tokenizer)["model"]
        #: Bytes that each id spells, without spaces and line breaks (written as these letters).
        self.spelled = np.zeros(vocabulary_size(tokenizer), np.int64)
        for piece, i in model["vocab"].items():
            piece = piece.removesuffix(model.get("end_of_word_suffix") or "")
            self.spelled[i] = len(piece) - piece.count("\u0120") - piece.count("\u010a")

    def _learn_together(self, keys: list[str]) -> bool:
        """Encode stretches that follow a space or line break as one text; false if its ids can't be told apart."""
        text = "".join([key if key[0] == "\n" else " " + key for key in keys])
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        ends = np.cumsum([len(word.encode()) for word in text.replace("\n", " ").split(" ")[1:]])
        spelled = np.cumsum(self.spelled[ids])
        last = np.searchsorted(spelled, ends)
        if len(ends) != len(keys) or not len(ids) or spelled[-1] != ends[-1] or (spelled[last] != ends).any():
            return False
        data, cuts = ids.tobytes(), (4 * last + 4).tolist()
        self.known.update(zip(keys, [data[a:b] for a, b in zip([0, *cuts], cuts)]))
        return True

    def learn(self, keys: Iterable[str]) -> None:
        usual, others = [], []
        for key in keys:
            (others if key[0] == _BARE or key == "\n" else usual).append(key)
        for at in range(0, len(usual), TOGETHER):
            some = usual[at:at + TOGETHER]
            if not self._learn_together(some):
                others += some
        units = [key[1:] if key[0] == _BARE else key if key[0] == "\n" else " " + key for key in others]
        for key, found in zip(others, self.tokenizer.encode_batch_fast(units, add_special_tokens=False)):
            self.known[key] = struct.pack(f"<{len(found.ids)}I", *found.ids)

    @staticmethod
    def _keys(text: str | None) -> list[str]:
        if not text:
            return []
        if text[0] in " \n" or text[-1] in " \n" or any(x in text for x in _UNEVEN):
            return [_BARE + unit for unit in _UNITS.findall(text)]
        keys = text.replace("\n", " \n").split(" ")
        keys[0] = _BARE + keys[0]
        return keys

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text; a null or empty text has none."""
        found = []
        for at in range(0, len(texts), TEXTS):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            keys = [self._keys(text) for text in texts[at:at + TEXTS]]
            self.learn(set().union(*keys).difference(self.known))
            found += [b"".join(map(self.known.__getitem__, k)) for k in keys]
        return found

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``."""
        return self.encode_all([text])[0]


@functools.cache
def shared_encoder(tokenizer: str) -> UnitEncoder:
    """One encoder for each worker process, kept from task to task.

    Spark runs a task on every core, so the tokenizers' own threads would only wait for each other.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return UnitEncoder(tokenizer)
