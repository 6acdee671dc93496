"""Byte-level tokenizers over whole texts, with the ids of words remembered.

A tokenizer of this kind first cuts a text into words and never joins tokens
across a cut. A space followed by a character that isn't white space always begins a
new word, so texts can be cut there, and each distinct piece needs encoding
only once per worker.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED = 500_000
"""Entries in each table a worker keeps; a table that grows past that starts anew."""

TEXTS = 1024
"""Texts to encode in one go: each word is looked up once for all of them."""

_SPACES = re.compile(r" (?:\s|$)")
_CUT = re.compile(r" (?=\S)")


def read_tokenizer(folder: str | None, name: str) -> str:
    """The tokenizer file `name` in `folder` (default: $TOKENIZER_DIR), as text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenizer_digest(spec: str) -> str:
    return hashlib.sha256(spec.encode()).hexdigest()


def _cuts_at_spaces(spec: str) -> bool:
    """Whether the tokenizer cuts words as this module expects."""
    t = json.loads(spec)
    pre = t.get("pre_tokenizer") or {}
    added = t.get("added_tokens") or []
    return (t.get("normalizer") is None and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space") and t["model"]["type"] == "BPE"
            and not any(" " in a["content"] or a["lstrip"] or a["rstrip"] or a["single_word"] for a in added))


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level token.

    Visible Latin-1 characters stand for themselves, those from U+0100 onwards for the other bytes in ascending order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class LetterWords:
    """Token ids of words of Latin letters that each follow a space.

    The cut into words leaves such a word whole, so it goes straight to the tokenizer's model, which takes a
    third of the time that a text of such words takes.
    """

    _letters = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        # Added tokens are found before a text is cut into words, so one of letters may lie inside a word.
        self.usable = not any(self._letters.fullmatch(t.content) for t in tokenizer.get_added_tokens_decoder().values())

    def among(self, words: Iterable[str]) -> list[str]:
        return list(filter(self._letters.fullmatch, words)) if self.usable else []

    def ids(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """The ids of all words, one word after the other, and where each word ends in them."""
        space = self.characters[32]
        written = "".join([" " + w for w in words]).encode().decode("latin-1").translate(self.characters).split(space)
        ids, ends = [], []
        for word in written[1:]:
            ids += [t.id for t in self.model.tokenize(space + word)]
            ends.append(len(ids))
        return ids, np.array(ends, np.int64)


class Encoder:
    """Token ids of texts as packed little-endian numbers of 2 or 4 bytes.

    With `special_as_text`, the strings of special tokens are encoded like any other text.
    """

    def __init__(self, spec: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = special_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.by_word = _cuts_at_spaces(spec)
        self.letter_words = LetterWords(self.tokenizer)
        self.bases: dict[str, bytes] = {}  # words that follow a space, without the punctuation after them
        self.tails: dict[str, bytes] = {}  # that punctuation
        # Added tokens are found before a text is cut into words, so their characters stay where they are.
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.punctuation = "".join(set(punctuation) - set(added))
        # In a byte-level vocabulary each character of a token stands for one byte; added tokens are plain text.
        self.lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.lengths[i] = len(token.content.encode())

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode words that each follow a space."""
        letters = self.letter_words.among(words)
        ids, ends = self.letter_words.ids(letters)
        self._remember(letters, np.array(ids, self.dtype), ends)
        others = list(words.difference(letters))
        for start in range(0, len(others), 4096):  # many in one go, the ids cut by their bytes
            some = [" " + w for w in others[start:start + 4096]]
            ids = np.frombuffer(self._whole(["".join(some)])[0], dtype=self.dtype)
            ends = np.cumsum([len(w.encode()) for w in some])
            self._remember(others[start:start + 4096], ids, np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1)

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        packed, last = ids.tobytes(), 0
        for word, end in zip(words, (ends * self.dtype.itemsize).tolist()):
            self.bases[word] = packed[last:end]
            last = end

    def after_spaces(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each with a space before it. None begins with white space."""
        for table in (self.bases, self.tails):
            if len(table) > REMEMBERED:
                table.clear()
        found = list(map(self.bases.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        bases = []
        for i in missing:
            base = words[i].rstrip(self.punctuation)
            # Letters and the punctuation after them are always separate tokens.
            bases.append(base if base and base[-1].isalpha() else words[i])
        self._learn({base for base in bases if base not in self.bases})
        tails = [words[i][len(base):] for i, base in zip(missing, bases)]
        new = list({tail for tail in tails if tail not in self.tails})
        self.tails.update(zip(new, self._whole(new)))
        for i, base, tail in zip(missing, bases, tails):
            found[i] = self.bases[base] + self.tails[tail] if tail else self.bases[base]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as the tokenizer gives them without adding special tokens."""
        if not self.by_word or not texts:
            return self._whole(texts)
        if any(map(_SPACES.search, texts)):
            split = pa.array(map(_CUT.split, texts), pa.list_(pa.large_string()))
        else:  # the same, but faster
            split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        heads = self._whole(pc.list_element(split, 0).to_pylist())
        later = pc.list_slice(split, 1, return_fixed_size_list=False)
        words = later.flatten().dictionary_encode()
        ids = pa.array(self.after_spaces(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        # The ids of all words now follow each other; a text has those from its second word to its last.
        packed = memoryview(ids.buffers()[2] or b"")
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.cumsum(pc.list_value_length(later).to_numpy())].tolist()
        return [head + packed[i:j] for head, i, j in zip(heads, [0, *ends], ends)]


_encoders: dict[str, Encoder] = {}


def encoder(spec: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it lasts as long as the worker."""
    key = tokenizer_digest(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(spec)
    return _encoders[key]
