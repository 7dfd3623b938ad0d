"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from retentionkit.llm.columns import cut_words
from retentionkit.llm.shingles import string_hashes

# one thread per task: Spark already keeps every core busy
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# a space that no word follows, or a separator that libraries disagree about
_LOOSE_SPACE = r" (?:[\s\pZ\x0b\x{85}]|$)|[\x1c-\x1f\x{85}]"
_ID = np.dtype("<u4")
_TAIL = ".,:;!?*&$#%|"


class WordMemory:
    """Ids of words in flat arrays: some thirty bytes a word, found by the word's hash.

    Entries are numbered in the order in which they were added.
    """

    def __init__(self) -> None:
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.sizes, self.starts, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, _ID)

    @property
    def nbytes(self) -> int:
        return sum(held.nbytes for held in (self._hashes, self._numbers, self.sizes, self.starts, self.ids))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        if not len(self._hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.where(self._hashes[at] == hashes, self._numbers[at], -1)

    def add(self, hashes: np.ndarray, encoded: list[bytes]) -> None:
        """Add new words."""
        order = np.argsort(hashes)
        at = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, at, hashes[order])
        self._numbers = np.insert(self._numbers, at, order + len(self.sizes))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes.astype(np.int32))
        self.ids = np.append(self.ids, np.frombuffer(b"".join(encoded), dtype=_ID))

    def __getitem__(self, entry: int) -> bytes:
        return self.ids[self.starts[entry] :][: self.sizes[entry]].tobytes()


class WordEncoder:
    """Encodes texts with a `tokenizers` file as little-endian 32-bit ids.

    Two kinds of tokenizer can be cut into words without changing the result:
    those that drop white space (`keeps_space=False`), at every space and line
    break, and byte-level ones that attach a space to the word after it
    (`keeps_space=True`), in front of every single space; texts with other
    white space after a space are encoded whole.  Between batches, the ids of
    words take at most `remembered` bytes.  With `plain`, the strings of special
    tokens are text like any other.
    """

    def __init__(self, tokenizer_file: str, keeps_space: bool, plain: bool = False, remembered: int = 32_000_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = plain
        self._keeps_space = keeps_space
        # tokens that begin a word after a space, or end a word
        mark = (lambda t: t.startswith("Ġ")) if keeps_space else (lambda t: t.endswith("</w>"))
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._marks = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._marks[[i for token, i in vocabulary.items() if mark(token)]] = True
        self._remembered, self.memory = remembered, WordMemory()

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=_ID).tobytes() for e in encoded]

    def _encode_letters(self, words: list[str], together: int = 256) -> list[bytes]:
        """Ids of words of letters only, many to a text and parted at the marked tokens."""
        groups = [words[at : at + together] for at in range(0, len(words), together)]
        out = []
        texts = [("" if self._keeps_space else " ").join(group) for group in groups]
        for group, e in zip(groups, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(e.ids, dtype=_ID)
            cuts = 4 * (np.flatnonzero(self._marks[ids]) + (not self._keeps_space))
            edges = [*cuts.tolist(), len(e.ids) * 4] if self._keeps_space else [0, *cuts.tolist()]
            if len(edges) != len(group) + 1:
                out += self._encode(group)
                continue
            data = ids.tobytes()
            out += [data[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return out

    def _learned(self, words: pa.Array) -> list[bytes]:
        """The ids of new words; letters and closing punctuation are encoded apart."""
        cores = pc.utf8_rtrim(words, characters=_TAIL)
        bare = pc.utf8_ltrim(cores, characters=" ") if self._keeps_space else cores
        # the small form of a letter may hold a mark that is none
        plain = pc.and_(pc.utf8_is_alpha(bare), pc.utf8_is_alpha(pc.utf8_lower(bare)))
        plain = pc.and_not(plain, pc.match_substring(bare, "İ"))
        if self._keeps_space:
            plain = pc.and_(plain, pc.starts_with(words, " "))
        parted = pc.and_(plain, pc.not_equal(cores, words))
        found: dict[str, bytes] = {}
        for which, encode in ((pc.and_not(plain, parted), self._encode_letters), (pc.invert(plain), self._encode)):
            chosen = words.filter(which).to_pylist()
            found.update(zip(chosen, encode(chosen), strict=True))
        whole, fronts = words.filter(parted).to_pylist(), cores.filter(parted).to_pylist()
        tails = [word[len(front) :] for word, front in zip(whole, fronts, strict=True)]
        parts = list({*fronts, *tails} - found.keys())
        known = dict(zip(parts, map(self.memory.__getitem__, self._entries(pa.array(parts, pa.string())).tolist()), strict=True))
        known.update(found)
        found.update({word: known[front] + known[tail] for word, front, tail in zip(whole, fronts, tails, strict=True)})
        return list(map(found.__getitem__, words.to_pylist()))

    def _entries(self, words: pa.Array) -> np.ndarray:
        """The entry in memory of each of the distinct `words`, encoding those that are new."""
        hashes = string_hashes(words)
        entries = self.memory.find(hashes)
        new = entries < 0
        if new.any():
            encoded = self._learned(words.filter(pa.array(new)))
            # parts of the new words may be among them
            new = self.memory.find(hashes[new]) < 0, new
            self.memory.add(hashes[new[1]][new[0]], [ids for ids, absent in zip(encoded, new[0].tolist(), strict=True) if absent])
            entries = self.memory.find(hashes)
        return entries

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, four bytes an id; a NULL text has none."""
        texts, whole = pc.fill_null(texts, ""), {}
        if self._keeps_space:
            loose = np.flatnonzero(pc.match_substring_regex(texts, _LOOSE_SPACE).to_numpy(zero_copy_only=False))
            whole = dict(zip(loose.tolist(), texts.take(loose).to_pylist(), strict=True))
            words, at, ends = cut_words(texts)
            firsts = words.take(pa.array(at[ends[:-1]])).dictionary_encode()
            entries = self._entries(pc.binary_join_element_wise(" ", words, ""))[at]
            entries[ends[:-1]] = self._entries(firsts.dictionary)[firsts.indices.to_numpy()]
        else:
            words, at, ends = cut_words(pc.replace_substring(texts, "\n", " "))
            entries = self._entries(words)[at]
        lengths = self.memory.sizes[entries]
        upto = np.append(0, np.cumsum(lengths, dtype=np.int64))
        ids = self.memory.ids[np.repeat(self.memory.starts[entries] - upto[:-1], lengths) + np.arange(upto[-1])]
        edges = upto[ends].tolist()
        out = [ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        for i, encoded in zip(whole, self._encode(list(whole.values())), strict=True):
            out[i] = encoded
        if self.memory.nbytes > self._remembered:
            self.memory = WordMemory()
        return out


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str, keeps_space: bool, plain: bool = False) -> WordEncoder:
    """The encoder of this worker process, whose words stay known from task to task."""
    return WordEncoder(tokenizer_file, keeps_space, plain)
