"""Token counts of whole texts under a piece vocabulary, computed by merging arrays.

The vocabulary is a byte-fallback BPE model in sentencepiece's format.  Texts
are cut where no piece can cross -- in front of a run of spaces and around
line breaks -- and every distinct cut piece of a batch becomes one row of a
ragged array of symbols.  In each step every row merges all occurrences of its
best-ranked pair at once; rows without a mergeable pair leave the array, and
their surviving symbols are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from retentionkit.llm.columns import bounded_slices, distinct_words

SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
_CUTS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceCounter:
    """Counts the pieces a sentencepiece BPE model cuts texts into."""

    def __init__(self, model_file: str, remembered: int = 400_000):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        kept = rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        if model.trainer_spec.model_type != 2 or not kept:
            raise ValueError("only BPE models that keep texts as they are, after a first space, can be counted here")
        if not model.trainer_spec.byte_fallback or any(p.type == 4 for p in model.pieces):
            raise ValueError("the model must spell unknown characters in bytes and hold no user-defined pieces")
        pieces = {p.piece: p.score for p in model.pieces if p.type == 1}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("pieces of this model cross the cuts between words")
        ids = {piece: i for i, piece in enumerate(sorted({*pieces, *"".join(pieces)}))}
        letters = sorted(ord(p) for p in ids if len(p) == 1)
        self._letters = np.array(letters)
        self._letter_ids = np.array([ids[chr(c)] for c in letters])
        # the best score comes first; equal scores keep one rank
        ranks = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = {}
        for piece, score in pieces.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * len(ids) + right] = (ranks[score], ids[piece])
        self._n_ids = len(ids)
        self._pairs = np.array(sorted(pairs))
        self._ranks = np.array([pairs[k][0] for k in self._pairs.tolist()])
        self._merged = np.array([pairs[k][1] for k in self._pairs.tolist()])
        self._cost = np.ones(len(ids) + 1, dtype=np.int64)
        for piece, i in ids.items():
            if piece not in pieces:
                self._cost[i] = len(piece.encode())
        self._remembered, self._counts = remembered, {}

    def count_words(self, words: list[str]) -> np.ndarray:
        """Pieces of each word, all words merged together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self._letters, code), len(self._letters) - 1)
        known = self._letters[at] == code
        symbols = np.where(known, self._letter_ids[at], -1)
        # characters outside the vocabulary never merge and are spelled in bytes
        spelled = np.where(known, 0, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        row = np.repeat(np.arange(len(words)), lengths)
        counts = np.bincount(row, weights=spelled, minlength=len(words)).astype(np.int64)
        while len(symbols):
            left, right = symbols[:-1], symbols[1:]
            pair = np.where((row[:-1] == row[1:]) & (left >= 0) & (right >= 0), left * self._n_ids + right, -1)
            at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
            rank = np.append(np.where(self._pairs[at] == pair, self._ranks[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(row))))
            done = best == NO_RANK
            if done.any():
                ended, ended_row = symbols[done], row[done]
                counts += np.bincount(
                    ended_row, weights=np.where(ended >= 0, self._cost[ended], 0), minlength=len(words)
                ).astype(np.int64)
            hits = np.flatnonzero((rank == best) & ~done)
            if len(hits):
                # of overlapping occurrences (aaa) every second one merges, from the left
                first = np.append(True, np.diff(hits) != 1)
                run_start = np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
                hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
                symbols[hits] = self._merged[at[hits]]
                done[hits + 1] = True
            symbols, row = symbols[~done], row[~done]
        return counts

    def _known(self, words: list[str]) -> np.ndarray:
        """Pieces of each word; its own cut pieces are counted if the word is new."""
        counts = self._counts
        new = [word for word in words if word not in counts]
        if len(counts) + len(new) > self._remembered:
            counts.clear()
            new = words
        if new:
            cut = [_CUTS.findall(word) for word in new]
            parts = list({part for own in cut for part in own})
            found = dict(zip(parts, self.count_words(parts).tolist(), strict=True))
            counts.update((word, sum(map(found.__getitem__, own))) for word, own in zip(new, cut, strict=True))
        return np.fromiter(map(counts.__getitem__, words), np.int64, len(words))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Pieces of each text; a NULL text has none."""
        texts = pc.fill_null(texts, "")
        # single spaces begin a word each; longer runs belong together
        runs = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.match_substring(texts, SPACE)))
        runs = np.flatnonzero(runs.to_numpy(zero_copy_only=False))
        words, at, ends = distinct_words(texts)
        upto = np.append(0, np.cumsum(self._known([SPACE + word for word in words])[at]))
        counts = np.diff(upto[ends])
        counts[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
        cut = [_CUTS.findall(SPACE + t.replace(" ", SPACE)) for t in texts.take(runs).to_pylist()]
        parts = list({part for own in cut for part in own})
        found = dict(zip(parts, self._known(parts).tolist(), strict=True))
        counts[runs] = [sum(map(found.__getitem__, own)) for own in cut]
        return counts


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_tokens`, `over_limit` (more than `limit` tokens) of every document.

    `model_file` must be readable on the executors.  NULL and empty texts have
    no bytes and no tokens.  Rows are counted one by one, so repeated ids and
    NULL ids keep their rows; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_file)
        for batch in bounded_slices(batches, "text", 4_000_000):
            n = counter.count(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
