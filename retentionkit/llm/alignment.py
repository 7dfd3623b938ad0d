"""Where the tokens of two tokenizers meet in the same text.

Both token sequences spell the same bytes.  The ends of each one's tokens,
counted in bytes, are the keys of a dictionary from end to index.  The keys that
both dictionaries have are the places where the text can be cut for either
tokenizer; in order, they slice both sequences into groups.  The tokens on both
sides of a cut end together and are linked.  Counted over the whole corpus,
links tell which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.columns import bounded_slices, written
from retentionkit.llm.encoding import shared_encoder

#: Counts of so many linked pairs, the most frequent ones, are sent to every executor (under 10 MB).
#: Any other pair is too rare to overload a task.
FREQUENT = 200_000


class TokenBytes:
    """The bytes and lengths of the tokens of a vocabulary."""

    def __init__(self, tokens: dict[int, bytes]):
        self.values = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(value) for value in self.values])

    def spell(self, ids: list[int], text: bytes) -> bool:
        """Whether the tokens are exactly the bytes of `text`."""
        return b"".join(map(self.values.__getitem__, ids)) == text

    def behind_ends(self, ids: np.ndarray) -> dict[int, int]:
        """For each byte offset where a token ends, the index of the next token."""
        return dict(zip(np.cumsum(self.lengths[ids]).tolist(), range(1, len(ids) + 1), strict=True))


def _byte_level(vocabulary: dict[str, int]) -> TokenBytes:
    """Byte-level tokens write a printable byte as its Latin-1 letter and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return TokenBytes({i: bytes(map(byte.__getitem__, token)) for token, i in vocabulary.items()})


@lru_cache(maxsize=1)
def _byte_tokens(tokenizer_file: str) -> TokenBytes:
    from tokenizers import Tokenizer

    return _byte_level(Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True))


@lru_cache(maxsize=1)
def _pieces(model_file: str) -> tuple:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = {
        i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    }
    return model, TokenBytes(pieces)


def common_ends(a: dict[int, int], b: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each end that both have, in order, the indexes behind it."""
    ends = sorted(a.keys() & b.keys())
    return np.array([*map(a.__getitem__, ends)], dtype=np.int64), np.array([*map(b.__getitem__, ends)], dtype=np.int64)


@lru_cache(maxsize=1)
def marked_numbers(n: int) -> list[str]:
    """The decimal numbers below `n`, each followed by a comma, a bar and a semicolon in turn."""
    return [f"{i}{mark}" for i in range(n) for mark in ",|;"]


def grouped(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, numbers: list[str]) -> str:
    """The groups as text: numbers of a group with commas, a bar between the sides, semicolons between groups.

    Every group's a tokens stand before its b tokens, so each token's place is
    its own index and the number of the other side's tokens up to there.
    `numbers` comes from :func:`marked_numbers`.
    """
    marks = np.empty(len(a) + len(b), dtype=np.int64)
    mark_a, mark_b = 3 * a, 3 * b
    mark_a[cuts_a - 1] += 1
    mark_b[cuts_b - 1] += 2
    marks[np.arange(len(a)) + np.repeat(np.append(0, cuts_b[:-1]), np.diff(cuts_a, prepend=0))] = mark_a
    marks[np.arange(len(b)) + np.repeat(cuts_a, np.diff(cuts_b, prepend=0))] = mark_b
    return "".join(map(numbers.__getitem__, marks.tolist()))[:-1]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """The tokens of every whole text under two tokenizers, cut where both can be cut.

    `byte_tokenizer` is a byte-level file for `tokenizers` and encodes a space
    and the text; `piece_model` is one for `sentencepiece`, which puts the space
    there itself.  Strings of special tokens are text like any other.  Returns
    `doc_id`, `n_a`, `n_b` (tokens), `n_groups`, `groups` (as
    ``a1,a2|b1;a3|b2,b3``, numbers of tokens in order), `links` (different pairs
    of linked tokens, a's number in the upper half) and `times` (how often the
    text has each).

    A NULL or empty text, and one that either tokenizer changes, so that its
    tokens spell other bytes, has no tokens: zeros, no links and an empty
    string.  NULL and repeated ids keep their rows.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(byte_tokenizer, keeps_space=True, plain=True)
        bytes_a, (model, bytes_b) = _byte_tokens(byte_tokenizer), _pieces(piece_model)
        numbers = marked_numbers(max(len(bytes_a.values), len(bytes_b.values)))
        for batch in bounded_slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            spaced = pc.binary_join_element_wise(" ", texts, "")
            rows = []
            for text, ids_a, ids_b in zip(
                spaced.cast(pa.binary()).to_pylist(), encoder.encode(spaced), model.encode(texts.to_pylist(), num_threads=1), strict=True
            ):
                a, b = np.frombuffer(ids_a, dtype="<u4").astype(np.int64), np.array(ids_b, dtype=np.int64)
                in_a = a.tolist()
                if text == b" " or not bytes_a.spell(in_a, text) or not bytes_b.spell(ids_b, text):
                    rows.append((0, 0, 0, "", [], []))
                    continue
                cuts_a, cuts_b = common_ends(bytes_a.behind_ends(a), bytes_b.behind_ends(b))
                groups = grouped(a, b, cuts_a, cuts_b, numbers)
                # no token is empty, so one pair ends at each cut
                linked = (a[cuts_a - 1] << 32) + b[cuts_b - 1]
                rows.append((len(a), len(b), len(cuts_a), groups, *np.unique(linked, return_counts=True)))
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """`link`, `n` (how often the corpus has it) and `best`: no other link of the same b token is more frequent."""
    links = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("own")).select(F.col("own.links").alias("link"), "own.times")
    counts = written(links.groupBy("link").agg(F.sum("times").alias("n")), "link_counts")
    token_b = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    # one row for each token of b's vocabulary
    highest = counts.groupBy(token_b.alias("b")).agg(F.max("n").alias("highest"))
    return counts.withColumn("b", token_b).join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """`aligned` with `n_links`, `n_best` and `count_sum` in place of its links.

    `aligned` comes from :func:`align_tokens`, without columns that aren't
    needed, and is written first.  A link's count is how often the whole corpus has it.
    `n_best` are the text's links with the highest count of all that their b
    token has, ties included; `count_sum` adds up the counts of the text's links.
    """
    numbered = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = written(link_counts(numbered), "links")
    frequent = counts.orderBy(F.desc("n"), "link").limit(FREQUENT)
    own = numbered.select("row", F.explode(F.arrays_zip("links", "times")).alias("own")).select(
        "row", F.col("own.links").alias("link"), "own.times"
    )
    known = own.join(F.broadcast(frequent), "link", "left")
    rare = known.where("n IS NULL").select("row", "link", "times").join(counts, "link")
    columns = ["row", "times", "n", "best"]
    scores = known.where("n IS NOT NULL").select(*columns).unionAll(rare.select(*columns)).groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    kept = [c for c in aligned.columns if c not in ("links", "times")]
    return numbered.join(scores, "row", "left").select(
        *kept, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum"))
    )
