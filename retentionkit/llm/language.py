"""Language identification by the nearest centroid.

A text becomes a TF-IDF vector over hashed groups of one to three letters,
scaled to length one.  Each language is described by several centroids, found
by clustering its training vectors, and a text takes the language of the
centroid with the greatest cosine.  Texts that are farther from every centroid
of their language than nearly all of its training texts are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.columns import bounded_slices

FEATURES = 1 << 13
UNKNOWN = "und"
#: Letters of a text that are counted at a time.
SLICE = 100_000


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter and a space if not."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], dtype=np.uint64)


def letter_counts(texts: list[str]) -> np.ndarray:
    """One row per text: counts of its hashed groups of one, two and three letters.

    Words are lower-cased and set apart by one space; characters that are not
    letters separate words.
    """
    counts = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, text in zip(counts, texts, strict=True):
        text, before = f" {text.lower()} ", np.zeros(0, dtype=np.uint64)
        for at in range(0, len(text), SLICE):
            code = _letters()[np.frombuffer(text[at : at + SLICE].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
            code = np.append(before, code)
            space = code == 32
            code = code[~(space & np.append(False, space[:-1]))]
            one = code * np.uint64(0x9E3779B97F4A7C15)
            two = (one[:-1] ^ (one[1:] >> np.uint64(7))) * np.uint64(0xC2B2AE3D27D4EB4F)
            three = (two[:-1] ^ (one[2:] >> np.uint64(11))) * np.uint64(0x165667B19E3779F9)
            # groups within the letters carried over were counted with the slice before
            groups = np.concatenate([one[len(before) :], two[max(0, len(before) - 1) :], three]) >> np.uint64(51)
            row += np.bincount(groups.astype(np.int64), minlength=FEATURES)
            before = code[-2:]
    return counts


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of length one, the language of each, and the least cosine a language accepts."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least: tuple[float, ...]

    def vectors(self, texts: list[str]) -> np.ndarray:
        return _unit(np.log1p(letter_counts(texts)) * self.weights)

    def nearest(self, texts: list[str]) -> tuple[list[int], np.ndarray]:
        """The number of the nearest centroid (-1: there is none) and its cosine, for each text."""
        if not self.languages:
            return [-1] * len(texts), np.zeros(len(texts))
        cosines = self.vectors(texts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best.tolist(), np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most `k` centroids by spherical k-means, started from far-apart rows."""
    centers = vectors[:1]
    while len(centers) < min(k, len(vectors)):
        centers = np.vstack([centers, vectors[(vectors @ centers.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centers.T).argmax(axis=1)
        centers = _unit(np.stack([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)]))
    return centers


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each language, and how many of them hold each feature."""
    sums: dict[str, np.ndarray] = {}
    for batch in bounded_slices(batches, "text"):
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            held = letter_counts(part.column("text").to_pylist()) > 0
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            for lang in set(langs.tolist()):
                own = held[langs == lang]
                sums[lang] = sums.get(lang, 0) + np.append(own.sum(axis=0), len(own))
    yield from _rows(sums)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, held in zip(batch.column("lang").to_pylist(), batch.column("held").to_pylist(), strict=True):
            sums[lang] = sums.get(lang, 0) + np.frombuffer(held, dtype=np.int64)
    yield from _rows(sums)


def _rows(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for lang, held in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang], "held": [held.astype(np.int64).tobytes()]})


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            logs = np.log1p(letter_counts(part.column("text").to_pylist())).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([row.tobytes() for row in logs])], ["lang", "held"])


def train(labelled: DataFrame, per_language: int = 400, clusters: int = 4, margin: float = 0.25) -> LanguageModel:
    """Learn from rows with a `text` and a `lang`; rows lacking either are left out.

    Document frequencies come from all rows.  The centroids are clustered on a
    sample of about `per_language` different texts of each language, drawn by a
    hash of the text, or on all if there are fewer; copies count once.  A
    language accepts cosines of at least `margin` times the lowest in its sample.
    """
    rows = labelled.select("lang", "text").where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    kinds = "lang string, held binary"
    # summed in two steps: the driver gets as many rows as the second has tasks, for each language
    sums: dict[str, np.ndarray] = {}
    for r in rows.mapInArrow(_frequencies, kinds).repartition(16).mapInArrow(_add_up, kinds).collect():
        sums[r.lang] = sums.get(r.lang, 0) + np.frombuffer(r.held, dtype=np.int64)
    held = sum(sums.values()) if sums else np.zeros(FEATURES + 1)
    weights = (np.log((1 + held[-1]) / (1 + held[:-1])) + 1).astype(np.float32)

    drawn = F.lit(False)
    place = F.shiftrightunsigned(F.xxhash64("text"), 11)  # from 0 to 2 ** 53
    for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect():
        # an estimate somewhat too high must not thin out a small language
        share = 1.0 if r.texts <= 1.2 * per_language else per_language / r.texts
        drawn = drawn | ((F.col("lang") == r.lang) & (place < int(share * (1 << 53))))
    sample: dict[str, set[bytes]] = {}
    for r in rows.where(drawn).distinct().mapInArrow(_sampled, kinds).collect():
        sample.setdefault(r.lang, set()).add(bytes(r.held))
    centroids, languages, least = [np.zeros((0, FEATURES), np.float32)], [], []
    for lang in sorted(sample):
        logs = np.stack([np.frombuffer(row, dtype=np.float16) for row in sorted(sample[lang])]).astype(np.float32)
        vectors = _unit(logs * weights)
        centers = _cluster(vectors, clusters)
        centroids.append(centers)
        languages += [lang] * len(centers)
        least += [margin * float((vectors @ centers.T).max(axis=1).min())] * len(centers)
    return LanguageModel(weights, np.vstack(centroids), tuple(languages), tuple(least))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id`, `lang_pred`, `score` and `rejected` for every document.

    `score` is the cosine to the nearest centroid, from 0 to 1.  A NULL text or
    one without a letter is `und`, scores 0 and is rejected; so is every text
    if the model has learned no language.  Other rejected texts keep the
    nearest language in `lang_pred`.  Only the text decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in bounded_slices(batches, "text"):
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                langs, scores, rejected = [], [], []
                readable = part.column("readable").to_pylist()
                best, cosines = model.nearest([t if ok else "" for t, ok in zip(part.column("text").to_pylist(), readable, strict=True)])
                for ok, i, cosine in zip(readable, best, cosines.tolist(), strict=True):
                    known = ok and i >= 0
                    langs.append(model.languages[i] if known else UNKNOWN)
                    scores.append(cosine if known else 0.0)
                    rejected.append(not known or cosine < model.least[i])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(langs), pa.array(scores), pa.array(rejected)],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", has_letter(F.col("text")).alias("readable"))
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs` that the model does not reject, all columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield part.filter(pa.array([not r for r in _rejected(shared.value, part.column("text").to_pylist())], pa.bool_()))

    return docs.where(has_letter(F.col("text"))).mapInArrow(kept, docs.schema)


def _rejected(model: LanguageModel, texts: list[str]) -> list[bool]:
    """For texts with a letter: whether they are too far from the language nearest to them."""
    best, cosines = model.nearest(texts)
    return [i < 0 or cosine < model.least[i] for i, cosine in zip(best, cosines.tolist(), strict=True)]
