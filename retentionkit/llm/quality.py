"""Document quality by co-training two views of a page.

One classifier sees the text's content, hashed groups of three bytes.  The
other sees the page's metadata: its source, language and size and the shape of
its layout.  In each round both label the unlabelled documents they are sure
about, and each hands those to the other as training rows.  Their calibrated
log-odds are then combined into one score for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.columns import bounded_slices
from retentionkit.llm.shingles import word_hashes

CONTENT, BUCKETS = 2048, 32
_KINDS = np.zeros((4, 256), dtype=np.float32)
for _row, _characters in enumerate([range(65, 91), range(48, 58), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)], [10]]):
    _KINDS[_row, list(_characters)] = 1


def content_view(texts: pa.Array) -> np.ndarray:
    """Logarithmic counts of hashed byte triples, each row scaled to length one."""
    rows = np.zeros((len(texts), CONTENT), dtype=np.float32)
    for row, text in zip(rows, texts.to_pylist(), strict=True):
        code = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
        triples = (code[:-2] * np.uint32(0x9E3779B1)) ^ (code[1:-1] * np.uint32(0x85EBCA77)) ^ (code[2:] * np.uint32(0xC2B2AE3D))
        row += np.bincount((triples * np.uint32(0x27D4EB2F) >> np.uint32(21)).astype(np.int64), minlength=CONTENT)
    rows = np.log1p(rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def page_view(texts: pa.Array, langs: list, sources: list) -> np.ndarray:
    """Layout figures of each text, then its language and source in hashed columns."""
    words, ends = word_hashes(texts)
    rows = np.zeros((len(texts), 9 + 2 * BUCKETS), dtype=np.float32)
    for i, (row, text) in enumerate(zip(rows, texts.to_pylist(), strict=True)):
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        own = words[ends[i] : ends[i + 1]]
        capitals, digits, signs, lines = _KINDS @ np.bincount(data, minlength=256) / max(1, len(data))
        distinct = len(np.unique(own)) / max(1, len(own))
        again = float((own[1:] == own[:-1]).mean()) if len(own) > 1 else 0.0
        row[:9] = np.log1p(len(data)) / 10, np.log1p(len(own)) / 10, 10 * capitals, 10 * digits, 10 * signs, 10 * lines, distinct, again, 1
        row[9 + crc32(str(langs[i]).encode()) % BUCKETS] = 0.3
        row[9 + BUCKETS + crc32(str(sources[i]).encode()) % BUCKETS] = 0.3
    return rows


def _fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression that counts both classes alike; the last weight is the constant."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())).astype(np.float32)
    weights, speed, scale = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    for i in range(1, rounds + 1):
        slope = rows.T @ (share * (_chance(rows @ weights) - labels)) + decay * weights
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights = weights - 0.1 * (speed / (1 - 0.9**i)) / (np.sqrt(scale / (1 - 0.99**i)) + 1e-7)
    return weights


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """For each view, the weights and the slope and constant that calibrate its log-odds."""

    weights: tuple[np.ndarray, np.ndarray]
    calibration: tuple[np.ndarray, np.ndarray]

    def odds(self, views: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Calibrated log-odds of good quality under each view."""
        return [
            (view @ w[:-1] + w[-1]) * c[0] + c[1] for view, w, c in zip(views, self.weights, self.calibration, strict=True)
        ]


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = 4, sure: float = 0.95) -> QualityModel | None:
    """Train on rows labelled 0, 1 or -1 (unlabelled); None unless both classes occur.

    Each round, a view passes on at most a quarter of the pool in each class.
    Every fifth labelled row is kept for the calibration.
    """
    known = np.flatnonzero(labels >= 0)
    if len(set(labels[known].tolist())) < 2:
        return None
    tuning = known[::5] if len(set(labels[known[::5]].tolist())) == 2 else known
    training = np.setdiff1d(known, tuning) if len(tuning) < len(known) else known
    if len(set(labels[training].tolist())) < 2:
        training = known
    pool = np.flatnonzero(labels < 0)
    taught = [np.full(len(labels), -1.0, np.float32) for _ in views]
    for own in taught:
        own[training] = labels[training]
    for step in range(rounds):
        weights = [_fit(view[own >= 0], own[own >= 0]) for view, own in zip(views, taught, strict=True)]
        if not len(pool) or step == rounds - 1:
            break
        for view, w, other in ((views[0], weights[0], taught[1]), (views[1], weights[1], taught[0])):
            chance = _chance(view[pool] @ w[:-1] + w[-1])
            order = np.argsort(chance, kind="stable")
            most = len(pool) // 4
            low, high = order[:most], order[len(order) - most :]
            other[pool[low[chance[low] < 1 - sure]]] = 0
            other[pool[high[chance[high] > sure]]] = 1
    calibration = []
    for view, w in zip(views, weights, strict=True):
        odds = (view[tuning] @ w[:-1] + w[-1])[:, None].astype(np.float32)
        calibration.append(_fit(odds, labels[tuning].astype(np.float32), decay=1e-2))
    return QualityModel(tuple(weights), tuple(calibration))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(batch.column("text"), "")
    return content_view(texts), page_view(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist())


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        yield from (batch.slice(at, 512) for at in range(0, len(batch), 512))


def train(docs: DataFrame, labels: DataFrame, labelled: int = 4000, pool: int = 4000) -> QualityModel | None:
    """Learn from about `labelled` documents with a label and `pool` documents without one.

    Both are drawn by a hash of their ids, or taken whole if there are fewer;
    rows without an id are left out.  `labels` has a `doc_id` and a `quality` of
    0 or 1; of repeated labels the lowest counts.  Only the features of the
    sample reach the driver.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().join(known, "doc_id", "left")
    total, n_known = ids.agg(F.count("*"), F.count("label")).first()
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11)  # from 0 to 2 ** 53
    most = [int(min(1.0, size / max(1, n)) * (1 << 53)) for size, n in ((labelled, n_known), (pool, total - n_known))]
    drawn = ids.where(place < F.when(F.col("label").isNotNull(), most[0]).otherwise(most[1]))
    # as many ids as both bounds together
    rows = docs.join(F.broadcast(drawn), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            packed = [pa.array([row.astype(np.float16).tobytes() for row in view]) for view in _views(batch)]
            yield pa.RecordBatch.from_arrays([pc.fill_null(batch.column("label"), -1), *packed], ["label", "content", "page"])

    rows = rows.select("text", "lang", "source", "label").mapInArrow(features, "label int, content binary, page binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: bytes(r.content))
    views = tuple(
        np.stack([np.frombuffer(r[name], dtype=np.float16) for r in rows]).astype(np.float32) for name in ("content", "page")
    )
    return co_train(views, np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """Quality of every document: `doc_id`, `content_score`, `page_score`, `quality` and `keep`.

    All scores are chances of good quality from 0 to 1; `quality` combines the
    log-odds of both views, and `keep` says whether it is at least `least`.
    NULL and empty texts score 0, and everything else 0.5 if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in _slices(batches):
            odds = model.odds(_views(batch)) if model else [np.zeros(len(batch))] * 2
            filled = pc.fill_null(pc.greater(pc.binary_length(batch.column("text")), 0), False).to_numpy(zero_copy_only=False)
            content, page, both = (np.where(filled, _chance(o), 0.0).astype(float) for o in (*odds, (odds[0] + odds[1]) / 2))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(content), pa.array(page), pa.array(both), pa.array(both >= least)],
                ["doc_id", "content_score", "page_score", "quality", "keep"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "lang", "source").mapInArrow(
        score, f"doc_id {kind}, content_score double, page_score double, quality double, keep boolean"
    )
