"""Token counts, packing and packed sequences against the tokenizers themselves."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retentionkit.llm import packing, queries, sequences
from retentionkit.llm.encoding import WordEncoder
from retentionkit.llm.token_counts import PieceCounter, token_counts

MODEL = queries.tokenizer("piece_bpe_32k.model") if "TOKENIZER_DIR" in os.environ else ""


def _mixtures(n: int) -> list[str]:
    rng = random.Random(5)
    parts = ["a", "th", "The", " ", "  ", "\n", "\t", "é", "漢字", "🙂", "aaaa", "▁", "<s>", "<|endoftext|>", "'s", "0", "..", "\x1c", "İ", "́"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n)]


def test_piece_counts_equal_the_library():
    import sentencepiece

    texts = [*_mixtures(3000), "a" * 3000, " " * 500, "=-" * 900]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert PieceCounter(MODEL).count(pa.array(texts)).tolist() == [len(ids) for ids in library.encode(texts)]


def test_counts_keep_every_row(docs, odd_texts):
    rows = token_counts(docs([*odd_texts, (None, "b"), (3, "repeated id")]), MODEL, limit=2000).collect()
    assert len(rows) == len(odd_texts) + 2
    by_id = {r.doc_id: r for r in rows if r.doc_id != 3}
    assert (by_id[0].n_bytes, by_id[0].n_tokens, by_id[1].n_tokens) == (0, 0, 0)
    assert by_id[9].over_limit and not by_id[4].over_limit
    assert token_counts(docs([]), MODEL).count() == 0


@pytest.mark.parametrize(("file", "keeps_space"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_word_by_word_ids_equal_the_library(file, keeps_space):
    texts = _mixtures(3000)
    plain = Tokenizer.from_file(queries.tokenizer(file)).encode_batch(texts, add_special_tokens=False)
    encoder = WordEncoder(queries.tokenizer(file), keeps_space, remembered=500)
    got = [ids for at in range(0, 3000, 300) for ids in encoder.encode(pa.array(texts[at : at + 300]))]
    assert got == [np.array(e.ids, dtype="<u4").tobytes() for e in plain]


def test_planned_bins_hold_everything_without_gaps():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.randint(1, 30)
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 60)))
        ranks, bins = defaultdict(list), defaultdict(list)
        for length, first, n, first_bin, offset in packing.plan_bins(counts, capacity):
            ranks[length] += range(first, first + n)
            for i in range(n):
                bins[first_bin + i].append((offset, length))
        assert {k: len(v) for k, v in ranks.items()} == counts
        assert all(v == list(range(len(v))) for v in ranks.values())
        for places in bins.values():
            places.sort()
            assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
            assert sum(n for _, n in places) <= capacity


def test_packed_pieces_cover_each_document(docs, odd_texts):
    file = queries.tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs([*odd_texts, (None, "b")]), file, capacity=64).collect()
    tokenizer, places, pieces = Tokenizer.from_file(file), defaultdict(list), defaultdict(dict)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id][r.piece] = r
    for doc_id, text in enumerate(odd_texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert len(pieces[doc_id]) == -(-len(ids) // 64)
        for k, r in pieces[doc_id].items():
            part = ids[64 * k : 64 * k + 64]
            assert (r.start, r.length, r.ids_crc32) == (64 * k, len(part), zlib.crc32(part.tobytes()))
    for own in places.values():
        own.sort()
        assert [at for at, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert own[-1][0] + own[-1][1] <= 64
    assert packing.pack_documents(docs([]), file).count() == 0


def test_matrices_give_back_every_document(docs, odd_texts, scratch, spark):
    file = queries.tokenizer("byte_bpe_50k.json")
    table = docs(odd_texts)
    sequences.write_matrices(sequences.packed_sequences(table, file, end_id=50256, capacity=64, window=500), f"{scratch}/m")
    rows = spark.read.parquet(f"{scratch}/m").collect()
    ids = sequences.as_matrix(pa.array([bytes(r.input_ids) for r in rows]))
    positions = sequences.as_matrix(pa.array([bytes(r.position_ids) for r in rows]))
    assert ids.shape == positions.shape == (len(rows), 64)
    found = defaultdict(dict)
    for r, row, at in zip(rows, ids, positions, strict=True):
        for i, doc_id in enumerate(r.doc_ids):
            a, b = r.cu_seqlens[i], r.cu_seqlens[i + 1]
            found[doc_id][r.starts[i]] = row[a:b]
            assert at[a:b].tolist() == list(range(b - a))
        assert (row[r.cu_seqlens[-1] :] == 50256).all()
    tokenizer = Tokenizer.from_file(file)
    for doc_id, text in enumerate(odd_texts):
        whole = np.concatenate([found[doc_id][k] for k in sorted(found[doc_id])]).tolist()
        assert whole[-1] == 50256 and tokenizer.decode(whole[:-1]) == (text or "")
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_best_fit_takes_the_tightest_gap():
    assert [sorted(own) for own in sequences.best_fit_decreasing([6, 5, 4, 3, 2], 10)] == [[0, 2], [1, 3, 4]]
