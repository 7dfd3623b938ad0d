"""Token alignment, spelling variants, similarity sketches and repetitive test items against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retentionkit.llm import alignment, columns, decontamination, encoding, language, near_copies, queries, spelling
from tests.llm.test_matching import _near_copies, _shingles


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


# --- near copies -------------------------------------------------------------------


@pytest.mark.parametrize(("n", "block"), [(2, 1000), (2, 5), (5, 3)])
def test_near_copies_equal_all_pairs(docs, words, n, block, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SETS", block)  # groups of several blocks, too
    monkeypatch.setattr(near_copies, "HUBS", 1)
    texts = [*_near_copies(words), None, "", " \n", "A b", "a  B", "c"]
    sets = [_shingles(t, n) for t in texts]
    linked = [[j for j, b in enumerate(sets) if i == j or (a and 100 * len(a & b) >= 80 * len(a | b))] for i, a in enumerate(sets)]
    component = list(range(len(sets)))
    for _ in sets:
        component = [min(component[j] for j in own) for own in linked]
    rows = near_copies.near_copies(docs(texts), n, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)
    }


def test_near_copies_of_odd_rows(docs, words):
    text = words(1, 50)
    rows = near_copies.near_copies(docs([(None, text), (5, text), (7, text), (7, "else"), (8, "else")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True),
        (5, 5, True),
        (7, 5, False),
        (7, 7, True),
        (8, 7, False),
    ]
    assert near_copies.near_copies(docs([])).count() == 0


def test_sketches_are_full_and_estimate_the_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 1 << 63, 800, dtype=np.uint64), rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    held = near_copies.sketches([np.append(shared, own[:100]), np.append(shared, own[100:]), shared[:1]])
    assert (held < np.iinfo(np.uint64).max).all()
    assert abs((held[0] == held[1]).mean() - 0.8) < 0.08


def test_shared_keys_connect_sets_as_their_bands_do():
    rng = np.random.default_rng(2)
    bands = rng.integers(0, 1 << 62, (60, near_copies.BANDS))
    bands[1:40, 0] = bands[0, 0]  # a frequent band
    bands[40:50, 5:] = bands[40, 5:]
    bands[50, 7] = bands[45, 3]
    ids = np.append(rng.permutation(59), 0) - 20  # one set occurs twice
    ids[59], bands[59] = ids[3], bands[3]
    keys, owners = near_copies.shared_keys(ids, bands)
    assert len(keys) == len(np.unique(bands)) + 49 + 3  # each of 49 sets follows one of three
    expected, found = ([{i} for i in range(-20, 39)] for _ in range(2))
    all_bands = bands.ravel(), np.repeat(ids, near_copies.BANDS)
    for groups, pairs in ((expected, all_bands), (found, (keys, owners))):
        by_key = {}
        for key, owner in zip(*pairs, strict=True):
            by_key.setdefault(int(key), set()).add(int(owner))
        for together in by_key.values():
            met = [g for g in groups if g & together]
            groups[:] = [g for g in groups if not g & together] + [set().union(*met)]
    assert sorted(map(sorted, found)) == sorted(map(sorted, expected))


def test_bands_are_shuffled_once(spark, docs, words):
    sketched = columns.written(near_copies._sketched(docs([words(1, 50), words(1, 50) + " more", "else"]), 2), "sketches")
    edges = near_copies._candidates(sketched)
    assert edges._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert edges.distinct().count() == 1


def test_only_texts_to_compare_are_joined(spark):
    rows = spark.range(-5000, 5000).withColumn("text", F.lit("x"))
    kept = columns.matching(rows, spark.range(-5000, 5000, 100), "id")
    assert kept.columns == ["id", "text"]
    found = [row.id for row in kept.collect()]
    assert set(range(-5000, 5000, 100)) <= set(found) and len(found) == len(set(found)) < 110


# --- spelling ------------------------------------------------------------------------


def _edits(word: str, letters: str) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    shorter = {a + b[1:] for a, b in cut if b}
    return (shorter | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}) - {word}


def test_spelling_variants_equal_all_edits(docs, monkeypatch):
    monkeypatch.setattr(spelling, "ROTATIONS", 7)
    rng, letters = random.Random(4), "abé"
    common = ["".join(rng.choices(letters, k=rng.randint(3, 6))) for _ in range(40)]
    texts = [" ".join(rng.choices(common, [3**-k for k in range(40)], k=300)) + f" {rng.choice(common)}A,Bé-aab" for _ in range(20)]
    texts += [None, "", "123 ...", "a" * 3000, "a" * 3000, "a" * 3001]
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 1}
    near = {w: [v for v in (_edits(w, letters) if len(w) < 99 else ["a" * (6001 - len(w))]) if v in counts] for w in counts}
    best = {w: min(own, key=lambda v: (-counts[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in best.items() if counts[v] >= 4 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    rows = spelling.spelling_variants(docs(texts), shortest=3, fewest=1, ratio=4).collect()
    assert {tuple(r) for r in rows} == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert any(root(w) != form[w] for w in form)
    assert spelling.spelling_variants(docs([None, "", "1"])).count() == 0


# --- token alignment -----------------------------------------------------------------


def test_tokens_meet_where_both_end(docs, odd_texts):
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json")), alignment._pieces(_tokenizer("piece_bpe_32k.model"))[0]
    a.encode_special_tokens = True
    texts = [*odd_texts, "Plain words, some unwordly ones.", "a <|endoftext|> b</s>", "Plain words again", "▁ is no space"]
    aligned = alignment.align_tokens(docs(texts), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    found = {r.doc_id: r for r in alignment.score_links(aligned).collect()}
    links, per_text = Counter(), {}
    for i, text in enumerate(texts):
        row = found[i]
        if not text or "▁" in text:
            assert (row.n_a, row.n_b, row.n_groups, row.groups, row.n_links, row.n_best, row.count_sum) == (0, 0, 0, "", 0, 0, 0)
            continue
        groups = [tuple([int(i) for i in side.split(",")] for side in group.split("|")) for group in row.groups.split(";")]
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        assert ([i for g in groups for i in g[0]], [i for g in groups for i in g[1]]) == (ids_a, ids_b)
        assert (row.n_a, row.n_b, row.n_groups) == (len(ids_a), len(ids_b), len(groups))
        spelled = [(a.decode(g[0]), b.decode(g[1])) for g in groups if text.isascii()]
        assert all(x.strip() == y.strip() for x, y in spelled)
        per_text[i] = [(x[-1], y[-1]) for x, y in groups]
        links.update(per_text[i])
    highest = {y: max(n for (_, z), n in links.items() if z == y) for _, y in links}
    for i, own in per_text.items():
        best = sum(links[link] == highest[link[1]] for link in own)
        assert (found[i].n_links, found[i].n_best, found[i].count_sum) == (len(own), best, sum(map(links.__getitem__, own)))


def test_aligned_documents_keep_the_digest_of_their_groups(spark, odd):
    rows = queries.aligned_tokens(spark, odd).collect()
    assert len(rows) == queries.table(spark, odd, "documents").count()
    assert all((r.groups_sha256 == "") == (r.n_a == 0) and len(r.groups_sha256) in (0, 64) for r in rows)
    assert hashlib.sha256(b"").hexdigest() not in {r.groups_sha256 for r in rows}


# --- memory --------------------------------------------------------------------------


def test_known_words_take_bounded_memory(words):
    bounded = encoding.WordEncoder(_tokenizer("word_bpe_49k.json"), keeps_space=False, remembered=100_000)
    whole = encoding.WordEncoder(_tokenizer("word_bpe_49k.json"), keeps_space=False)
    for seed in range(12):
        texts = pa.array([words(seed, 1500), words(0, 50)])
        assert bounded.encode(texts) == whole.encode(texts)
        assert bounded.memory.nbytes <= 100_000
    assert whole.memory.nbytes > 100_000


def test_letters_of_long_texts_are_counted_in_slices(odd_texts, monkeypatch):
    texts = [(t or "")[:300] for t in odd_texts]
    whole = language.letter_counts(texts)
    for size in (1, 2, 3, 100):
        monkeypatch.setattr(language, "SLICE", size)
        assert (language.letter_counts(texts) == whole).all()


# --- leaks ----------------------------------------------------------------------------


def test_repetitive_items_are_found(docs, words, spark):
    items = {"word": "again " * 100, "phrase": "one two three four " * 20, "plain": words(5, 40)}
    rows = spark.createDataFrame(list(items.items()), "item_id string, text string")
    texts = [f"{words(seed, 700)} {items[name]} {words(seed + 500, 700)}" for seed, name in enumerate(list(items) * 30)]
    texts += [words(900 + seed, 800) for seed in range(20)]
    leaks = decontamination.find_leaks(docs(texts), rows).collect()
    expected = {
        (i, name) for i, text in enumerate(texts) for name, item in items.items() if len(_shingles(item, 5) & _shingles(text, 5)) >= 0.8 * len(_shingles(item, 5))
    }
    assert {(r.doc_id, r.item_id) for r in leaks} == expected and len(expected) >= 90
