"""Near copies, leaks and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from retentionkit.llm import decontamination, fingerprints, jaccard


def _shingles(text: str | None, n: int) -> set:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _near_copies(words) -> list[str]:
    """Made-up groups of texts with a few words changed, small ones included."""
    rng, texts = random.Random(9), []
    for seed, size in enumerate([3, 5, 8, 11, 12, 14, 19, 25, 40, 90, 160, 400] * 2):
        base = words(seed, size).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 40))):
                copy[rng.randrange(size)] = "changed"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_components_equal_all_pairs(docs, words, n, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 5)  # groups of several blocks, too
    texts = [*_near_copies(words), None, "", " \n", "A b", "a  B", "c"]
    sets = [_shingles(t, n) for t in texts]
    linked = [[j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= percent * len(a | b)] for i, a in enumerate(sets)]
    component = list(range(len(sets)))
    for _ in sets:
        component = [min([component[i], *(component[j] for j in own)]) for i, own in enumerate(linked)]
    rows = jaccard.jaccard_components(docs(texts), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == {
        i: (len(s), component[i], len(linked[i])) for i, s in enumerate(sets)
    }


def test_near_copies_without_or_with_repeated_ids(docs, words):
    text = words(1, 50)
    rows = jaccard.jaccard_components(docs([(None, text), (5, text), (7, text), (7, "else"), (8, "else")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (5, 5), (7, 5), (7, 7), (8, 7)]
    assert jaccard.jaccard_components(docs([])).count() == 0
    assert sorted(r.doc_id for r in jaccard.one_of_each(docs([text, text, None, None, "x"])).collect()) == [0, 2, 3, 4]


def test_one_row_of_each_group_stays_where_ids_repeat(docs, words):
    text, other = words(1, 50), words(2, 50)
    rows = docs([(5, text), (7, text), (7, other), (8, other), (5, text), (9, None), (9, None), (None, text)])
    kept = jaccard.one_of_each(rows)
    assert kept.columns == rows.columns
    expected = [(5, text), (7, other), (9, None), (9, None), (None, text)]
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, docs(expected).select("doc_id", "text").collect()))


def test_leaks_in_long_documents(docs, words, spark):
    items = [words(100 + i, n) for i, n in enumerate([4, 5, 9, 17, 40, 130])]
    table = spark.createDataFrame([*enumerate(items), (6, None), (7, ""), (1, items[1])], "item_id long, text string")
    long = words(7, 6000).split()
    texts = [" ".join([*long[: 900 * i], item.upper(), *long[900 * i :]]) for i, item in enumerate(items)]
    half = " ".join([*long[:50], *items[5].split()[:60], *long[50:]])
    texts += [" ".join(long), half, None, "", items[0], texts[2]]
    expected = set()
    for i, text in enumerate(texts):
        held = _shingles(text, 5)
        for k, item in enumerate(items):
            own = _shingles(item, 5)
            if 100 * len(own & held) >= 80 * len(own):
                expected.add((i, k))
    assert {(1, 1), (5, 5), (10, 0), (11, 2)} <= expected
    found = decontamination.find_leaks(docs(texts), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)
    clean = decontamination.without_leaks(docs(texts), table)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {i for i, _ in expected}
    assert decontamination.find_leaks(docs(texts), table.limit(0)).count() == 0
    assert decontamination.find_leaks(docs([]), table).count() == 0


def test_fingerprints_of_edited_texts(docs, odd_texts, words):
    texts = [*odd_texts, *(words(i, 30 * i) for i in range(30))]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        r = rows[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, other = fingerprints.chunk_set(text), fingerprints.chunk_set(following)
        assert r.fingerprint == fingerprints.as_string(own)
        assert fingerprints.from_string(r.edited_fingerprint).tolist() == fingerprints.chunk_set(edited).tolist()
        assert r.near_next == fingerprints.containment(own, other)
    assert rows[4].fingerprint == rows[5].fingerprint and rows[11].near_next == 1
    assert fingerprints.fingerprint_documents(docs([])).count() == 0
    repeated = fingerprints.fingerprint_documents(docs([(1, "a"), (1, "b"), (None, "c"), (None, None)]))
    assert sorted(r.n_chars for r in repeated.collect()) == [0, 1, 1, 1]


def test_chunks_move_with_the_text(words):
    text = words(3, 2000)
    shifted = fingerprints.chunk_set("Some words in front. " + text)
    assert fingerprints.containment(fingerprints.chunk_set(text), shifted) > 0.97
    assert fingerprints.containment(fingerprints.chunk_set(words(4, 2000)), shifted) < 0.02
