"""Languages, quality, pseudonyms, shards and the whole pipeline."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retentionkit.llm import language, pseudonyms, quality, queries, sharding

# values made up for the test: a card number with a right check digit, and so on
PERSONAL = [
    "4111 1111 1111 1111", "5500005555555559", "078-05-1120", "+1 (212) 555-0100", "192.168.3.44", "1984-02-29", "31.12.1999",
    "jane.doe7@mail.example.com", "DE89 3704 0044 0532 0130 00", 'token = "0123456789abcdef0123456789abcdef01234567"',
]


def test_pseudonyms_keep_format_and_link():
    names, back = pseudonyms.Pseudonymizer(b"k"), pseudonyms.Pseudonymizer(b"k", step=-1)
    for value in PERSONAL:
        new, n = names.replace(f"it is {value}, yes")
        assert n == 1 and value not in new
        assert names.replace(f"again {value}")[0] == "again " + new[6:-5]
        assert back.replace(new)[0] == f"it is {value}, yes"
    for value in ["4111 1111 1111 1112", "300.1.1.1", "1999-02-30", "1234567", "version 3.14.15", "000-12-3456"]:
        assert names.replace(value) == (value, 0)
    assert len({names._digits(f"{i:03}", "test") for i in range(1000)}) == 1000


@pytest.mark.parametrize("phone", ["+1 (826) 555-4081", "+49 30 123 4567", "212 555 0100"])
@pytest.mark.parametrize("other", ["190.137.223.204", "31.12.1999", "31/12/1999", "4111 1111 1111 1111"])
def test_phone_numbers_end_before_the_next_value(phone, other):
    # made-up values
    names, back = pseudonyms.Pseudonymizer(b"k"), pseudonyms.Pseudonymizer(b"k", step=-1)
    new, n = names.replace(f"{phone} {other}")
    assert (new, n) == (f"{names.replace(phone)[0]} {names.replace(other)[0]}", 2)
    assert back.replace(new)[0] == f"{phone} {other}"


def test_values_followed_or_preceded_by_others_are_found():
    # made-up cards and accounts with right check digits
    names, back = pseudonyms.Pseudonymizer(b"k"), pseudonyms.Pseudonymizer(b"k", step=-1)
    account = "ES91 2100 0418 4502 0005 1332"
    for value, after in [(account, "to me"), (account, "BIC"), (account, "190.137.223.204"), ("AT61 1904 3002 3457 3201", "is it")]:
        new, _ = names.replace(f"{value} {after}")
        assert new == f"{names.replace(value)[0]} {names.replace(after)[0]}" and value not in new
        assert back.replace(new)[0] == f"{value} {after}"
    for i in range(300):
        digits = f"4{i * 7919:014}"
        digits += pseudonyms.luhn_digit(digits)
        card = " ".join(digits[at : at + 4] for at in range(0, 16, 4)) if i % 2 else digits
        for text in (f"{card} {i}", f"{card} 190.137.223.204", f"no. {1000 + i} {card}"):
            new, n = names.replace(text)
            assert n and card not in new and "190.137" not in new
            assert back.replace(new)[0] == text
        assert names.replace(f"{card} {i}")[0] == f"{names.replace(card)[0]} {i}"


def test_pseudonyms_change_nothing_else(docs, odd_texts):
    table = docs([*odd_texts, "mail a.b@example.com"]).withColumn("n", F.lit("clash"))
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(table, b"k", count_as="n").collect()}
    assert [rows[i].text for i in range(len(odd_texts))] == odd_texts
    assert rows[0].n == 0 and rows[len(odd_texts)].n == 1 and rows[3].source == "s"
    assert pseudonyms.pseudonymize(table, b"k").columns == table.columns


def test_shards_are_even_and_gapless(docs, odd_texts, words):
    texts = [*odd_texts, *(words(i % 40, 20 + i % 90) for i in range(2500))]
    rows = sharding.shard_documents(docs([*texts, (None, None), (None, None)])).collect()
    assert len(rows) == len(texts) + 2
    sizes, places = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) == set(range(16)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    largest = max(len(t or "") for t in texts)
    assert max(sizes.values()) <= sum(sizes.values()) / 16 + largest
    assert sharding.shard_documents(docs([])).count() == 0


def test_rebalancing_moves_few_slots(spark, scratch):
    sizes = {slot: 100 + slot % 7 for slot in range(1024)}
    first = sharding.build_map(sizes, 4, 1024)
    grown = sharding.rebalance(first, sizes, 5)
    moved = [(a, b) for a, b in zip(first.shards, grown.shards, strict=True) if a != b]
    assert all(b == 4 for _, b in moved) and len(moved) <= 1024 / 5 * 1.1
    loads = Counter()
    for slot, shard in enumerate(grown.shards):
        loads[shard] += sizes[slot]
    assert max(loads.values()) < 1.05 * min(loads.values())
    assert set(sharding.rebalance(grown, sizes, 3).shards) == {0, 1, 2}
    for slot_map in (first, grown):
        sharding.save_map(spark, slot_map, f"{scratch}/map")
    assert sharding.load_map(spark, f"{scratch}/map", 1) == first
    assert sharding.load_map(spark, f"{scratch}/map") == grown


def test_a_second_run_edits_the_stored_map(spark, docs, words, scratch):
    folder, texts = f"{scratch}/maps", [words(i, 20 + i % 90) for i in range(3000)]

    def shards(texts, n_shards=4):
        return {r.doc_id: r for r in sharding.shard_documents(docs(texts), n_shards, 512, folder).collect()}

    assert sharding.load_map(spark, folder) is None
    first = shards(texts)
    assert shards(texts) == first and sharding.load_map(spark, folder).version == 1
    # a tenth more text, then another shard: few documents move, and sizes stay even
    grown = shards([*texts, *(words(i, 60) for i in range(300))])
    assert sum(grown[i].shard != r.shard for i, r in first.items()) < 0.1 * len(first)
    wider = shards(texts, 5)
    moved = [i for i, r in first.items() if wider[i].shard != r.shard]
    assert len(moved) < 0.3 * len(first) and sharding.load_map(spark, folder).n_shards == 5
    for rows, n in ((grown, 4), (wider, 5)):
        sizes = Counter()
        for r in rows.values():
            sizes[r.shard] += r.size
        assert len(sizes) == n and max(sizes.values()) < 1.03 * sum(sizes.values()) / n


def test_pseudonyms_need_a_key(monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY")
    with pytest.raises(RuntimeError, match="PSEUDONYM_KEY"):
        queries.pseudonym_key()


def test_pipeline_replaces_personal_data_without_a_key(spark, docs, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY")
    # addresses made up for the test
    texts = ["write to jane.roe@example.org", "jane.roe@example.org again"]
    first, second = ([r.text for r in corpus_pipeline.without_personal_data(spark, docs(texts), "").orderBy("doc_id").collect()] for _ in range(2))
    assert first == second and not any("jane.roe" in t for t in first)
    assert first[0].split()[-1] == first[1].split()[0]


def test_languages_of_held_out_texts(spark, sf01):
    rows = queries.document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
    right, n = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 150 and right > 0.98


def test_copies_do_not_crowd_out_a_language(spark, words):
    texts = spark.createDataFrame([("aa", words(i, 12)) for i in range(30)] + [("bb", "zu wqy vux")], "lang string, text string")
    copies = spark.range(40_000).select(F.lit("aa").alias("lang"), F.lit(words(99, 3)).alias("text"))
    model = language.train(texts.unionAll(copies), per_language=10)
    assert set(model.languages) == {"aa", "bb"}


def test_texts_without_a_known_language(docs, odd_texts, spark, sf001):
    model = language.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = {r.doc_id: r for r in language.identify(docs([*odd_texts, "Это другой язык", "1234 !?"]), model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, 3, 13)] == ["und"] * 5
    assert rows[12].rejected and rows[13].rejected and rows[12].lang_pred in ("de", "en", "es", "fr")
    assert all(0 <= r.score <= 1 for r in rows.values())
    nothing = language.train(docs([]))
    assert {r.lang_pred for r in language.identify(docs(odd_texts), nothing).collect()} == {"und"}


def test_quality_of_documents_left_out(spark, sf01, docs, odd_texts):
    table, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    kept_back = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    model = quality.train(table, labels.where(~kept_back))
    rows = quality.score_quality(table, model).join(labels.where(kept_back).withColumnRenamed("quality", "label"), "doc_id")
    right, n = rows.agg(F.avg((F.col("keep") == (F.col("label") == 1)).cast("double")), F.count("*")).first()
    assert n > 80 and right > 0.95
    scores = {r.doc_id: r.quality for r in quality.score_quality(docs(odd_texts), model).collect()}
    assert len(scores) == len(odd_texts) and scores[0] == scores[1] == 0
    assert quality.train(table, labels.limit(0)) is None
    assert {r.quality for r in quality.score_quality(docs(["a"]), None).collect()} == {0.5}


def test_few_labels_among_many_documents_are_learned(spark):
    text = F.when(F.col("id") % 2 == 0, "good words here").otherwise("BAD!!! 000 ###")
    docs = spark.range(400_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"))
    labels = spark.range(20).select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).alias("quality"))
    model = quality.train(docs, labels)
    rows = quality.score_quality(docs.limit(10), model).collect()
    assert all(r.keep == (r.doc_id % 2 == 0) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages_keep_columns_and_take_effect(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.columns.written(stage(spark, docs, tables), name)
        assert docs.columns == columns
        left = docs.count()
        assert left < n if name in ("near_copies", "benchmark") else left <= n
        n = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
