"""The corpus operators against brute force, round trips and planted cases, odd rows included."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dialmerge.llm import contamination, language, licenses, mixing, neighbours, pseudonyms, quality, records, simhash, toxicity

RNG = random.Random(5)
WORDS = {"en": "the of and to house river thing with water they".split(), "de": "der die und zu haus fluss ding mit wasser sie".split()}


def prose(lang, n):
    return " ".join(RNG.choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(lang, 30), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    rows += [(60, None, "en"), (61, "", None), (62, "12 34 !", "de"), (63, rows[0][1], "en"), (63, rows[0][1], "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("mine"))


def test_languages_are_told_apart(docs):
    profiles = language.fit_profiles(docs.where("doc_id < 40"), "text", "lang", "doc_id")
    found = {r.doc_id: (r.lang_pred, r.lang) for r in language.identify_language(docs, profiles).collect()}
    assert all(found[i][0] == found[i][1] for i in range(60))
    assert all(found[i][0] == "und" for i in (60, 61, 62))
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}
    assert language.fit_profiles(docs.limit(0), "text", "lang", "doc_id") == {}


def test_classifiers_learn_their_labels(spark):
    # made-up labels: repeated junk is bad text, and one invented insult marks toxic text
    rows = [(i, prose("en", 40) if i % 3 else "zq " * 40, int(i % 3 > 0)) for i in range(300)]
    texts = spark.createDataFrame(rows + [(300, None, 1)], "doc_id long, text string, label int")
    model = quality.fit_quality(texts, texts, "text", "label", "doc_id")
    found = quality.score_quality(texts.where("text is not null"), model)
    assert found.where((F.col("score") >= 0.5).cast("int") != F.col("label")).count() == 0
    insults = ["blarghead", "bl4rghead", "blаrghead"]
    rows = [(i, f"{prose('en', 15)} {insults[i % 3] if i % 2 else 'friend'} {prose('en', 15)}", i % 2) for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, texts, "text", "label", "doc_id"))
    assert found.where((F.col("score") >= 0.5).cast("int") != F.col("label")).count() == 0
    empty = toxicity.fit_toxicity(texts.limit(0), texts.limit(0), "text", "label", "doc_id")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(texts.limit(3), empty).collect())


def test_links_connect_what_all_pairs_connect(spark):
    prints = {0}
    for _ in range(60):
        base = RNG.choice([*prints, RNG.getrandbits(64)])
        prints.add(base ^ sum({1 << RNG.randrange(64) for _ in range(RNG.randint(1, 4))}))
    prints = sorted(prints)

    def components(links):
        root = {p: p for p in prints}
        for a, b in links:
            old, new = root[a], root[b]
            root = {p: new if r == old else r for p, r in root.items()}
        return {frozenset(p for p in prints if root[p] == r) for r in root.values()}

    signed = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp long")
    found = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.close_fingerprints(signed).collect()]
    close = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    assert components(found) == components(close)


def test_copies_share_a_component(docs):
    found = {r.doc_id: (r.fp, r.component) for r in simhash.near_duplicates(docs, "doc_id").collect()}
    assert found[63] == found[0] and found[63][1] == 0
    assert found[60] == found[61] == (0, 60)
    assert simhash.near_duplicates(docs.limit(0), "doc_id").count() == 0


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((300, 16)).astype("float32")
    vectors[10:40] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), "vec_id", "embedding", 5).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q in range(0, 300, 20):
        best = sorted((round(-scores[q, i], 9), i) for i in range(300) if i != q)[:5]
        hits += len({i for _, i in best} & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 15 * 5 and hits >= 0.9 * 75


def test_records_return_the_tokenizers_ids(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(
        ["a  b", " x\n\n y ", "tab\t\tend ", "naïve 😀 text", "<|endoftext|>", "end <|endoftext|> begin",
         "a  <|endoftext|>\n b<|endoftext|>c <|endoftext|>", "word " * 3000], 100)], "doc_id long, text string")
    index = records.write_records(docs.select("doc_id", "text").unionByName(odd), str(tmp_path / "records"), path)
    plain, at = Tokenizer.from_file(path), 0
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").unionByName(odd).collect()}
    for r in records.read_records(index).orderBy("start").collect():
        ids = plain.encode(texts[r.doc_id], add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens) == (at, len(ids)) and bytes(r.ids) == np.array(ids, "<u4").tobytes()
        at += len(ids)
    name = index.first()["file"]
    with open(name.removeprefix("file:"), "r+b") as file:
        file.seek(13)
        file.write(b"\xff\xff")
    with pytest.raises(Exception, match="checksum"):
        records.read_records(index).collect()


def test_pseudonyms_keep_format_and_link_values(spark):
    # made-up personal data; the second card number fails its check digit
    text = "Card 4111 1111 1111 1111, born 1980-02-29, mail ann.lee7@example.com, host 10.0.0.255; 4111 1111 1111 1112"
    frame = spark.createDataFrame([(1, text), (2, "again 4111 1111 1111 1111"), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymize(frame, "secret").collect()}
    card = found[2].removeprefix("again ")
    digits = [int(c) for c in card.replace(" ", "")][::-1]
    assert sum(digits[::2]) % 10 == -sum(d * 2 - 9 * (d > 4) for d in digits[1::2]) % 10
    assert card in found[1] and card != "4111 1111 1111 1111" and found[1].endswith("4111 1111 1111 1112")
    assert not any(v in found[1] for v in ("1980-02-29", "ann.lee7", "10.0.0.255")) and "@example.com" in found[1]
    assert (found[3], found[4]) == (None, "")
    moved = spark.range(600).select(pseudonyms.permute(F.col("id"), F.lit(20), F.lit(30), "k", "t").alias("n"))
    assert moved.distinct().count() == 600 and moved.agg(F.max("n")).first()[0] == 599


def test_values_beside_other_digits_are_replaced(spark):
    # made-up cards and phones; the last two lines hold none
    texts = ["4111 1111 1111 1111 12/25", "4111111111111111 123", "555-123-4567 555-987-6543", "no. 12 4111 1111 1111 1111 7",
             "4111 1111 1111 1111 555-123-4567", "4111-1111-1111-1111 12/25/1980 x", "3782 822463 10005 1234",
             "4111 1111 1111 1112 12", "1990 1991 1992 1993 1994 1995"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in pseudonyms.pseudonymize(frame, "secret").orderBy("doc_id").collect()]
    clear = ["4111 1111 1111 1111", "4111111111111111", "555-123-4567", "4111 1111 1111 1111", "4111 1111 1111 1111",
             "4111-1111-1111-1111", "3782 822463 10005"]
    assert not any(value in text for value, text in zip(clear, found)) and found[7:] == texts[7:]
    assert "987-6543" not in found[2] and "123-4567" not in found[4] and "12/25/1980" not in found[5]
    assert found[0].endswith(" 12/25") and found[1].endswith(" 123") and found[3].startswith("no. 12 ") and found[3].endswith(" 7")
    assert all(len(a) == len(b) for a, b in zip(texts, found))


def test_changed_passages_are_found_and_clean_text_is_not(spark):
    vocabulary = [f"w{i}" for i in range(400)]
    item = RNG.choices(vocabulary, k=40)
    changed = [w if i % 8 != 5 else "other" for i, w in enumerate(item)]
    texts = [" ".join([*RNG.choices(vocabulary, k=50), *part, *RNG.choices(vocabulary, k=50)]) for part in (item, changed, [])]
    frame = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, None), (10, "too short")], "item_id long, text string")
    found = {r.doc_id: r.overlaps for r in contamination.find_overlaps(frame, bench).collect()}
    assert [(o.item, o.first_word, o.n_words) for o in found[0]] == [(7, 50, 40)]
    assert found[1][0].item == 7 and not found[2] and not found[3] and not found[4]
    assert not any(r.overlaps for r in contamination.find_overlaps(frame, bench.limit(0)).collect())


def test_notices_are_found_inside_long_texts(spark):
    notice = licenses.NOTICES[4][1]
    texts = [prose("en", 500) + " " + notice + " " + prose("en", 500), prose("en", 900), None, "", "Released under the MIT License"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(frame, "doc_id").collect()} == {(0, "MIT"), (4, "MIT")}


def test_mix_meets_targets(spark):
    rows = [(i, [None, "a", "b", "c"][min(3, i % 7)], RNG.randint(0, 60)) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(frame, "doc_id", "source", "size", mixing.cycling_weights(frame, "source"))
    by_source = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                            F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert abs(sum(r.target for r in by_source) - sum(s for *_, s in rows)) < 1e-6
    for r in by_source:
        assert abs(r.taken - r.target) <= 60 and r.target <= 3 * r.size + 1e-6 and r.most <= 3
    again = mixing.mix_sources(frame.repartition(7), "doc_id", "source", "size", mixing.cycling_weights(frame, "source"))
    assert again.select("doc_id", "copies").exceptAll(mixed.select("doc_id", "copies")).count() == 0
    assert mixing.mix_sources(frame.limit(0), "doc_id", "source", "size", mixing.cycling_weights(frame, "source")).count() == 0
