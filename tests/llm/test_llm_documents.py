"""Operators on documents against plain readings of their rules, on rows made up for the tests."""

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelsight.llm import components, decontamination
from reelsight.llm.components import connected_components
from reelsight.llm.context_tree import block_grams, codes_of, gram_scores, group_of, pack_grams, score_texts
from reelsight.llm.decontamination import contaminated_documents
from reelsight.llm.language import identify_languages, train_languages
from reelsight.llm.near_duplicates import BANDS, LEAST_ESTIMATE, MINIMA, near_duplicates
from reelsight.llm.neighbours import nearest_neighbours
from reelsight.llm.pseudonyms import pseudonymized
from reelsight.llm.sharding import shard_by_bytes
from reelsight.llm.textbytes import RangeHasher
from reelsight.llm.toxicity import document_terms, mine_lexicon, score_toxicity, train_toxicity

ODD = [None, "", " \n", "!!", "one"]


def sentences(seed, n, words=40, syllables=("ka", "to", "mi", "re", "su", "no", "li", "pa")):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(syllables, k=3)) for _ in range(words)) for _ in range(n)]


def test_near_duplicates_equal_brute_force(documents):
    texts = ODD + sentences(1, 30)
    draw = random.Random(2)
    for text in texts[5:15]:
        for _ in range(4):
            words = text.split()
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += texts[5:8] * 3
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    names = list(range(len(texts)))
    for a, b in itertools.combinations(names, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((names[a], names[b]))
            names = [low if name == high else name for name in names]
    found = {row.doc_id: row for row in near_duplicates(documents(texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == names
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert near_duplicates(documents(texts).limit(0)).count() == 0


def test_signatures_keep_pairs_at_the_threshold():
    n = BANDS * MINIMA
    lost = sum(math.comb(n, equal) * 0.75 ** equal * 0.25 ** (n - equal) for equal in range(n) if equal < LEAST_ESTIMATE * n)
    assert lost < 1e-6


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (7, 7), (None, 1)], "a bigint, b bigint")
    found = dict(map(tuple, connected_components(links).collect()))
    assert all(found.get(i, 0) == 0 for i in range(41)) and found[91] == 90


def test_benchmark_passages_are_found_with_replaced_words(spark, documents):
    passage, other, *clean = sentences(3, 12)
    words = passage.split()
    words[7] = words[18] = words[29] = "replaced"
    texts = [f"{clean[0]} {passage.upper()}! {clean[1]}", " ".join(words), passage[:30], *clean, *ODD]
    benchmark = spark.createDataFrame([(5, passage), (6, passage), (7, other), (8, None), (9, "one")],
                                      "item_id bigint, text string")
    found = {row.doc_id: (row.item_id, row.matched_words) for row in
             contaminated_documents(documents(texts), benchmark).collect()}
    assert found == {0: (5, 40), 1: (5, 37)}
    assert contaminated_documents(documents(texts), benchmark.limit(0)).count() == 0


def test_short_passages_are_found_wherever_words_are_replaced(spark, documents):
    items = [" ".join(text.split()[:size]) for text, size in zip(sentences(13, 2), (16, 20))]
    before, after = sentences(14, 2, words=5)
    texts, matched = [], []
    for item, replaced in itertools.product(items, (2, 3)):
        for places in itertools.combinations(range(len(item.split())), replaced):
            words = ["replaced" if i in places else word for i, word in enumerate(item.split())]
            texts.append(" ".join([before, *words, after]))
            matched.append(len(words) - replaced)
    # Ten equal words, then five replaced ones among fourteen more.
    long = sentences(15, 1, words=29)[0]
    texts.append(" ".join("replaced" if i in (10, 13, 16, 19, 22) else word for i, word in enumerate(long.split())))
    # Twelve equal words, but no stretch of them with so few replaced.
    texts.append(" ".join(word if i % 7 < 3 or i < 6 else "replaced" for i, word in enumerate(long.split())))
    benchmark = spark.createDataFrame(list(enumerate([*items, long])), "item_id bigint, text string")
    found = {row.doc_id: row.matched_words for row in contaminated_documents(documents(texts), benchmark).collect()}
    assert found == dict(enumerate([*matched, 24]))


def test_large_benchmarks_are_searched_without_sending_passages_to_every_task(spark, documents, monkeypatch):
    items = sentences(16, 60, words=240)
    texts = [f"{before} {item} {before}" for before, item in zip(sentences(17, 8, words=9), items)] + sentences(18, 5) + ODD
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    size = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "100m")
    try:
        for rows in (decontamination.BROADCAST_ROWS, 100):
            monkeypatch.setattr(decontamination, "BROADCAST_ROWS", rows)
            found = {row.doc_id: (row.item_id, row.matched_words) for row in contaminated_documents(documents(texts), benchmark).collect()}
            assert found == {i: (i, 240) for i in range(8)}
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", size)


def test_shards_have_near_equal_bytes_and_gapless_slots(documents):
    texts = ODD + sentences(4, 300, words=20) + ["same text"] * 150 + ["long " * 2000]
    rows = shard_by_bytes(documents(texts), shards=4, ranges=16).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    sizes = {shard: sum(row["size"] for row in rows if row.shard == shard) for shard in range(4)}
    assert max(sizes.values()) - min(sizes.values()) < 400
    for shard in range(4):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_by_bytes(documents(texts).limit(0)).count() == 0


def luhn(number):
    digits = [int(digit) for digit in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2] + [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]) % 10 == 0


def test_pseudonyms_keep_format_and_links(documents):
    # All personal values here are made up for the test.
    texts = ["4111 1111 1111 1111 and 2024-02-29", "4111111111111111", "4111111111111112 2024-02-30 300.1.1.1 v4.0",
             "mail jo.12@example.com or +1 (017) 555-7713", None, ""]
    found = [row.text for row in pseudonymized(documents(texts), "key").orderBy("doc_id").collect()]
    card, day = found[0].split(" and ")
    assert luhn(card) and card.replace(" ", "") == found[1] != texts[1] and re.fullmatch(r"(\d{4} ){3}\d{4}", card)
    assert np.datetime64(day) != np.datetime64("2024-02-29")
    assert found[2] == texts[2] and found[4:] == [None, ""]
    assert re.fullmatch(r"mail [a-z]{2}\.\d\d@example\.com or \+1 \(\d{3}\) \d{3}-\d{4}", found[3]) and "jo.12" not in found[3]
    again = pseudonymized(documents(texts), "other key").orderBy("doc_id").first().text
    assert again != found[0]


def test_languages_of_held_out_and_mixed_texts(documents):
    north, south = ("ska", "tro", "lun", "vik"), ("bela", "quo", "fia", "mez")
    texts = sentences(5, 30, syllables=north) + sentences(6, 30, syllables=south)
    labelled = documents(texts).withColumn("lang", F.when(F.col("doc_id") < 30, "north").otherwise("south"))
    fresh = sentences(7, 1, 30, north)[0], sentences(8, 1, 30, south)[0]
    found = identify_languages(documents([*fresh, " ".join(fresh), *ODD[:4]]), *train_languages(labelled))
    rows = found.orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows][:2] == ["north", "south"] and set(rows[2].languages) == {"north", "south"}
    assert [(row.lang_pred, row.score) for row in rows[3:]] == [("und", 0.0)] * 4
    assert identify_languages(documents(fresh), *train_languages(labelled.limit(0))).first().lang_pred == "und"


def test_toxicity_of_held_out_texts(spark, documents):
    texts = [text + (" you dreadful grumbler" if i % 4 == 0 else "") for i, text in enumerate(sentences(9, 400))]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id bigint, toxic int")
    model = train_toxicity(documents(texts), labels)
    scores = {row.doc_id: row.score for row in score_toxicity(documents(texts + ODD), model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert all(0 <= scores[i] < 0.5 for i in range(400, 405))


def test_lexicon_finds_markers_among_many_ordinary_words(documents):
    texts = [text + (" grumbler" if i % 10 == 0 else "") for i, text in enumerate(sentences(16, 400, words=400))]
    labelled = documents(texts).withColumn("toxic", (F.col("doc_id") % 2 == 0).cast("int"))
    marker = np.frombuffer(b"grumbler\n", np.uint8)
    found = mine_lexicon(labelled, size=1)
    assert len(found) == 1 and found[0] in document_terms(marker, np.array([len(marker)]))[1]


def test_byte_probabilities_add_up_to_one(spark, documents):
    texts = documents(sentences(11, 50)).selectExpr("0L block", "text", "true training")
    learned = texts.groupBy("block").applyInArrow(block_grams, "block bigint, gram bigint, n bigint").select("gram", "n")
    contexts = [int.from_bytes(before, "big") for before in (b"kato m", b"zzzzzz", b"\xff\xff\xff\xff\xffk")]
    asked = spark.createDataFrame([(256 * context + byte, 0) for context in contexts for byte in range(256)], "gram bigint, n bigint")
    scores = gram_scores(learned.union(asked).groupBy("gram").agg(F.sum("n").alias("n")))
    sums = dict(scores.groupBy(F.shiftright("gram", 8)).agg(F.sum(F.pow(F.lit(10.0), "code"))).collect())
    assert all(abs(sums[context] - 1) < 1e-4 for context in contexts)


def test_grams_travel_packed_and_get_their_own_codes():
    texts = pa.table({"block": [3] * 200, "text": sentences(17, 200), "training": [True] * 200})
    found = block_grams(texts)
    packed = pack_grams(found, 5)
    assert sum(packed["size"].to_pylist()) == len(found) and set(packed["block"].to_pylist()) == {3}
    assert sum(len(row["grams"]) + len(row["counts"]) for row in packed.to_pylist()) < 8 * len(found)
    grams = found["gram"].to_numpy().view(np.uint64)
    groups = group_of(grams, 5)
    codes = pa.table({"group": range(5), "codes": [(grams[groups == i] % 1000).astype(np.float32).tobytes() for i in range(5)]})
    assert (codes_of(grams, codes.take([4, 2, 0, 1, 3]), 5) == grams % 1000).all()


def test_rare_contexts_are_learned_in_large_corpora(documents):
    rare = "bcdfghjqvwxyz"
    docs = documents([*sentences(12, 40, words=3000), rare, rare, rare])
    row = score_texts(docs, F.col("doc_id") < 42).where("doc_id = 42").first()
    assert row.bits_per_byte < 5


def test_text_scores_beat_word_frequencies_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    texts = {row.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), row.text))
             + [" "] for row in docs.collect()}
    texts |= {10_000: [" "], 10_010: [" "]}
    odd = spark.createDataFrame([(10_000, None), (10_010, "")], "doc_id bigint, text string")
    rows = {row.doc_id: row for row in score_texts(docs.union(odd), F.col("doc_id") % 10 != 0).collect()}
    counts = Counter(word for i, words in texts.items() if i % 10 for word in words)
    spread = math.log10(counts.total() + 0.1 * (len(counts) + 1))
    for i, words in texts.items():
        plain = sum(math.log10(counts[word] + 0.1) - spread for word in words)
        assert abs(rows[i].base_score - plain) < 1e-6 and rows[i].n_tokens == len(words)
    held_out = [rows[i] for i in texts if i % 10 == 0 and i < 10_000]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert rows[10_000].score == rows[10_010].score < 0


def test_neighbours_of_odd_and_equal_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(400, 8)).round(3).tolist()
    vectors[50:150] = [vectors[0]] * 100
    rows = list(enumerate(vectors)) + [(900, None), (901, [0.0] * 8), (902, [None] * 8), (903, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for row in nearest_neighbours(table, table.where("vec_id % 20 = 0"), count=5).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id))
    points, hits = np.array(vectors), 0
    assert sorted(found) == list(range(0, 400, 20))
    for query, answers in found.items():
        scores = points @ points[query]
        scores[query] = -np.inf
        true = np.lexsort((np.arange(400), -scores.round(9)))[:5]
        assert [rank for rank, _ in sorted(answers)] == [1, 2, 3, 4, 5]
        hits += len({vec for _, vec in answers} & set(true.tolist()))
    assert hits >= 0.9 * 5 * len(found)


def test_pseudonyms_of_long_addresses_and_names_in_any_script(documents):
    # All addresses here are made up for the test.
    names = ["李雷", "müller", "иван.п", "josé_1"]
    texts = ["x@" + "a." * 100_000 + "a", *[f"write to {name}@example.com" for name in names]]
    found = [row.text for row in pseudonymized(documents(texts), "key").orderBy("doc_id").collect()]
    assert len(found[0]) == len(texts[0]) and found[0][1:] == texts[0][1:]
    for name, text in zip(names, found[1:]):
        renamed = text.removeprefix("write to ").removesuffix("@example.com")
        assert len(renamed) == len(name) and renamed.isprintable()
        assert sum(a == b for a, b in zip(name, renamed) if a.isalpha()) <= 1


def test_slash_dates_keep_one_pseudonym_each(documents):
    days = np.arange("2019-01-01", "2024-01-01", dtype="datetime64[D]").astype(str)
    values = {f"{d}/{m}/{y}" for y, m, d in (day.split("-") for day in days)} | {f"{m}/{d}/{y}" for y, m, d in (day.split("-") for day in days)}
    found = {row.text for row in pseudonymized(documents(sorted(values)), "key").collect()}
    assert len(found) == len(values)


@pytest.mark.parametrize("edges_a_task", [1, 100_000])
def test_components_of_random_graphs_at_both_sizes(spark, monkeypatch, edges_a_task):
    monkeypatch.setattr(components, "EDGES_A_TASK", edges_a_task)
    draw = random.Random(edges_a_task)
    links = [(draw.randrange(150), draw.randrange(150)) for _ in range(100)] + [(0, i) for i in range(200, 230)]
    want = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert dict(map(tuple, found)) | {node: node for node in want if want[node] == node} == want


def test_hashing_a_long_text_leaves_no_memory_behind():
    text = np.tile(np.frombuffer(b"one two ", np.uint8), 1 << 19)
    tracemalloc.start()
    try:
        hashes = RangeHasher(text)(np.array([0, 4, len(text) - 8]), np.array([3, 7, len(text) - 5]))
        left = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert hashes[0] == hashes[2] != hashes[1]
    assert left < len(text)
