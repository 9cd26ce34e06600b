"""SimHash components against a plain reading of their rules, on texts made up for the tests."""

import random
import re

import numpy as np
import xxhash

from reelsight.llm.simhash import ball_links, simhash_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda match: match.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def plain_components(values):
    names = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= 4 and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if name == high else name for name in names]
    return names


def test_components_equal_brute_force(documents):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "one", "One", "two  words", "É ä b"]
    for _ in range(30):
        words = ["".join(draw.choices("abcdefgÀé", k=draw.randint(1, 6))) for _ in range(draw.choice((3, 4, 60, 300)))]
        texts.append("\r\n ".join(words))
        for _ in range(4):
            words[draw.randrange(len(words))] = "Changed"
            texts.append(" ".join(words) + draw.choice(("", "\n")))
    texts += [texts[9]] * 3 + ["long word " * 50_000]
    values = list(map(plain_fingerprint, texts))
    rows = {row.doc_id: row for row in simhash_duplicates(documents(texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{value:016x}" for value in values]
    names = plain_components(values)
    assert [rows[i].component_id for i in range(len(texts))] == names and len(set(names)) < len(set(values))
    assert simhash_duplicates(documents(texts).limit(0)).count() == 0


def test_links_hold_all_close_fingerprints_together(spark):
    draw = random.Random(2)
    values = [draw.getrandbits(64) for _ in range(60)]
    for value in values[:60]:
        for distance in (1, 3, 4, 5, 6):
            values.append(value ^ sum(1 << place for place in draw.sample(range(64), distance)))
    signed = [int(value) for value in np.array(values, np.uint64).view(np.int64)]
    place = {value: i for i, value in enumerate(signed)}
    table = spark.createDataFrame([(value,) for value in signed], "fingerprint bigint")
    for bits in (4, 11):
        names = list(range(len(values)))
        for a, b in ball_links(table, bits).collect():
            assert a != b
            low, high = sorted((names[place[a]], names[place[b]]))
            names = [low if name == high else name for name in names]
        assert names == plain_components(values)
