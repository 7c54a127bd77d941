"""Phrase mining against a brute-force version.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickpath.llm import phrases as module
from clickpath.llm.phrases import phrase_counts, top_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, unit long, a string"


def counted(rows) -> Counter:
    found: Counter = Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und", ()] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    found[lang or "und", tuple(words[i : i + size])] += 1
    return found


def brute_force(rows, support: int, most: int) -> list[tuple]:
    found = counted(rows)
    often = {k: a for k, a in found.items() if len(k[1]) > 1 and a >= support}
    ranked: dict[str, list] = {}
    for (lang, words), a in often.items():
        inside = any(
            other == lang and len(longer) > len(words) and 100 * f >= 80 * a
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (other, longer), f in often.items()
        )
        if not inside:
            score, _, l, r = min(
                (2_000_000 * a // (found[lang, words[:k]] + found[lang, words[k:]]), k,
                 found[lang, words[:k]], found[lang, words[k:]])
                for k in range(1, len(words))
            )
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, found[lang, ()], -score)
        for lang, rows in ranked.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1)
    )


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    words = ["a", "B", "über", "日本", "the", "THE", "of", "x1", "\x1fy", "q", "r", "s"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r"]
    weights = [2.0**-i for i in range(len(words))]
    made = []
    for i in range(300):
        own = pick.choices(words, weights, k=pick.randint(0, 40))
        text = "".join(w + pick.choice(gaps) for w in own)
        made.append((i, text, pick.choice(["en", "de", None, "und"]), "x", 1, "y"))
    made += [(7, None, "en", None, None, None), (8, "", None, None, None, None)] * 2
    return [*made, (None, "new york city " * 3000, "en", None, None, None), *made[:9]]


@pytest.mark.parametrize("unit", [8 << 20, 2000])
def test_equals_brute_force(spark, monkeypatch, rows, unit):
    monkeypatch.setattr(module, "UNIT_BYTES", unit)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in top_phrases(docs, support=12, most=25).collect())
    assert found == brute_force(rows, 12, 25)


def test_no_frequent_phrase_is_lost(spark, monkeypatch, rows):
    monkeypatch.setattr(module, "UNIT_BYTES", 500)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r["lang"], tuple(r["phrase"].split(" ")) if r["phrase"] else ()): r["a"]
             for r in phrase_counts(docs, support=5).collect()}
    assert found == {k: a for k, a in counted(rows).items() if a and (a >= 5 or not k[1])}


def test_phrases_that_share_a_key_are_counted_apart(spark):
    words = [f"w{i}" for i in range(300_000)]
    keys = module.Unit(pa.table({"text": [",".join(words)], "lang": ["en"]}), 1).keys
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])[0]
    often, seldom = words[order[same]], words[order[same + 1]]
    docs = spark.createDataFrame([(1, f"{seldom}," + f"{often}," * 20, "en")], "doc_id long, text string, lang string")
    found = {r["phrase"]: r["a"] for r in phrase_counts(docs, support=5).collect()}
    assert found == {often: 20, "": 21}


def test_a_unit_takes_little_memory_for_each_phrase():
    texts = pa.table({"text": ["a bc def " * 1000] * 100, "lang": ["en"] * 100})
    module.Unit(texts.slice(0, 1), 1)
    tracemalloc.start()
    keys = module.Unit(texts, 1).keys
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 32 * len(keys)


def test_no_texts(spark):
    assert top_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert top_phrases(spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)).count() == 0
