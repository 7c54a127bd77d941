"""Corpus operators on small tables, against brute force, round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.llm import (
    chat,
    fingerprints,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    unigram,
)
from clickpath.llm.byte_bpe import byte_pair_encoder, tokenizer_file

DOCS = "doc_id long, text string, source string, size string, score string, signature string"


def _texts(seed: int, count: int = 60) -> list[str]:
    """Prose of invented words with copies, near copies and repeated lines."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 6))) for _ in range(400)]
    texts: list[str] = []
    for _ in range(count):
        if texts and pick.random() < 0.5:
            own = pick.choice(texts).split(" ")
            for _ in range(pick.choice([0, 1, 3, 12])):
                own[pick.randrange(len(own))] = pick.choice(words)
            texts.append(" ".join(own))
        else:
            breaks = [" ", " ", " ", " ", " ", " ", " \n"]
            texts.append("".join(w + pick.choice(breaks) for w in pick.choices(words, k=pick.randint(1, 150))))
    return texts


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents in no order, with a null, empty, blank and very long text, and repeated rows."""
    texts = [*_texts(1), None, "", " \n ", "x", "lang " * 40_000]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "a", "b", "c") for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    return rows, spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """The rows that may crash an operator: nulls everywhere and repeated rows."""
    rows = [(None, None, None, None, None, None), (5, "a b c d e f", None, "1", None, None)] * 2
    return spark.createDataFrame([*rows, (6, "", "s", None, None, None)], DOCS)


def test_lines_match_brute_force(corpus):
    rows, docs = corpus
    found = {r["text_id"]: r["text"] for r in line_dedup.without_repeats(docs).select(
        F.col("doc.doc_id").alias("text_id"), "text").collect()}
    earlier: list[frozenset] = []
    for doc_id, text, *_ in sorted(rows):
        if text is None:
            assert found[doc_id] is None
            continue
        kept = []
        for line in text.split("\n"):
            words = frozenset(line.split())
            if not any(100 * len(words & e) >= 80 * len(words | e) for e in earlier if words):
                kept.append(line)
            earlier.append(words)
        assert found[doc_id] == "\n".join(kept)


def test_repeated_bytes_match_brute_force(corpus):
    rows, docs = corpus
    found = {r["doc_id"]: r for r in repeats.without_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            part = data[i : i + 100]
            if part in seen:
                gone[i : i + 100] = True
            seen.add(part)
        assert bytes(found[doc_id]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert found[doc_id]["n_removed"] == gone.sum()


@pytest.mark.parametrize("part", [4096, 4])
def test_groups_match_brute_force(corpus, part):
    rows, docs = corpus
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        sets[doc_id] = {tuple(words[i : i + 2]) for i in range(max(len(words) - 1, min(len(words), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.groups(docs, size=2, part=part).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_one_of_each_group_stays(odd):
    kept = near_duplicates.keep_one(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, -1, 5, 6]


def test_packing_keeps_every_token_once(corpus):
    rows, docs = corpus
    content = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_token_ids(docs, content, group=50).toPandas()
    encode = byte_pair_encoder(content).encode
    for doc_id, own in pieces.groupby("doc_id"):
        text = next(r[1] for r in rows if r[0] == doc_id) or ""
        ids = np.concatenate(own.sort_values("start")["ids"].tolist())
        assert ids.tolist() == [*encode(text).tolist(), 0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= own["context"].iloc[0]


def test_token_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    content = tokenizer_file("byte_bpe_50k.json")
    exact, fast = Tokenizer.from_str(content.decode()), byte_pair_encoder(content)
    for text in ["", "Ein  Satz,\n\n über's <|endoftext|> 12", "日本語 🙂 x", "a\x00\xa0b\t ", "x" + "\n" * 1_200_000 + "y" + " " * 3_000_000, *_texts(3, 20)]:
        assert fast.encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_token_counts_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = unigram.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram(list(vocabulary), unk_id=0, byte_fallback=True))
    exact.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()]
    )
    counter = unigram.TokenCounter(vocabulary)
    for text in ["", "The theory of  things.\n", "a\x1cb", "日本語 <s> <0x0A> 🙂🙂", "▁▁a", "　c\xa0d", *_texts(4, 20)]:
        assert counter.text(text) == len(exact.encode(text, add_special_tokens=False).ids)


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (5 + i % 9), f"s{i % 4}" if i % 10 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.plan_copies(docs).toPandas()
    assert found["copies"].max() <= 3
    found["source"] = [doc["source"] or "" for doc in found["doc"]]
    found["taken"] = found["size"] * found["copies"]
    for _, own in found.groupby("source"):
        assert own["taken"].sum() == pytest.approx(own["target"].iloc[0], rel=0.03)
    assert mixing.mix(docs).count() == found["copies"].sum()


def test_chat_examples_read_back(spark):
    pick = random.Random(6)
    parts = ["<|im_end|>\n", "<\\|", "</s>", "[INST]", "<<SYS>>", "\\", "\n", "<", "|", "ü", "$1", "<s>"]
    turns = [
        (c, t, pick.choice(["user", "assistant", "a\\n\nb", None]), "".join(pick.choices(parts, k=8)) or None)
        for c in range(30) for t in range(pick.randint(1, 6))
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    import hashlib

    found = {r["conv_id"]: r for r in chat.read_back(chat.training_examples(table)).collect()}
    for c in range(30):
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        said = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        assert found[c]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert found[c]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (found[c]["n_turns"], found[c]["loss_chars"]) == (len(own), len(said))


def test_neighbours_against_brute_force(spark):
    vectors = np.random.default_rng(8).standard_normal((600, 16))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        best = np.lexsort((np.arange(600), -cosine))[:5]
        own = found[found["query_id"] == query].sort_values("rank")
        hits += len(set(best) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 12 and hits >= 0.9 * 60
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == [100, 101, 102, 103, 104]


def test_fingerprints_estimate_overlap():
    a, b = " ".join(_texts(9, 40)), " ".join(_texts(10, 40))
    one, other = fingerprints.fingerprint(a), fingerprints.fingerprint(a + b)
    assert fingerprints.containment(one, other) > 0.99
    assert fingerprints.likeness(one, fingerprints.fingerprint(b)) < 0.1


def test_fingerprints_of_short_texts_merge_and_are_contained():
    pick = random.Random(12)
    read = fingerprints.fingerprint
    for size in [*range(1, 60), 200] * 3:
        short, long = ("".join(pick.choices("abcdef ", k=n)) for n in (size, pick.choice([30, 3000])))
        own, whole = read(short), read(long + short)
        assert fingerprints.encode(fingerprints.decode(fingerprints.encode(own))) == fingerprints.encode(own)
        assert fingerprints.likeness(own, own) == 1
        if size >= fingerprints.SHINGLE:
            assert fingerprints.containment(own, whole) == 1
            # The joint text has the shingles of both and those across the seam.
            seam = read(long[1 - fingerprints.SHINGLE :] + short[: fingerprints.SHINGLE - 1])
            merged = fingerprints.merge(fingerprints.merge(own, read(long)), seam)
            assert fingerprints.encode(merged) == fingerprints.encode(whole)
    assert fingerprints.likeness(read("one short text"), read("another short text")) == 0


def test_compared_texts(spark):
    texts = {1: "ab", 4: None, 7: "xyz" * 30, 9: "日本語 🙂!", 12: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs, run=2).collect()}
    order = sorted(texts, reverse=True)
    for doc_id, after in zip(order, [*order[1:], order[0]]):
        text, following = texts[doc_id] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        sketches = [fingerprints.fingerprint(t) for t in (text, edited, following)]
        row = found[doc_id]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert [row["fingerprint"], row["edited_fingerprint"]] == [*map(fingerprints.encode, sketches[:2])]
        assert row["near_edited"] == fingerprints.likeness(*sketches[:2])
        assert row["near_next"] == fingerprints.likeness(sketches[0], sketches[2])


def test_quality_is_learnt_from_labels(spark, data_root):
    found = quality.document_quality(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality")
    judged = found.where("held_out").join(labels, "doc_id").toPandas()
    assert (judged["predicted"] == judged["quality"]).mean() > 0.9
    assert (judged["predicted"][judged["quality"] == 1] == 1).mean() > 0.97


def test_odd_and_empty_tables(spark, odd):
    content = tokenizer_file("byte_bpe_50k.json")
    labels = spark.createDataFrame([(5, None), (None, 1), (6, 1)], "doc_id long, quality int")
    for docs in (odd, odd.limit(0)):
        rows = docs.count()
        assert quality.keep_good(docs, labels).columns == docs.columns
        assert quality.keep_good(docs, labels.limit(0)).count() == rows
        assert fingerprints.compare_with_next(docs).count() == rows
        assert line_dedup.without_repeats(docs).count() == rows
        assert repeats.without_repeats(docs).count() == rows
        assert near_duplicates.groups(docs).count() == rows
        assert packing.pack_documents(docs, content).count() == rows
        assert packing.pack_token_ids(docs, content).count() == rows
        assert mixing.mix(docs).columns == docs.columns
        assert unigram.with_token_count(docs, (("▁", -1.0), ("a", -2.0))).count() == rows


def test_lines_find_the_one_match_among_half_similar_ones(spark, monkeypatch):
    """Every line of a large group is just too far from most others; a few do match."""
    monkeypatch.setattr(line_dedup, "BLOCK", 2000)
    pick = random.Random(11)
    base = [f"w{i}" for i in range(20)]
    lines = []
    for i in range(300):
        own = list(pick.choice(lines)) if i % 25 == 24 else list(base)
        for at in pick.sample(range(20), 1 if i % 25 == 24 else 2):
            own[at] = f"x{i}-{at}"
        lines.append(own)
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(lines)], "doc_id long, text string")
    expected = {
        i for i, own in enumerate(lines)
        if any(100 * len({*own} & {*e}) >= 80 * len({*own} | {*e}) for e in lines[:i])
    }
    assert 10 < len(expected) < 290
    assert {r["doc_id"] for r in line_dedup.repeated_lines(docs).collect()} == expected


def _crowd(seed: int, pairs: int) -> list[str]:
    """Variants of one text that are too far from each other, and for each a partner just near enough."""
    pick, texts = random.Random(seed), []
    for i in range(pairs):
        own = [f"w{j}" for j in range(200)]
        for at in pick.sample(range(0, 200, 2), 8):
            own[at] = f"x{i}-{at}"
        other = list(own)
        for at in pick.sample([j for j in range(0, 200, 2) if own[j] == f"w{j}"], 11):
            other[at] = f"y{i}-{at}"
        texts += [" ".join(own), " ".join(other)]
    return texts


def _linked_groups(texts: list[str]) -> list[int]:
    """The smallest number in each text's group, by the word pairs of all texts."""
    sets = [set(zip(own, own[1:], strict=False)) for own in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            both = len(one & sets[b])
            if 100 * both >= 80 * (len(one) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_neighbours_in_a_cut_region_stay_candidates(spark):
    """Of a crowd read in parts, what follows each other in a tree's order is compared all the same."""
    docs = spark.createDataFrame(list(enumerate(_crowd(1, 60))), "doc_id long, text string")
    classes = near_duplicates.sketched(docs, 2).withColumnRenamed("doc_id", "node").cache()
    found = {(r["a"], r["b"]) for r in near_duplicates.candidates(classes, part=8).collect()}
    rows = classes.select("node", "signature").collect()
    values = {r["node"]: np.frombuffer(r["signature"], ">u4") for r in rows}
    expected = set()
    for tree in range(near_duplicates.TREES):
        turned = {n: np.roll(v, -(tree * near_duplicates.HASHES // near_duplicates.TREES)) for n, v in values.items()}
        order = sorted(turned, key=lambda n: turned[n].tobytes())
        for a, b in zip(order, order[1:], strict=False):
            same_region = (turned[a][: near_duplicates.DEPTH] == turned[b][: near_duplicates.DEPTH]).all()
            if same_region and (values[a] == values[b]).mean() >= 0.7:
                expected.add((min(a, b), max(a, b)))
    assert len(expected) > 50 and expected <= found


@pytest.mark.parametrize("part", [4096, 32])
def test_groups_find_every_link_in_a_crowd(spark, monkeypatch, part):
    """Each text is half-similar to all others of the crowd and linked with one.

    The full search of the regions finds them all, even if no candidate came before it.
    """
    none = spark.createDataFrame([], "a long, b long, alike double")
    monkeypatch.setattr(near_duplicates, "candidates", lambda *_: none)
    texts = _crowd(1, 150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.groups(docs, 2, part=part).collect()}
    assert [found[i] for i in range(len(texts))] == _linked_groups(texts)


def test_repeated_rows_do_not_use_up_neighbours(spark):
    """The query's own row and its nearest neighbour's both occur more often than ids are asked for."""
    vectors = np.random.default_rng(12).standard_normal((300, 16))
    vectors[1] = vectors[0] + 0.001
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:2] * 8, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
    assert found[0]["vec_id"] == 1 and len({r["vec_id"] for r in found}) == 5


def test_lines_of_rows_that_share_or_lack_an_id(spark):
    rows = [
        (1, "a b c\nu v w"),
        (1, "a b c\nu v w"),
        (2, "same words again\nunique thing now"),
        (2, "first line here\nsame words again"),
        (None, "a b c\nlast one stays"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r["doc"]["doc_id"], r["text"]) for r in line_dedup.without_repeats(docs).collect()]
    assert sorted(left, key=repr) == [
        (1, ""),
        (1, "a b c\nu v w"),
        (2, "first line here\nsame words again"),
        (2, "unique thing now"),
        (None, "last one stays"),
    ]
