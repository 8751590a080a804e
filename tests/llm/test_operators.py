"""Corpus operators against plain Python on small tables with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import decontaminate, lines, minhash, mixing, passages, personal, quality, sharding, tokens, vectors

DOCS = "doc_id long, text string, source string, leak string, shard int"


def table(spark, texts):
    """Documents with extra columns, two of which clash with operators' own names."""
    return spark.createDataFrame([(i, t, None if (i or 0) % 5 == 0 else f"s{i % 3}", "x", 7) for i, t in texts], DOCS)


def corpus(seed=1, n=60):
    """Made-up texts: random words, copies, near copies, and null, empty and very long ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)]
    texts += texts[:8] + [t + " end" for t in texts[8:16]] + [None, "", "  \n ", "one", "one", "x " * 30_000]
    return list(enumerate(texts))


def groups(ids, links):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {i: top(i) for i in ids}


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_shard(spark):
    docs = table(spark, corpus() + [(None, "no id"), (None, "no id")])
    rows = sharding.assign_shards(docs, F.col("doc_id"), [1.0, 2.0, 1.0]).withColumn(
        "grown", sharding.rendezvous(F.col("doc_id"), [1.0, 2.0, 1.0, 1.0])
    ).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == docs.count()
    assert sharding.assign_shards(docs.limit(0), F.col("doc_id"), [1.0]).count() == 0


def test_mix_meets_its_targets_exactly_and_fills_shards_evenly(spark):
    docs = table(spark, corpus(n=200))
    size = F.size(F.filter(F.split("text", " "), lambda w: w != ""))
    plan = mixing.plan_mix(docs, F.col("source"), F.when(F.col("text").isNotNull(), size), F.col("doc_id"), (3, 1, 2), shards=5)
    rows = plan.select("row.source", "size", "source_size", "target", "copies").collect()
    taken, target, total = Counter(), {}, Counter()
    for r in rows:
        take = sum(c.take for c in r.copies)
        assert take <= 2 * r["size"]
        taken[r.source] += take
        total[r.source] += r["size"]
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 2 * total[s] + 1e-6 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(total.values())) < 1e-3
    assert len({c.shard for r in rows for c in r.copies}) == 5
    assert mixing.plan_mix(docs.limit(0), F.col("source"), F.lit(1), F.col("doc_id"), (1,)).count() == 0


def test_hypergeometric_draws_follow_the_distribution(spark):
    uniform = (F.col("id") + 0.5) / 4000
    draw = mixing.hypergeometric(F.lit(60), F.lit(24), F.lit(20), uniform).alias("k")
    got = np.array([r.k for r in spark.range(4000).select(draw).collect()])
    assert abs(got.mean() - 8) < 0.02 and abs(got.var() - 20 * 0.4 * 0.6 * 40 / 59) < 0.05


def test_repeated_line_chunks_go_and_first_places_stay(spark):
    rng = random.Random(4)
    block = [f"line {i}" for i in range(40)]
    texts = [(i, "\n".join([f"own {i} {k}" for k in range(rng.randint(0, 5))] + block)) for i in range(6)] + [(8, None), (9, ""), (10, "a\na")]
    got = {r.doc_id: r for r in lines.drop_repeated_chunks(table(spark, texts)).collect()}
    assert got[0].text == texts[0][1] and got[8].text is None and got[9].text == "" and got[10].text == "a\na"
    for i in range(1, 6):
        kept = got[i].text.split("\n")
        assert len(kept) == got[i].n_lines - got[i].n_removed and got[i].n_removed > 25
        assert [x for x in texts[i][1].split("\n") if x in set(kept)] == kept
        assert all(x in kept for x in texts[i][1].split("\n")[:1] if x.startswith("own"))


@pytest.mark.parametrize("limit", [4 << 20, 200])
def test_benchmark_windows(spark, monkeypatch, limit):
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", limit)  # small: several automata
    rng = random.Random(5)
    words = ["a", "b", "C", "é", "10"]
    items = [(i, ", ".join(rng.choices(words, k=rng.choice([0, 3, 9, 10, 14])))) for i in range(25)] + [(99, None)]
    texts = [(i, " - ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(80)] + [(200, None)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for name, text in items:
        w = split(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(name))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in decontaminate.find_leaks(table(spark, texts), benchmark).collect():
        w, hit, names = split(r.text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= windows[tuple(w[i : i + n])]
        spans = r.leak.spans
        assert {x for a, b in zip(spans[::2], spans[1::2]) for x in range(a, b)} == hit
        assert set(r.leak["items"]) == names and r.leak.n_words == len(w)


def test_leaked_spans_are_cut_or_documents_dropped(spark):
    item = " ".join(f"q{i}" for i in range(12))
    own = " ".join(f"o{i}" for i in range(200))
    docs = table(spark, [(1, f"{own} {item}. Bye"), (2, item), (3, own), (4, None)])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontaminate.decontaminate(docs, items).collect()}
    assert kept == {1: f"{own} . Bye", 3: own, 4: None}
    assert {r.doc_id for r in decontaminate.decontaminate(docs, items, max_share=0.0).collect()} == {3, 4}


@pytest.mark.parametrize("width", [12, 200])
def test_repeated_passages(spark, width):
    rng = random.Random(6)
    texts = []
    for _ in range(120):
        bits = ["".join(rng.choices("abc", k=rng.randint(5, 60))) for _ in range(3)] + texts[-1:] + ["xy" * rng.randint(1, 40)]
        texts.append("".join(rng.choices(bits, k=rng.randint(0, 5)))[:2000])
    texts += ["", None, "a" * 700, "é" * 150]
    data = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for i, b in enumerate(data):
        for k in range(len(b) - width + 1):
            places[b[k : k + width]].append((i, k))
    gone = [bytearray(len(b)) for b in data]
    for found in places.values():
        for i, k in found if len(found) > 1 else ():
            gone[i][k : k + width] = b"\1" * width
    for r in passages.cut_repeats(table(spark, list(enumerate(texts))), width=width).collect():
        mask = gone[r.doc_id]
        assert bytes(r.kept) == bytes(c for c, m in zip(data[r.doc_id], mask) if not m)
        assert (r.n_bytes, r.n_removed) == (len(mask), sum(mask)) and r.n_spans == len(re.findall(b"\1+", bytes(mask)))


def test_personal_data_patterns_match_plain_expressions():
    rng = random.Random(7)

    def plain(text):
        found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 14 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0:
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
        return sorted(found, key=lambda s: (s[0], personal.KINDS.index(s[2])))

    for _ in range(20_000):
        text = "".join(rng.choices("ab@@..1290+- ()é%\n", k=rng.randint(1, 60)))
        assert personal.patterns(text) == plain(text)


def test_token_counts_equal_the_tokenizers_librarys():
    from tokenizers import Tokenizer, models

    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    raw = [(f"<0x{i:02X}>", -1e9) for i in range(256)]
    low = min(vocabulary.values())
    model = Tokenizer(models.Unigram([("<unk>", low), *vocabulary.items(), *((p, low) for p, _ in raw)], 0, True))
    counter, rng = tokens.PieceCounter(vocabulary), random.Random(8)
    for text in ["", "Hello  world\n\nagain", "naïve 中文 \U0001f600\x00", *("".join(rng.choices("abet hon\n é中", k=50)) for _ in range(300))]:
        want = len(model.encode("▁" + text.replace(" ", "▁")).ids) if text else 0
        assert counter.total(text) == want, text
    assert counter.total(None) == 0


def test_quality_scores_tell_held_out_documents_apart(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(2, 9)))
    good = [(i, " ".join(word() for _ in range(80)), 1) for i in range(300)]
    bad = [(300 + i, " ".join([word()] * 80) if i % 2 else " ".join(word() + "$$#" for _ in range(80)), 0) for i in range(300)]
    docs = table(spark, [(i, t) for i, t, _ in good + bad] + [(700, None), (701, "")])
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad if i % 3] + [(700, None)], "doc_id long, quality int")
    trees = quality.train(docs, labels)
    got = {r.doc_id: r.score for r in quality.score_documents(docs, trees).collect()}
    right = [(got[i] >= 0.5) == bool(q) for i, _, q in good + bad if i % 3 == 0]
    assert sum(right) / len(right) > 0.97 and all(0 <= s <= 1 for s in got.values())
    assert quality.keep_good(docs, trees).columns == docs.columns
    assert set(r.score for r in quality.score_documents(docs, quality.train(docs, labels.limit(0))).collect()) == {0.5}


def test_near_duplicate_documents(spark):
    texts = corpus(2)
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups(sets, links)
    docs = table(spark, texts + [(None, "no id at all here")])
    got = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want and len(got) == docs.count()
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got if r.doc_id is not None)
    assert {r.doc_id for r in minhash.keep_one(docs).collect()} == {None, *want.values()}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_similar_vectors_find_nearly_all_links_and_no_others(spark):
    rng = np.random.default_rng(10)
    base = rng.normal(size=(150, 64))
    near = np.repeat(base[:30], 4, axis=0) + rng.normal(size=(120, 64)) * 0.2
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(np.concatenate((base, near, base[:5])))]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, [None] * 64, 1), (904, rows[0][1], None)]
    got = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), block=20).collect()}
    v = np.array([np.asarray(r[1], np.float32) for r in rows], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (v @ v.T >= 0.93) & (label[:, None] == label[None, :]) & ~np.eye(len(v), dtype=bool)
    found = np.array([got[i].n_links for i in range(len(v))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.95 * linked.sum() > 100
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
