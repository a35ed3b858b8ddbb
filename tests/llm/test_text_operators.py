"""Corpus operators against plain Python versions on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from mercato.llm import likelihood, near_duplicates
from mercato.llm.decontaminate import find_passages
from mercato.llm.language import fit_language_model, label_languages
from mercato.llm.licences import find_licences, licence_texts
from mercato.llm.likelihood import log_likelihoods
from mercato.llm.lines import drop_repeated_lines
from mercato.llm.near_duplicates import keep_one_of_each_class, near_duplicate_classes
from mercato.llm.neighbours import nearest_neighbours
from mercato.llm.packing import pack_documents, plan_slots
from mercato.llm.token_counts import count_tokens, read_vocabulary

# Invented words; the texts below are made up for the tests.
RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abdeilmnorstu") for _ in range(RNG.randint(2, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, score string, ids int"


def prose(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows():
    """NULL ids and texts, empty and blank texts, repeated rows, a long text; with columns named like results."""
    long = " ".join(prose(30_000, 1))
    rows = [(1, "Ab cd.\nEf"), (2, None), (3, ""), (4, " \n "), (None, "Ab cd.\nEf"), (1, "Ab cd.\nEf"), (5, long), (6, "é ß 日本 🙂 <|x|>"), (7, "a")]
    return [(i, t, "clash", 7) for i, t in rows]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_languages_are_told_apart(spark, odd):
    # Two invented languages with their own letters.
    make = lambda letters, seed: " ".join("".join(random.Random(f"{seed}-{k}").choices(letters, k=5)) for k in range(60))
    rows = [(i, make("abcde" if i % 2 else "vwxyz", i), "low" if i % 2 else "high") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 90"), steps=60)
    got = {r.document.doc_id: r for r in label_languages(docs.where("doc_id >= 90"), model).collect()}
    assert len(got) == 30
    assert all(r.lang_pred == r.document.lang and 0.5 < r.score <= 1 for r in got.values())
    long = spark.createDataFrame([(i, ("ab cd " if i % 2 else "vw xy ") * 60_000, None) for i in range(4)], docs.schema).coalesce(1)
    assert {r.document.doc_id: r.lang_pred for r in label_languages(long, model).collect()} == {0: "high", 1: "low", 2: "high", 3: "low"}
    labelled = label_languages(odd, model).collect()
    assert len(labelled) == 9
    assert {r.document.doc_id for r in labelled if r.lang_pred == "und"} == {2, 3, 4}
    assert {r.lang_pred for r in label_languages(odd, None).collect()} == {"und"}
    assert fit_language_model(docs.limit(0)) is None


def test_token_counts_equal_the_tokenizer(odd):
    vocabulary = read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram(list(vocabulary), 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    got = sorted((str(r.document.doc_id), r.n_tokens) for r in count_tokens(odd, vocabulary).collect())
    assert got == sorted((str(r.doc_id), len(tokenizer.encode(r.text or "").ids)) for r in odd.collect())


def test_line_runs_of_earlier_documents_are_removed(spark, odd):
    texts = {1: "a\nb\nc\nd", 2: "x\nb\nc\nd\ny", 3: "b\nc", 4: "a\nb\nc\nd", 5: "q\nq\nq\nq\nq", 6: None, 7: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.document.doc_id: (r.document.text, r.n_removed) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 3), 3: ("b\nc", 0), 4: ("", 4), 5: ("q", 4), 6: (None, 0), 7: ("", 0)}
    assert drop_repeated_lines(odd).count() == 9
    assert drop_repeated_lines(odd.limit(0)).count() == 0


def test_long_passages_in_one_or_two_lines_are_removed(spark):
    whole, half, other = " ".join(prose(57, 20)), " ".join(prose(30, 21)), " ".join(prose(30, 22))
    dense = "日本語の文" * 170  # a script without blanks
    short = " ".join(prose(49, 23))
    texts = {
        1: f"a\n{whole}\nb", 2: f"c\n{whole}\nd", 3: whole, 4: f"e\n{half}\n{other}\nf", 5: f"{half}\n{other}", 6: f"{half}\ng",
        7: dense, 8: f"h\n{dense}", 9: f"i\n{short}\nj", 10: f"k\n{short}\nl", 11: f"m\n{whole.upper()}\n{whole.upper()}",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.document.doc_id: (r.document.text, r.n_removed) for r in drop_repeated_lines(docs).collect()}
    cut = {2: ("c\nd", 1), 3: ("", 1), 5: ("", 2), 8: ("h", 1), 11: (f"m\n{whole.upper()}", 1)}
    assert got == {k: cut.get(k, (text, 0)) for k, text in texts.items()}


def test_passages_match_a_plain_search(spark, odd):
    items = [(1, " ".join(prose(25, 2))), (2, "two words"), (3, None), (4, ""), (5, " ".join(prose(25, 2)))]
    docs = [(k, " ".join(prose(40, 100 + k))) for k in range(20)]
    docs += [(30, " ".join(prose(9, 3) + prose(25, 2)[4:19] + ["TWO", "words"])), (31, " ".join(prose(25, 2)[:9]))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.document.doc_id: r for r in find_passages(table, benchmark).collect()}
    assert [(s.start, s.end) for s in got[30].spans] == [(9, 26)]
    assert got[30]["items"] == ["1", "2", "5"]
    assert not any(r.spans for k, r in got.items() if k != 30)
    assert find_passages(odd, benchmark).count() == 9
    assert {tuple(r.spans) for r in find_passages(odd, benchmark.limit(0)).collect()} == {()}


def test_packing_round_trips_and_fills_sequences(odd, odd_rows):
    file = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = pack_documents(odd, file, capacity=512, keep_ids=True).collect()
    ids = Counter()
    for key in {(r.document.doc_id, r.length if r.piece == 0 else None) for r in rows if r.piece == 0}:
        ids[key] += 1
    whole = [np.frombuffer(r["ids"], "<u4") for r in sorted((r for r in rows if r.document.doc_id == 5), key=lambda r: r.piece)]
    assert np.concatenate(whole).tolist() == [*tokenizer.encode(odd_rows[6][1], add_special_tokens=False).ids, 1]
    assert all(zlib.crc32(r["ids"]) == r.ids_crc32 and len(r["ids"]) == 4 * r.length for r in rows)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 512
    assert len(filled) == -(-sum(filled.values()) // 512)
    assert pack_documents(odd.limit(0), file).count() == 0


def test_planned_slots_hold_every_piece_once():
    counts = {k: 1 + (k * 7919) % 50 for k in range(1, 101)}
    used, ranks = Counter(), Counter()
    for length, first, count, each, sequence, offset in plan_slots(counts, 100):
        assert first == ranks[length]
        ranks[length] += count * each
        for s in range(sequence, sequence + count):
            assert used[s] == offset
            used[s] += each * length
    assert ranks == counts
    assert max(used.values()) <= 100


def test_licence_notices(spark, odd):
    docs = spark.createDataFrame([(1, "Some text.\nReleased under the M.I.T. License!\nMore."), (2, "licensed  under the apache\nlicense, version 2.0"), (3, "The licence fee is due.")], "doc_id long, text string")
    got = {r.document.doc_id: [n.licence for n in r.notices] for r in find_licences(docs).collect()}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: []}
    assert all(r.notices == [] for r in find_licences(odd).collect())


def test_whole_licences_and_headers_are_found(spark):
    texts = [(licence, text) for licence, text in licence_texts() if licence in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "Apache-2.0")]
    around = [" ".join(prose(70, 40)), " ".join(prose(90, 41))]
    rows = [(k, f"{around[0]}\n\n{text}\n{around[1]}") for k, (_, text) in enumerate(texts)]
    rows += [(100, f"{around[0]} Licensed under the MIT License. {around[1]}"), (101, "\n\n".join(around))]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r.document.doc_id: {n.licence for n in r.notices} for r in found}
    assert got == {k: {licence} for k, (licence, _) in enumerate(texts)} | {100: {"MIT"}, 101: set()}


def test_stretches_like_a_licence_match_a_plain_search(spark):
    template = prose(500, 50)
    rng = random.Random(51)
    edited = lambda n: [f"new{k}" if k in changed else w for changed in [set(rng.sample(range(500), n))] for k, w in enumerate(template)]
    rows = [(k, prose(rng.randint(0, 300), 60 + k) + edited(n) + prose(rng.randint(0, 300), 90 + k)) for k, n in enumerate((0, 3, 20, 40, 46, 50, 54, 58, 62, 90))]
    pairs = lambda words: set(pairwise(words))

    def plain(words: list[str]) -> list[tuple[float, str]]:
        dice = lambda own: 2 * len(pairs(own) & pairs(template)) / (len(pairs(own)) + len(pairs(template)))
        score, first = min((-dice(words[k : k + 500]), k) for k in range(len(words) - 499))
        return [(-score, " ".join(words[first : first + 500]))] if -score >= 0.8 else []

    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in rows], "doc_id long, text string")
    got = {r.document.doc_id: [(n.score, n.notice) for n in r.notices] for r in find_licences(docs, [("Made-up", " ".join(template))]).collect()}
    assert got == {k: plain(words) for k, words in rows}
    assert 0 < sum(map(bool, got.values())) < len(rows)


def test_near_duplicates_share_a_class(spark, odd):
    base = prose(300, 9)
    edited = [w if k % 60 else "changed" for k, w in enumerate(base)]
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(base).upper()), (4, " ".join(prose(300, 10))), (5, " ".join(prose(150, 9) + prose(150, 11)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}
    assert {r.doc_id for r in keep_one_of_each_class(docs).collect()} == {1, 4, 5}
    assert near_duplicate_classes(odd).count() == 9
    kept = keep_one_of_each_class(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert keep_one_of_each_class(odd.limit(0)).count() == 0


@pytest.mark.parametrize("common", [1_000_000, 300])
def test_scores_by_frequency_are_exact(spark, odd, monkeypatch, common):
    monkeypatch.setattr(likelihood, "COMMON", common)  # the smaller one leaves most words to the join
    docs = odd.unionByName(spark.createDataFrame([(k, " ".join(prose(80, k)), "clash", 7) for k in range(20, 60)], SCHEMA))
    rows = docs.collect()
    split = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    seen = Counter(w for r in rows if (r.doc_id or 0) % 2 for w in split(r.text))
    total = sum(seen.values())
    want = sorted((str(r.doc_id), len(split(r.text)), sum(seen[w] > 0 for w in split(r.text)), round(sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in split(r.text)), 3)) for r in rows)
    scored = log_likelihoods(docs, docs.where("doc_id % 2 = 1")).collect()
    assert sorted((str(r.document.doc_id), r.n_tokens, r.n_known, round(r.base_score, 3)) for r in scored) == want
    assert all(r.score < 0 for r in scored)


def test_model_learns_from_the_end_of_long_texts(spark):
    text = "a" * 50_000 + " ping pong" * 2000
    scored = log_likelihoods(spark.createDataFrame([(1, "ping pong " * 50)], "doc_id long, text string"), spark.createDataFrame([(text,)], "text string"))
    row = scored.first()
    assert row.score > 0.5 * row.base_score


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(600, 8)))]
    vectors += [(600 + k, vectors[0][1]) for k in range(20)]  # copies of a query
    odd = [(700, None), (701, [0.0] * 8), (702, [float("nan")] + [1.0] * 7), (None, [1.0] * 8), vectors[3]]
    table = spark.createDataFrame(vectors + odd, "vec_id long, vector array<double>")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), recall=1.0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    ids = np.arange(620)
    hits = 0
    for query in range(0, 620, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        hits += len({*ids[np.lexsort((ids, -scores))[:5]]} & {*got[query].values()})
    assert set(got) == set(range(0, 620, 50))
    assert hits >= 0.95 * 5 * len(got)
    assert [got[0][k] for k in range(1, 6)] == [600, 601, 602, 603, 604]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2048, 16])
def test_near_duplicates_meet_among_texts_with_a_common_passage(spark, monkeypatch, block):
    """Sixty texts share half of their words, so buckets hold many different ones; each has one edited copy."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    passage = " ".join(f"common{i}" for i in range(120))
    rows = []
    for n in range(60):
        own = [f"own{n}x{i}" for i in range(60)]
        rows += [(2 * n, f"{passage} {' '.join(own)}"), (2 * n + 1, f"{passage} {' '.join(own[:-2])} edited{n}")]
    classes = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in classes.collect()} == {i: i - i % 2 for i in range(120)}
