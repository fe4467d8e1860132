"""Text operators against plain versions on small documents, odd ones included. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from corridor.llm import mixing, near_duplicates, packing, personal_data, quality_rules, repeated_passages, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
WORD = r"[^\x20\x09-\x0D]+"


def some_words(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, copied, near-copied, null, empty, blank and very long texts, repeated rows and a missing id."""
    base = some_words(300, 1)
    texts = [some_words(120, i + 10) for i in range(12)]
    texts += [base, base, f"{base} end", None, "", " \n\t ", some_words(30_000, 5), f"{some_words(40, 6)} {base[:600]}"]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[1], "en", "a", "x")], SCHEMA)


def plain_fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_shingles():
    for text in [None, "", "One", "One two", "A b C a b c É", some_words(50, 3)]:
        assert near_duplicates.fingerprint(text and text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_index_finds_all_close_pairs(max_bits):
    random_bits = np.random.default_rng(2)
    near = np.uint64(0xF0F0) ^ (np.uint64(1) << random_bits.integers(0, 64, 300, np.uint64)) ^ (np.uint64(1) << random_bits.integers(0, 64, 300, np.uint64))
    bits = np.unique(np.r_[near, random_bits.integers(0, 2**63, 200, np.uint64)])
    found = {(i, j) for a, b in near_duplicates.linked_pairs(bits, max_bits) for i, j in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for i in range(len(bits)) for j in range(len(bits)) if int(bits[i] ^ bits[j]).bit_count() <= max_bits}


def test_groups_and_survivors(docs):
    rows = docs.collect()
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    bits = {r.text: plain_fingerprint(r.text) for r in rows}
    root = {b: b for b in bits.values()}
    for _ in root:
        root = {b: min(root[c] for c in root if (b ^ c).bit_count() <= 2) for b in root}
    first = {}
    for r in rows:
        if r.doc_id is not None:
            first[root[bits[r.text]]] = min(first.get(root[bits[r.text]], r.doc_id), r.doc_id)
    expected = Counter((r.doc_id, first[root[bits[r.text]]]) for r in rows)
    assert Counter((g.doc_id, g.component_id) for g in groups) == expected
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_quality_counts_and_junk(spark, docs):
    text = "a b c a b c\nx  y\nx  y\n\n#é! <B>"
    counted = dict(zip(quality_rules.COUNTS, quality_rules.count_text(text.encode())))
    assert counted == dict(n_words=12, word_chars=16, n_symbols=3, n_dup_lines=1, n_repeat_words=6, n_lines=4, n_upper=1, n_exclaim=1)
    good = [(i, some_words(150, i), "en", "a", "") for i in range(80)]
    junk = [(100 + i, some_words(150, i).replace(" ", "!! ").upper(), "en", "a", "") for i in range(8)]
    verdicts = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(good + junk, SCHEMA)).collect()}
    assert all(verdicts[i].kept == (i < 100) for i in verdicts)
    assert {r.doc_id for r in quality_rules.judge_documents(docs).where("base_failed").collect()} >= {15, 16, 17}
    assert quality_rules.keep_good_documents(docs).columns == docs.columns


def test_personal_data_spans():
    anchors = personal_data.build_anchors()
    text = "é a.b+c@d-e.org, x@y 1.2.3.4.5 300.1.1.1 card 4111 1111-1111 1111 +1 (202) 555-0143 ssh://h.example/a. Account no. AB12345 @z.de"
    found = [(k, text[a:b]) for k, a, b in personal_data.find_spans(text, anchors)]
    assert found == [
        ("email", "a.b+c@d-e.org"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (202) 555-0143"),
        ("url", "ssh://h.example/a"), ("account", "AB12345"),
    ]
    assert personal_data.find_spans(None, anchors) == [] and personal_data.find_spans("1" * 200_000, anchors) == []
    assert personal_data.mask_spans("to a@b.cd now", personal_data.find_spans("to a@b.cd now", anchors)) == "to [EMAIL] now"


def test_account_identifiers_are_checked():
    """Invented identifiers; the bank account is the public example of its format."""
    anchors = personal_data.build_anchors()
    cases = {
        "IBAN DE89 3704 0044 0532 0130 00 THE END": ["DE89 3704 0044 0532 0130 00"], "iban: DE89370400440532013000.": ["DE89370400440532013000"],
        "IBAN DE88 3704 0044 0532 0130 00": [], "account 2019-2020": [], "account 2020-01-02": [], "token 100000": [], "token: 100000": ["100000"],
        "Account Number: 12345678": ["12345678"], "account nothing1234": ["nothing1234"], "konto 12345678 x": ["12345678"], "account balance": [],
        'token = "AB12CDEF34567890XY"': ["AB12CDEF34567890XY"], "accountant 12345678": [],
    }
    for text, expected in cases.items():
        assert [text[a:b] for k, a, b in personal_data.find_spans(text, anchors) if k == "account"] == expected, text


def test_masking_keeps_columns(docs):
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and Counter(masked.collect()) == Counter(docs.collect())


def test_removed_passages(docs):
    rows = docs.select("doc_id", "text").collect()
    words = [re.findall(WORD, r.text or "") for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = Counter()
    for r, w in zip(rows, words):
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        expected[r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(tuple(r) for r in repeated_passages.remove_repeated_passages(docs).collect()) == expected


def test_cover_has_every_difference():
    assert {(a - b) % repeated_passages.PERIOD for a in repeated_passages.COVER for b in repeated_passages.COVER} == set(range(repeated_passages.PERIOD))


def test_mix_reaches_targets(spark, docs):
    mixed = mixing.mix_sources(docs).collect()
    taken, size, target = Counter(), Counter(), {}
    for r in mixed:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 2 * size[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert Counter(mixed) == Counter(mixing.mix_sources(docs.repartition(5)).collect())
    used = mixing.mixed_documents(docs.where("doc_id != 0"))
    words = used.agg(F.sum(mixing.word_count())).first()[0]
    assert words == mixing.mix_sources(docs.where("doc_id != 0")).agg(F.sum("taken")).first()[0]


def test_targets_with_one_limited_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 20.0, "b": 2995 * 2 / 3, None: 2995 / 3})


def test_packing_keeps_every_token(docs):
    vocabulary = packing.read_vocabulary()
    encoder = packing.WordEncoder(*vocabulary)
    odd = ["a  b", "a\n\n b", " \n x", "a \t b 's it's", "z　 y \x1c z", "", "  ", "a \n b", "<|endoftext|> a", "w" * 900, " " * 50]
    flat, bounds = encoder.encode(pa.array(odd))
    for i, text in enumerate(odd):
        assert flat[bounds[i] : bounds[i + 1]].tolist() == encoder.by_text.encode(text, add_special_tokens=False).ids
    pieces = packing.pack_documents(docs.where("doc_id != 0"), vocabulary).orderBy("start").collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc_id in {p.doc_id for p in pieces}:
        own = [p for p in pieces if p.doc_id == doc_id]
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*encoder.by_text.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        assert all(p.length.bit_count() == 1 and p.length <= 1024 and p.doc_tokens == len(ids) for p in own)
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_kernel_counts_gapped_sequences():
    from itertools import combinations

    def plain(a, b):
        def weights(s, n):
            out = Counter()
            for at in combinations(range(len(s)), n):
                out["".join(s[i] for i in at)] += toxicity.DECAY ** (at[-1] - at[0])
            return out

        return sum(w * weights(b, n)[k] for n in (toxicity.SEQUENCE - 1, toxicity.SEQUENCE) for k, w in weights(a, n).items())

    words = ["idiot", "idxiot", "banana", "ab", "nab"]
    found = toxicity.subsequence_kernel(toxicity._codes(words, 6), toxicity._codes(words, 6)[None])
    for i, a in enumerate(words):
        assert found[i] / found[0, 0] == pytest.approx([plain(a, b) / plain("idiot", "idiot") for b in words], abs=1e-4)


def test_toxicity_on_unseen_documents(spark):
    insults = ["zorgluk", "wippaxt"]  # stand for insults
    pick = random.Random(3)
    rows = [(f"{some_words(60, i)} {pick.choice(insults) if i % 4 == 0 else ''} {some_words(20, i + 999)}", int(i % 4 == 0)) for i in range(400)]
    machine = toxicity.fit_toxicity(spark.createDataFrame(rows[:300], "text string, toxic int"))
    tests = [(i, t) for i, (t, _) in enumerate(rows[300:])] + [(900, "so z.o-rgluk"), (901, "w i p p a x t"), (902, None), (903, "")]
    found = {r.doc_id: r for r in toxicity.toxicity_scores(spark.createDataFrame(tests, "doc_id long, text string"), machine).collect()}
    right = sum(found[i].predicted == label for i, (_, label) in enumerate(rows[300:]))
    assert right >= 95 and found[900].predicted == found[901].predicted == 1 and found[902].predicted == found[903].predicted == 0


def test_insults_survive_a_wrong_label(spark):
    insults = ["zorgluk", "zog"]  # stand for insults
    rows = [(f"{some_words(60, i)} {' '.join(insults) if i % 4 == 0 else ''}", int(i % 4 == 0)) for i in range(300)]
    rows[0] = (rows[0][0], 0)  # mislabelled on purpose
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    toxic, clean, _ = toxicity.training_words(labelled)
    assert toxic.keys() >= set(insults) and not clean.keys() & set(insults)
    tests = [(i, f"{some_words(60, 5000 + i)} {w}") for i, w in enumerate([*insults, ""])]
    found = toxicity.toxicity_scores(spark.createDataFrame(tests, "doc_id long, text string"), toxicity.fit_toxicity(labelled))
    assert [r.predicted for r in found.orderBy("doc_id").collect()] == [1, 1, 0]


def test_words_that_mark_a_document_together(spark):
    marks = ["qovrendi", "qovrenka", "qovrenul", "qovrenost", "qovrenima", "qovrenter"]  # made up; clean documents have one, toxic ones most
    pick = random.Random(5)
    rows = [(i, f"{some_words(60, i)} {' '.join(pick.sample(marks, 5 if i % 4 == 0 else 1))} {'zorgluk' if i % 8 == 0 else ''}", int(i % 4 == 0)) for i in range(600)]
    machine = toxicity.fit_toxicity(spark.createDataFrame([r[1:] for r in rows[:400]], "text string, toxic int"))
    found = toxicity.toxicity_scores(spark.createDataFrame([r[:2] for r in rows[400:]], "doc_id long, text string"), machine).collect()
    scores = [[r.score for r in found if (r.doc_id % 4 == 0) == toxic] for toxic in (False, True)]
    assert np.mean([a < b for a in scores[0] for b in scores[1]]) > 0.95


def test_insult_with_a_new_ending_each_time(spark):
    pick = random.Random(7)
    forms = lambda n: " ".join("qovren" + "".join(pick.choices("abcdefghijklmnop", k=5)) for _ in range(n))  # stands for an insult and its forms
    rows = [(f"{some_words(60, i)} {forms(4 if i % 4 == 0 else i % 2)} {'zorgluk' if i % 8 == 0 else ''}", int(i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows[:400], "text string, toxic int")
    assert toxicity.learnt_words(labelled)[3] == ["qovren", "zorgluk"]
    tests = spark.createDataFrame([(i, rows[i][0]) for i in range(400, 600)], "doc_id long, text string")
    found = toxicity.toxicity_scores(tests, toxicity.fit_toxicity(labelled)).collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in found) >= 190


def test_insults_in_text_without_spaces(spark):
    def sentence(seed, insult):
        return some_words(12, seed).replace(" ", "") + insult + some_words(2, seed + 5000).replace(" ", "")

    rows = [(i, sentence(i, "zorgluk" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]  # stands for an insult
    machine = toxicity.fit_toxicity(spark.createDataFrame([r[1:] for r in rows[:300]], "text string, toxic int"))
    found = toxicity.toxicity_scores(spark.createDataFrame([r[:2] for r in rows[300:]], "doc_id long, text string"), machine).collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in found) >= 95


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in [
        near_duplicates.near_duplicate_groups(none), near_duplicates.drop_near_duplicates(none), quality_rules.judge_documents(none),
        personal_data.personal_data(none), mixing.mix_sources(none), packing.pack_documents(none, packing.read_vocabulary()),
        repeated_passages.remove_repeated_passages(none), toxicity.toxicity_scores(none, None),
    ]:
        assert result.count() == 0
