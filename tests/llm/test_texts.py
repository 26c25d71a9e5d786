"""Text operations against plain re-statements, on small rows with odd values among them."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from kestrel.llm import (bpe_chunks, license_scan, line_rules, quality_model, secret_scan, simhash_dedup, token_counts,
                         trigrams)
from kestrel.llm.labelled_sample import labelled_sample
from kestrel.llm.word_tokens import load_tokenizer, tokenizer_path

WORDS = "the quick brown fox jumps over a lazy dog while eleven small birds sing near old stone walls".split()
#: Made-up texts: nulls, white space of all kinds, accents, special strings, one very long text, copies.
ODD = [None, "", " ", "\n\n", "one", "a<|endoftext|>b <|startoftext|> <|end", "\n x\ty\x1cz\x85 é é ́e ΑΣ ΑΣ' Σ İ",
       "日本語 テスト １２３ ² ½ it's IT'S ' s", "Word,word! WORD", "x" * 3000, " ".join(WORDS * 700), " ".join(WORDS), " ".join(WORDS)]


@pytest.fixture(scope="module")
def texts(spark):
    """ODD and the texts of a rolling passage, with a column that an operation also adds."""
    rolling = [" ".join(WORDS[i % 17:] + [f"n{i}"] + WORDS[:i % 17] * 3) + f".\nline {i % 3}\nline {i % 3}" for i in range(60)]
    rows = [(i, text, "x") for i, text in enumerate(ODD + rolling)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3).cache()


def test_token_counts_and_ids_equal_the_library(texts):
    path = tokenizer_path()
    tokenizer = load_tokenizer(path)
    encoded = bpe_chunks.decode_texts(bpe_chunks.encode_texts(token_counts.count_tokens(texts, path, table_size=5), path), path)
    for row in encoded.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_counts_do_not_depend_on_blocks_or_memory():
    tokenizer = load_tokenizer(tokenizer_path())
    texts = [*ODD, "Ünï, Ünï!! ÜNÏ İx łódź.", "don't, (a) b) ...c c... Ab1, ab#*", "\u01c5a, \u2c2fb. \ua7cdc!"]
    want = [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]
    for block_bytes, limit in ((1 << 24, 1000), (40, 1000), (40, 3)):
        lengths = token_counts.WordLengths(tokenizer_path(), {"the": 1}, limit)
        assert lengths.count(pa.array(["cut off", *texts]).slice(1), block_bytes).tolist() == want
    assert lengths.count(pa.array([], pa.string())).tolist() == []


def test_words_and_marks_in_any_order_equal_the_library():
    """Made-up words; a capital I with a dot before a mark is what splitting off marks gets wrong most easily."""
    rng = np.random.default_rng(11)
    letters = list("abİIıŞßé.,;!?#'1  ")
    texts = ["TARİHİ, KİTAP", "İ", "İ.", *("".join(rng.choice(letters, rng.integers(1, 25))) for _ in range(3000))]
    tokenizer = load_tokenizer(tokenizer_path())
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.WordLengths(tokenizer_path(), {}).count(pa.array(texts)).tolist() == list(map(len, want))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe_chunks.ChunkEncoder(tokenizer_path()).encode(texts)] == want


def test_equal_passages_are_cut_alike():
    passage = " ".join(np.random.default_rng(6).choice(WORDS, 2000)).encode()
    cuts = bpe_chunks.cut_points(passage)
    inner = {passage[a:b] for a, b in zip(cuts, cuts[1:])}
    shifted = b"something before " + passage
    ends = [0, *bpe_chunks.cut_points(shifted)]
    assert len(inner) > 3 and inner <= {shifted[a:b] for a, b in zip(ends, ends[1:])}


def test_secrets_equal_a_full_search(spark):
    # credentials made up for this test
    made_up = ["PassWord: abcdefg token=1", "api_key='AKIA" + "A" * 16 + "'", "ab" * 12 + " " + "0" * 23,
               "-----BEGIN RSA PRIVATE KEY-----", "secret = short secret=longer-1 secret", "ſecret=abcdefgh", None, ""]
    df = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    for row in secret_scan.find_secrets(df).collect():
        want = []
        for order, rule in enumerate(secret_scan.RULES):
            for m in re.finditer(rule.pattern, row.text or "", re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
                if len(m[rule.group]) >= rule.least:
                    want.append((m.start(), order, m.end()))
        assert [(s.kind, s.start, s.end) for s in row.secrets] == [
            (secret_scan.RULES[order].kind, start, end) for start, order, end in sorted(want)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(df, mark="#").collect()}
    assert masked[0] == "# token=1" and masked[1] == "#'" and masked[6] is None and masked[5] == made_up[5]


def test_masking_leaves_nothing_of_a_private_key():
    # keys made up for this test: random letters, not key material
    rng = np.random.default_rng(3)
    body = ["".join(rng.choice(list("ABCDwxyz0189+/"), n)) for n in (64, 64, 64, 22)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    keys = ["\n".join([begin, *body, end]), "\r\n".join([begin, *body, end]), "\\n".join([begin, *body, end]),
            "\n> ".join([begin, *body, end]), f"{begin}\n{head}\n" + "\n".join([*body, end]), " ".join([begin, *body, end]),
            "\n".join([begin, *body]), "\r\n".join([begin, *body]), "\\n".join([begin, *body]), "\n> ".join([begin, *body]),
            f"{begin}\n{head}\n" + "\n".join(body), "\n".join([begin, "QUJD", "REVG"]), begin]
    scanner = secret_scan.Scanner(secret_scan.RULES)
    assert scanner.mask([f"before {key}\nand after it" for key in keys], "#") == ["before #\nand after it"] * len(keys)
    two = f"{keys[6]}\nsome words\n{keys[0]} end"
    assert scanner.mask([two, f"The line {begin} starts a key."], "#") == ["#\nsome words\n# end", "The line # starts a key."]


@pytest.mark.parametrize("pattern, holds, lacks", [
    (r"foo(bar|baz)+qux", "foobarbazqux", "foobar"), (r"[ab]cd\d", "BCD1", "xcd"), (r"x?yzw", "yzw", "yz"), (r"(abc|d)", "d", None)])
def test_trigram_queries_never_lose_a_match(pattern, holds, lacks):
    query = trigrams.trigram_query(pattern)
    texts = [holds.encode(), (lacks or "").encode()]
    found = trigrams.candidates(query, trigrams.TrigramIndex([query]).postings(texts), 2)
    assert found == ({0} if lacks else {0, 1})


def test_licenses_equal_a_comparison_with_every_template(spark):
    lines = ["Released under the MIT License.", "MIT - license mit, LICENSE", "Permission is hereby granted", None, "",
             *(text[:len(text) * 9 // 10] for text in license_scan.TEMPLATES.values()),
             "general public license general public license"]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    for row in license_scan.find_licenses(df, threshold=0.7).collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (row.text or "").lower())
        phrases = {p.split()[0]: p.split() for p in license_scan.PHRASES}
        places = sorted(i for i in range(len(words)) for p in phrases.values() if words[i:i + len(p)] == p)
        labels = {label for p, label in license_scan.PHRASES.items() if p in " ".join(words)}
        for label, template in license_scan.TEMPLATES.items():
            own = set(license_scan.license_words(template))
            if len(own & set(license_scan.license_words(row.text))) >= 0.7 * len(own):
                labels.add(label)
        assert (row.n_words, row.n_phrases) == (len(words), len(places))
        assert (row.first_phrase, row.last_phrase) == ((places[0], places[-1]) if places else (None, None))
        assert row.license_labels == ",".join(sorted(labels))


def test_notices_wrapped_over_lines_are_found(spark):
    bsd = """/* Copyright the authors. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are
 * met: */"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy was not distributed with this file, ask for one."""
    filler = "\n".join(["some words of the text and no more"] * 50)
    apart = "\n".join(f"{word}\n{filler}" for word in license_scan.TEMPLATES["mpl-notice"].split())
    df = spark.createDataFrame(enumerate([bsd, f"{filler}\n{mpl}\n{filler}", apart]), "doc_id long, text string")
    found = {r.doc_id: (r.license_labels, r.license_score) for r in license_scan.find_licenses(df).collect()}
    assert found == {0: ("bsd-terms", 1.0), 1: ("mpl-notice", 1.0), 2: ("", 0.0)}


def test_fingerprints_and_components_equal_a_comparison_of_all_pairs(texts):
    rows = simhash_dedup.near_duplicate_components(texts.drop("score"), max_distance=8 - 2).collect()
    text_of = {row.doc_id: row.text for row in texts.collect()}
    prints = {}
    for row in rows:
        words = (text_of[row.doc_id] or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[row.doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert prints[row.doc_id] == row.fingerprint % (1 << 64)
    smallest = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            smallest[a] = min(smallest[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 6)
    assert {row.doc_id: row.component_id for row in rows} == smallest
    kept = simhash_dedup.drop_near_duplicates(texts, max_distance=6)
    assert {row.doc_id for row in kept.collect()} == set(smallest.values())


def test_long_chains_and_null_ids(spark):
    nodes = spark.createDataFrame([(i, i) for i in range(40)], "node long, label long")
    links = spark.createDataFrame([(i, i + 1) for i in range(30)], "a long, b long")
    found = {r.node: r.label for r in simhash_dedup.smallest_reachable(nodes, links).collect()}
    assert found == {i: 0 for i in range(31)}
    rows = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (None, "lone words here now")], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in simhash_dedup.near_duplicate_components(rows).collect()) == ["7", "7", "None"]


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c"), (None, "lone words here now"), (None, "lone words here now"),
            (2, "quite another text of its own")]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[4], rows[6]]))


def test_repeated_words_equal_marking_every_window():
    for text in ("a b c d e f a b c d e", "a " * 30, "a b c", "a b c d e x a b c d e a b c d e y"):
        words = text.encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        marked = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert line_rules.repeated_words(words) == len(marked)


def test_viterbi_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(0)
    field = line_rules.LineField(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    for n in (1, 2, 6):
        x = rng.normal(size=(n, 3))
        every = [[i >> b & 1 for b in range(n)] for i in range(1 << n)]
        worth = [sum((x @ field.weights)[t, k] for t, k in enumerate(s)) + sum(field.changes[a, b] for a, b in zip(s, s[1:])) for s in every]
        assert field.decode(x) == every[int(np.argmax(worth))]


def test_models_tell_good_texts_from_poor_ones(spark):
    rng = np.random.default_rng(1)
    good = [". ".join(" ".join(rng.choice(WORDS, 9)).capitalize() for _ in range(5)) + "." for _ in range(80)]
    poor = [" | ".join(rng.choice(WORDS, 40)).upper() for _ in range(80)]
    rows = [(i, text, len(text), i % 2) for i, pair in enumerate(zip(good, poor)) for i, text in enumerate(pair, 2 * i)]
    df = spark.createDataFrame([(i, t, n) for i, t, n, _ in rows] + [(900, None, None), (901, "", 0)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, 1 - odd) for i, _, _, odd in rows if i < 100], "doc_id long, quality int")
    sample = labelled_sample(df, labels, 90)
    assert sample.count() == 90
    scores = {r.doc_id: r.score for r in quality_model.score_quality(df, quality_model.learn_quality(sample)).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(160)) and 0 <= scores[900] <= 1
    kept = {r.doc_id: r.kept for r in line_rules.apply_line_rules(df, line_rules.learn_line_field(sample)).collect()}
    assert all(kept[i] == (i % 2 == 0) for i in range(160)) and not kept[900] and not kept[901]


def test_linear_time_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(2)
    machine = quality_model.FactorisationMachine(rng.normal(size=quality_model.FEATURE_COUNT), rng.normal(size=(quality_model.FEATURE_COUNT, 3)))
    features = np.array([quality_model.WORD_BUCKETS + i for i in range(6)])
    want = machine.weights[features].sum() + sum(
        machine.factors[a] @ machine.factors[b] for i, a in enumerate(features) for b in features[i + 1:])
    assert machine.parts([features])[-1][0] == pytest.approx(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path, sample = tokenizer_path(), labelled_sample(none, labels, 5)
    for df in (token_counts.count_tokens(none, path), bpe_chunks.encode_texts(none, path), secret_scan.find_secrets(none),
               license_scan.find_licenses(none), simhash_dedup.near_duplicate_components(none), simhash_dedup.drop_near_duplicates(none),
               quality_model.score_quality(none, quality_model.learn_quality(sample)),
               line_rules.apply_line_rules(none, line_rules.learn_line_field(sample))):
        assert df.where(F.lit(True)).collect() == []
