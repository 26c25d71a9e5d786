"""Phrases, repeated passages and conversation tries against plain re-statements, on small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import prefix_trie, queries, word_hashes
from kestrel.llm.phrase_counts import find_phrases
from kestrel.llm.repeated_spans import drop_repeated_spans

WORDS = "Ein ein zwei drei DREI vier fünf sechs, sieben; acht\tneun\vzehn".split(" ")


def phrases_of(rows, least, most, share):
    """All phrases by counting every run of words in a dictionary."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            around = [n for p, n in f.items() if len(p) == 3 > len(phrase) and phrase in (p[:2], p[1:]) and n >= least]
            if len(phrase) > 1 and a >= least and not any(100 * n >= share * a for n in around):
                score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def test_phrases_equal_a_full_count(spark):
    rng = np.random.default_rng(3)
    rows = [(lang, " ".join(rng.choice(WORDS, rng.integers(0, 60), p=np.arange(1, 11) / 55)))
            for lang in ("de", "en", None, "und", "") for _ in range(12)]
    rows += [("de", None), ("de", ""), (None, "..."), ("en", "eins zwei " * 3000), ("en", "eins zwei " * 3000)]
    df = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, word string").repartition(3)
    for least, most, share in ((3, 50, 50), (10, 4, 90)):
        got = find_phrases(df, least=least, most=most, inside_percent=share).collect()
        assert sorted(map(tuple, got)) == sorted(phrases_of(rows, least, most, share)) and got
    assert find_phrases(df.limit(0)).collect() == []


def without_repeats(rows, window):
    first = {}
    split = [(i, re.findall("[^ \t-\r]+", text or "")) for i, text in rows]
    runs = [[tuple(words[j:j + window]) for j in range(len(words) - window + 1)] for _, words in split]
    for (i, _), own in zip(split, runs, strict=True):
        if i is not None:
            first.update({run: min(i, first.get(run, i)) for run in own})
    for (i, words), own in zip(split, runs, strict=True):
        gone = {k for j, run in enumerate(own) if i is not None and first[run] < i for k in range(j, j + window)}
        yield i, len(words), len(gone), " ".join(word for k, word in enumerate(words) if k not in gone)


@pytest.mark.parametrize("window", [6, 13])
def test_repeated_passages_go_from_later_texts(spark, window):
    rng = np.random.default_rng(4)
    passages = [list(map(str, rng.integers(0, 40, n))) for n in (5, 6, 13, 14, 40, 300)]
    rows = []
    for i in range(80):
        words = [word for k in rng.integers(0, 6, 4) for word in [*passages[k], *map(str, rng.integers(0, 9, rng.integers(0, 20)))]]
        rows.append((int(rng.integers(0, 60)) - 5, "  \n".join(words) if i % 9 == 0 else " ".join(words)))
    rows += [rows[3], rows[3], (None, rows[4][1]), (None, None), (7, None), (8, ""), (9, " \n"), (70, "a " * 20_000), (71, "a " * 30)]
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, N_Words int, _edges string").repartition(5)
    got = drop_repeated_spans(df.drop("_edges"), window=window).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, got)) == Counter(without_repeats(rows, window))
    assert sum(row.n_removed for row in got) > 1000
    assert drop_repeated_spans(df).where("_edges = 'x'").count() == len(rows)
    assert drop_repeated_spans(df.limit(0)).collect() == []


def trie_of(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        yield (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
               leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest() if ends else None)


@pytest.mark.parametrize("most_nodes", [100_000, 12, 2])
def test_trie_of_conversations(spark, most_nodes):
    """Made-up chats: shared openings, copies, one much longer than the rest, null turns and texts."""
    rng = np.random.default_rng(5)
    chats = {i: [("user" if k % 2 else "", "é" * int(rng.integers(1, 3))) for k in range(rng.integers(1, 7))] for i in range(-3, 40)}
    chats[50] = [*chats[3], *[("", f"t{k}") for k in range(30)]]
    chats[51] = [*chats[50][:20], ("", "end")]
    rows = [(i, None if k == 0 else k * 7, role or None, text, 1) for i, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", 1)]
    chats |= {60: [], 61: []}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    nodes, members = prefix_trie.prefix_trie(turns, spark.createDataFrame([(60,), (61,), (3,)], "conv_id long"), most_nodes)
    got = nodes.join(prefix_trie.member_checksums(members, listed=2), ["conv_id", "depth"], "left")
    assert Counter(map(tuple, got.collect())) == Counter(trie_of(chats))


def test_trie_of_nothing_and_of_silence(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(none)[0].collect() == []
    nodes, members = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long"))
    assert [tuple(row) for row in nodes.collect()] == [(2, 0, None, 2, 0, 1, 0)] and members.count() == 2


def test_words_are_found_alike_in_any_blocks(monkeypatch):
    data = ("one two  three\tone\n" * 50 + "x" * 500 + " one").encode()
    classes = word_hashes.byte_classes(b" \t\n")
    want = word_hashes.find_words(data, classes)
    monkeypatch.setattr(word_hashes, "BYTES_AT_ONCE", 7)
    assert all(np.array_equal(a, b) for a, b in zip(want, word_hashes.find_words(data, classes), strict=True))
    assert [data[a:b] for a, b in zip(want[0], want[1], strict=True)] == data.split()
    assert len(set(want[2].tolist())) == len(set(data.split()))
    batches = [pa.RecordBatch.from_pydict({"text": ["aa", None, "b" * 9, ""]})] * 3
    parts = list(word_hashes.blocks(iter(batches), 0, 10))
    assert [row for held in parts for batch in held for row in batch.column(0).to_pylist()] == batches[0].column(0).to_pylist() * 3


def test_queries_return_checksums_and_ranks(spark, data_root):
    rows = queries.texts_without_repeats(spark, f"{data_root}/odd")
    assert rows.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()]
    want = Counter((i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in without_repeats(documents, 13))
    assert Counter(map(tuple, rows.collect())) == want
    assert queries.strong_phrases(spark, f"{data_root}/odd").columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
