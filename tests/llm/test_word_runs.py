"""Periodic runs against a search by every period, and the collapsed texts."""

import random

import numpy as np

from summa.llm.word_runs import collapse_runs, number_words, word_runs


def plain_runs(words, min_length=6, repeats=4):
    """Compares the words with themselves at every distance; a run belongs to its smallest one."""
    found, n = set(), len(words)
    for p in range(1, n // repeats + 1):
        start = 0
        while start + p < n:
            end = start
            while end + p < n and words[end] == words[end + p]:
                end += 1
            length = end - start + p
            if end > start and length >= max(min_length, repeats * p):
                run = words[start : start + length]
                if all(run[q:] != run[:-q] for q in range(1, p)):
                    found.add((start, length, p))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _sequences(rng, count):
    for _ in range(count):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(50))]
        passage = words[: rng.randrange(1, 8)]
        at = rng.randrange(len(words) + 1)
        yield words[:at] + passage * rng.randrange(8) + passage[: rng.randrange(4)] + words[at:]


def test_runs_match_a_search_by_every_period():
    rng = random.Random(11)
    for words in _sequences(rng, 1500):
        assert word_runs(np.array(words, np.int32)) == plain_runs(words), words
        assert word_runs(np.array(words, np.int32), 3, 2) == plain_runs(words, 3, 2), words


def test_a_long_text_of_one_sentence_is_one_run():
    text = ("the quiet river bends north again " * 50_000).encode()
    words, vocabulary = number_words(text)
    assert len(vocabulary) == 6 and word_runs(words) == [(0, 300_000, 6)]


def test_collapsed_texts_keep_one_period(spark):
    rng = random.Random(5)
    texts = [rng.choice([" ", "\n", "\t "]).join(f"w{w}" for w in words) for words in _sequences(rng, 60)]
    texts += [None, "", " \n", "a b " * 5, "北京 élan " * 9, "end " * 6]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(0, texts[0], "x"), (None, "no no no no no no", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {i: text for i, text, _ in rows}
    for r in found:
        words = [w for w in (by_id[r.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = plain_runs(words)
        repeats = {i for start, length, p in runs for i in range(start + p, start + length)}
        assert [tuple(run) for run in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert collapse_runs(docs.where("false")).count() == 0
