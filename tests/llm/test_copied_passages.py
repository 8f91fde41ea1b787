"""Removal of copied passages against a comparison of all strings of words. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from barwise.llm import copied_passages
from barwise.llm.copied_passages import SuffixAutomaton, remove_copies

SCHEMA = "doc_id long, text string, mark string, words int"


def _plain(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words):
        for s in range(len(w) - length + 1) if i is not None else ():
            key = tuple(w[s : s + length])
            first[key] = min(i, first.get(key, i))
    out = []
    for (i, _), w in zip(rows, words):
        gone = set()
        for s in range(len(w) - length + 1) if i is not None else ():
            if first[tuple(w[s : s + length])] < i:
                gone |= set(range(s, s + length))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def _texts(rng: random.Random) -> list[str | None]:
    prose = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["", "Ü", "x"]) for _ in range(n)]
    shared = [prose(n) for n in (12, 60, 200)]
    texts = ["\n".join(prose(rng.randint(0, 80))) for _ in range(30)]
    for _ in range(90):
        passage = rng.choice(shared)
        a, b = sorted(rng.choices(range(len(passage) + 1), k=2)) if rng.random() < 0.5 else (0, len(passage))
        texts.append(" ".join(prose(rng.randint(0, 30)) + passage[a:b] + prose(rng.randint(0, 30))))
    return [*texts, *[" \t".join(shared[1])] * 8, None, "", " \n", "same " * 300, "same " * 40, "Same " * 40, "one two"]


@pytest.mark.parametrize("length, shard_words, task_words", [(50, 1 << 15, 1 << 22), (10, 32, 200), (3, 1 << 15, 100)])
def test_removal_equals_plain_comparison(spark, monkeypatch, length, shard_words, task_words):
    monkeypatch.setattr(copied_passages, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(copied_passages, "TASK_WORDS", task_words)
    rng = random.Random(length)
    texts = _texts(rng)
    # Missing ids, a repeated row, and two texts under one id.
    ids = [*rng.sample(range(10_000), len(texts) - 2), None, None]
    rng.shuffle(texts)
    rows = list(zip(ids, texts))
    rows += [rows[3], rows[40], (rows[50][0], rows[60][1])]
    table = spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA).repartition(5)
    got = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text) for r in remove_copies(table, length).collect()]
    assert sorted(got, key=str) == _plain(rows, length)


def test_no_documents(spark):
    assert remove_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_automaton_knows_every_string_and_no_other():
    automaton = SuffixAutomaton()
    for passage in ("a b c a b d", "c a b"):
        automaton.add(passage.encode().split())
    spans = lambda text, n: automaton.spans(text.encode().split(), n)
    assert spans("x b c a b d c a b", 3) == [[1, 9]]
    assert spans("b d c a", 3) == []
    assert spans("a b x a b d", 2) == [[0, 2], [3, 6]]
