"""Text operators on input that is rare but happens. All rows are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from barwise.llm import fingerprints, warc
from barwise.llm.main_text import main_text
from barwise.llm.mixing import mix_sources
from barwise.llm.tokens import token_ids


@pytest.mark.parametrize(
    "text",
    [" " * 1_000_000, "\n" * 300_000, "a" + " " * 5000 + "b", "a" + "\n" * 5000 + "b", "a \t" + "\r\n" * 4000 + " c d", "\u3000" * 5000 + " x", " " * 4095 + "x"],
)
def test_long_white_space_has_the_ids_of_the_vocabulary(text):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.frombuffer(token_ids()(text), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_unknown_marked_sections_and_stray_end_tags():
    article = "<p>" + "One sentence after another makes an article. " * 12 + "</p>"
    expected = ("One sentence after another makes an article. " * 12).strip()
    for odd in ("<![foo[x]]>", "<![", "<![if !IE]>", "<![CDATA[ data ]]>"):
        assert main_text(f"<body><article>{article}{odd if odd != '<![' else ''}</article>{odd}").startswith(expected)
    began = time.perf_counter()
    main_text("<div>" * 20_000 + article + "</section>" * 20_000)
    assert time.perf_counter() - began < 5


def test_archives_of_pages_without_or_with_one_id(spark, tmp_path):
    long = "x" * 200
    rows = [(1, "u", long), (1, "u", long), (2, "u", long), (3, None, long), (None, "u", long), (None, "u", None), (4, "u", "y"), (4, "u", "z" * 300)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted((tuple(r) for r in warc.archive_round_trip(spark, str(tmp_path)).collect()), key=str)
    kind = lambda i, t: ("revisit", 1) if i in (2, 3) else ("response", None)
    expected = [(i, len(t or ""), hashlib.sha256((t or "").encode()).hexdigest(), *kind(i, t)) for i, _, t in rows]
    assert got == sorted(expected, key=str)


def test_mix_counts_rows_without_or_with_one_id(spark):
    rows = [(None, "a b c " * 10, "s")] * 15 + [(7, "a b c " * 10, "s")] * 15 + [(i, "x " * 30, "t") for i in range(15)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows)
    for source in ("s", "t"):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30


def test_edited_short_texts_are_recognised():
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
    ranks = np.random.default_rng(4).permutation(fingerprints.PAIRS + 1).astype(np.uint64)
    for n in range(60, 320, 10):
        text, other = (" ".join(word() for _ in range(80))[:n] for _ in range(2))
        edited = text[: n - n // 3] + other[: n // 3]
        own, changed, unlike = fingerprints.fingerprints([x.encode() for x in (text, edited, other)], ranks)
        assert fingerprints.likeness(own, changed) > 0.4 and fingerprints.likeness(own, unlike) < 0.2
