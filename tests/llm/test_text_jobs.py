"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barwise.llm import (
    components, domain_scores, exact_duplicates, fingerprints, main_text, mixing, near_duplicates, packing, quality,
    repeats, warc,
)
from barwise.llm.tokens import token_ids

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def _texts() -> list[str | None]:
    """Plain, equal, edited, empty, missing, very long and non-Latin texts."""
    rng = random.Random(3)
    base = _prose(rng, 120)
    words = base.split()
    near = [" ".join(words[:i] + ["x"] + words[i + 1 :]) for i in (3, 60, 110)]
    texts = [_prose(rng, rng.randint(1, 200)) for _ in range(30)]
    return [
        *texts, base, *near, base.upper(), base.replace(" ", "\n"), base + " ", None, None, "", " \t\n", "one two",
        "one  two", "Ünï cödé 　 text " * 20, _prose(rng, 30_000), "same same " * 400, texts[0] + base + texts[1],
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1000, t, ["a", "b", None][i % 3], "kept", i) for i, t in enumerate(_texts())]
    schema = "doc_id long, text string, source string, component string, size int"
    return spark.createDataFrame(rows, schema).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture
def nothing(docs):
    return docs.where("false")


def test_exact_duplicates(docs, texts, nothing):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append(i)
    expected = {}
    for t, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        expected |= {i: (keep, len(ids), i == keep, hashlib.sha256(t.encode()).hexdigest()) for i in ids}
    for limit in (1 << 25, 1_000):
        got = {r[0]: tuple(r[1:]) for r in exact_duplicates.exact_duplicates(docs, limit).collect()}
        assert got == expected
    assert exact_duplicates.exact_duplicates(nothing).count() == 0


def test_owner_trie_keeps_prefixes_apart():
    trie = exact_duplicates.OwnerTrie()
    for i, t in enumerate([b"abc", b"ab", b"abd", b"", b"abc", b"b"]):
        trie.add(t, (len(t), i))
    assert {t: (o[1], n) for t, o, n in trie.take()} == {b"abc": (0, 2), b"ab": (1, 1), b"abd": (2, 1), b"": (3, 1), b"b": (5, 1)}
    assert not list(trie.take())


def _shingles(text: str) -> set:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = WORDS.findall(low)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _near_components(texts: dict[int, str]) -> dict[int, tuple[int, int, bool]]:
    sets = {i: _shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), c, c == i) for i, c in component.items()}


def test_near_duplicates(docs, texts, nothing):
    got = {r[0]: tuple(r[1:]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == _near_components(texts)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_among_texts_on_one_template(spark):
    # All share just under 75% by their template; each has one partner that shares more.
    rng = random.Random(6)
    template, texts = _prose(rng, 259), {}
    for i in range(0, 600, 2):
        own = _prose(rng, 8)
        texts |= {j: f"{template} {own} {_prose(rng, 37)}" for j in (i, i + 1)}
    expected = _near_components(texts)
    assert len({c for _, c, _ in expected.values()}) == 300
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in near_duplicates.near_duplicates(table).collect()} == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert set(map(tuple, components.connected_components(links).collect())) == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_mix_meets_targets(docs, texts, nothing):
    # One text holds most words here; without it the rest can be mixed to the word.
    docs = docs.where("text IS NULL OR length(text) < 50000")
    texts = {i: t for i, t in texts.items() if len(t) < 50_000}
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    total, sources = sum(r["size"] for r in rows), {}
    for r in rows:
        assert r["size"] == len(WORDS.findall(texts[r.doc_id])) and r.taken == r["size"] * r.repeats and r.repeats <= 3
        sources.setdefault(r.source, [r.source_size, r.target, 0])[2] += r.taken
    assert sum(s[1] for s in sources.values()) == pytest.approx(total)
    assert all(s[1] <= 3 * s[0] and abs(s[2] - s[1]) <= 0.01 * s[1] for s in sources.values())
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=str)
    assert mixing.mix_sources(nothing).count() == 0


def test_budget_is_filled_as_well_as_it_can_be():
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes = rng.choice(np.arange(1, 40), 4, replace=False)
        have = rng.integers(1, 4, 4)
        budget = int(rng.integers(0, (sizes * have).sum() + 1))
        sums = {int((np.array(x) * sizes).sum()) for x in np.ndindex(*(have + 1))}
        take = mixing.choose_counts(sizes, have, budget)
        assert (take <= have).all() and int((take * sizes).sum()) == max(s for s in sums if s <= budget)


def test_packing_restores_every_document(docs, texts, nothing):
    pieces = packing.token_pieces(docs).cache()
    placed = packing.pack_pieces(pieces.drop("ids"), part_pieces=20).cache()
    rows = placed.collect()
    assert len(rows) == pieces.count() and all(0 < r.length <= 1024 for r in rows)
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for own in held.values():
        ends = [0, *(o + n for o, n in sorted(own))]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 1024
    sequences = {r.sequence_id: bytes(r.ids) for r in packing.packed_sequences(pieces, placed).collect()}
    back = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(back[r.doc_id]) == 4 * r.start
        back[r.doc_id] += sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
    end = np.array([2], np.uint32).tobytes()
    assert back == {i: token_ids()(t) + end for i, t in texts.items()}
    assert packing.pack_pieces(packing.token_pieces(nothing).drop("ids")).count() == 0


def test_exchanges_never_cost_sequences(spark, monkeypatch):
    lengths = np.random.default_rng(11).integers(200, 700, 200).tolist()
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")

    def sequences() -> int:
        placed = packing.pack_pieces(pieces, part_pieces=20)
        assert placed.count() == len(lengths)
        return placed.select("sequence_id").distinct().count()

    exchanged = sequences()
    monkeypatch.setattr(packing, "EXCHANGES", 1)
    assert exchanged <= sequences()


def test_token_ids_match_the_tokenizers_library(texts):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a  b", "a \n b", " lead", "tail ", "a\n \nb", "a\t b", "it's  we'll", "x  y", "a   \n", "  ", "1 2  3"]
    odd += ["<|endoftext|>", "a <|endoftext|> b", "a<|endoftext|><|endoftext|>  b", "<|endoftext|", " <|endoftext|>\n"]
    for text in [*texts.values(), *odd]:
        assert np.frombuffer(token_ids()(text), np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(30):
        lengths = rng.integers(1, 1025, rng.integers(1, 60))
        assert packing.fewest_sequences(lengths, 1024) <= packing.best_fit(lengths, 1024)[2]
    assert packing.fewest_sequences(np.full(9, 600), 1024) == 9


def test_quality_ranks_held_out_documents(spark):
    rng = random.Random(5)
    rows = [(i, _prose(rng, 80) if i % 4 else "BUY!! NOW!! $$$ " * 20, int(i % 4 > 0)) for i in range(400)]
    rows += [(1000, None, None), (1001, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.score_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    wrong = got.join(table, "doc_id").where("held_out AND predicted != quality AND doc_id < 1000")
    assert got.count() == 402 and wrong.count() == 0 and got.where("score BETWEEN 0 AND 1").count() == 402
    unlabelled = quality.score_quality(table, table.where("false").select("doc_id", "quality"))
    assert unlabelled.where("predicted = 1").count() == 402


def test_quality_learns_from_every_label(spark):
    # Made-up features: one of 600 documents is bad, and it alone has any digits.
    rows = [(i, i != 77, *(float(f == "digits" and i == 77) for f in quality.FEATURES)) for i in range(600)]
    known = spark.createDataFrame(rows, "doc_id long, good boolean, " + ", ".join(f"{f} double" for f in quality.FEATURES))
    weights, limit = quality.fit_pairs(known, block=50)
    digits = weights[quality.FEATURES.index("digits")]
    assert digits < 0 and digits < limit < 0


def test_repeats_are_removed_to_the_byte(docs, texts, nothing):
    seen = defaultdict(int)
    data = {i: t.encode() for i, t in texts.items()}
    for t in data.values():
        for s in range(len(t) - 399):
            seen[t[s : s + 400]] += 1
    for r in repeats.remove_repeats(docs).collect():
        t = data[r.doc_id]
        gone = np.zeros(len(t), bool)
        for s in range(len(t) - 399):
            if seen[t[s : s + 400]] > 1:
                gone[s : s + 400] = True
        assert bytes(r.kept) == np.frombuffer(t, np.uint8)[~gone].tobytes() and r.n_bytes == len(t)
        assert sum(x.end - x.start for x in r.removed) == gone.sum()
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeats_of_rows_that_share_an_id(spark, tmp_path):
    rng = random.Random(12)
    a, b, c = (_prose(rng, 150) for _ in range(3))
    # One id with two texts, a row landed twice, and one without an id; "ü" is cut in the middle by the second copy.
    rows = [(1, a + "x" + b), (1, c + "ü"), (2, b + "y"), (3, c + "û"), (4, "own " * 3), (4, "own " * 3), (None, a)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, r.kept_text) for r in repeats.strip_corpus(spark, str(tmp_path)).collect()))
    expected = [
        (0, len(a), 0, 0, a), (1, len(a + b) + 1, len(b), 1, a + "x"), (1, len(c) + 2, len(c) + 1, 1, "\ufffd"),
        (2, len(b) + 1, len(b), 1, "y"), (3, len(c) + 2, len(c) + 1, 1, "\ufffd"), (4, 12, 0, 0, "own " * 3), (4, 12, 0, 0, "own " * 3),
    ]
    assert got == sorted(expected)


def test_fingerprints(docs, texts, nothing):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs, neighbours=9).collect()}
    order = sorted(texts, reverse=True)
    assert len(rows) == len(order)
    prints = {}
    for i, after in zip(order, order[1:] + order[:1]):
        n = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - n] + texts[after][:n]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(texts[i])
        assert prints.setdefault(texts[i], rows[i].fingerprint) == rows[i].fingerprint
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
    assert fingerprints.compare_with_edits(nothing).count() == 0


def test_every_text_but_the_empty_one_has_a_fingerprint():
    rng = random.Random(4)
    texts = [_prose(rng, 60)[:n].encode() for n in range(1, 200)] + [b"buy now " * 500, b"buy now " * 501, b"ab" * 900, b"a" * 700]
    ranks = np.random.default_rng(4).permutation(fingerprints.PAIRS + 1).astype(np.uint64)
    *prints, empty = fingerprints.fingerprints([*texts, b""], ranks)
    assert empty == b"" and all(prints)
    assert all(fingerprints.likeness(a, b) < 1 for a, b in combinations(prints, 2))


def test_equal_pairs_are_counted_exactly():
    data = np.frombuffer(_prose(random.Random(1), 40).encode(), np.uint8)
    got = fingerprints.equal_pairs(data)
    for s in range(len(got)):
        n = np.bincount(data[s : s + 64])
        assert got[s] == (n * (n - 1) // 2).sum()


def test_domain_scores_prefer_the_target(spark, nothing):
    rng = random.Random(8)
    common = [_prose(rng, 1) for _ in range(40)], [_prose(rng, 1).upper() + "z" for _ in range(40)]
    rows = [(i, " ".join(rng.choices(common[i % 2], k=60))) for i in range(60)] + [(100, None), (101, " ")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in domain_scores.score_by_domain(table, table.where("doc_id % 2 = 1 AND doc_id < 30")).collect()}
    assert max(got[i].difference for i in range(31, 60, 2)) < min(got[i].difference for i in range(0, 60, 2))
    assert got[100].n_words == 0 and got[101].difference == 0 and len(got) == 62
    assert domain_scores.score_by_domain(nothing, nothing).count() == 0


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 30])
def test_domain_scores_match_plain_counts(spark, docs, texts, block_bytes):
    words = {i: [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORDS.findall(t)] for i, t in texts.items()}
    targets = {i for i in texts if i % 3 == 0}
    vocabulary = len({w for own in words.values() for w in own})

    def grams(own):
        return Counter(own) + Counter(zip(own, own[1:]))

    def loss(i, counts, size):
        total, before = 0.0, None
        for w in words[i]:
            p = (counts[w] + 1) / (size + vocabulary)
            if before is not None:
                p = (counts[before, w] + 16 * p) / (counts[before] + 16)
            total, before = total - math.log(min(p, 1)), w
        return total / max(len(words[i]), 1)

    everything, target = (sum((grams(words[i]) for i in ids), Counter()) for ids in (texts, targets))
    got = domain_scores.score_by_domain(docs, docs.where("doc_id % 3 = 0"), block_bytes).collect()
    assert len(got) == len(texts)
    for r in got:
        own = grams(words[r.doc_id])
        for model, ids, value in ((everything, set(texts), r.corpus_loss), (target, targets, r.target_loss)):
            counts = Counter(model)
            if r.doc_id in ids:
                counts.subtract(own)
            size = sum(len(words[i]) for i in ids - {r.doc_id})
            assert math.isclose(loss(r.doc_id, counts, size), value, abs_tol=1e-9)


def _pages():
    page = "<html><body><p>" + "made up page " * 12 + "</p></body></html>"
    return [(5, "http://a/b c", page), (2, None, page), (9, "http://x/", page), (3, "u", "<p>x"), (4, "u", "<p>x"), (6, "v", None),
            (7, "w", "WARC/1.1\r\n\r\nfake " * 20)]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, tmp_path, compression):
    pages = spark.createDataFrame(_pages(), "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), compression)
    got = {int(r.record_id): r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == 7 and {i: (r.kind, r.refers_to) for i, r in got.items() if r.kind != "response"} == {
        5: ("revisit", "2"), 9: ("revisit", "2")
    }
    for i, _, html in _pages():
        assert got[i].digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert got[i].kind == "revisit" or bytes(got[i].payload).decode() == (html or "")


def test_salvage_recovers_records_after_damage(spark):
    pages = spark.createDataFrame([(i, "u", f"made up {i} " * 30) for i in range(5)], "page_id long, url string, html string")
    records = [(r.record + "\r\n").encode() for r in warc.page_records(pages).collect()]
    for kind in (bytes, gzip.compress):
        parts = [kind(r) for r in records]
        damaged = bytearray(parts[2])
        damaged[-40] ^= 255
        parts[2] = bytes(damaged)
        data = b"junk" + b"".join(parts)
        found = list(warc.salvage(data))
        gaps = [(r.start, r.end) for r in found if r.kind == "gap"]
        start = 4 + len(parts[0]) + len(parts[1])
        assert gaps == [(0, 4), (start, start + len(parts[2]))]
        assert sum(r.kind == "response" for r in found) == 4


def _record(i: int, digest: str | None = None) -> bytes:
    # Made up for the test, in the form that crawlers write.
    body = hashlib.sha512(b"%d" % i).hexdigest().encode() * 20
    digest = digest or "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}"
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_salvage_checks_digests_of_other_kinds():
    wrong = "sha1:" + "A" * 32
    data = _record(0) + _record(1, "blake9:xyz") + _record(2, wrong) + _record(3)
    assert [r.record_id for r in warc.salvage(data)] == ["0", "1", None, "3"]


def test_salvage_reads_a_damaged_member_up_to_the_damage():
    records = [_record(i) for i in range(200)]
    bad = gzip.compress(b"".join([*records[:5], _record(5, "sha1:" + "A" * 32), *records[6:9]]))
    after = gzip.compress(records[9])
    found = list(warc.salvage(bad + after))
    assert [r.record_id for r in found] == [*"01234678", None, "9"]
    assert (found[8].start, found[8].end) == (0, len(bad))
    packed = gzip.compress(b"".join(records))
    broken = bytearray(packed)
    broken[len(packed) // 2 : len(packed) // 2 + 50] = b"\xff" * 50
    for data in (packed[: len(packed) // 2], bytes(broken)):
        found = [r.record_id for r in warc.salvage(data + after)]
        assert found[:80] == [str(i) for i in range(80)] and found[-2:] == [None, "9"]


def test_main_text_of_made_up_pages():
    long = "A sentence of the article that says something. " * 6
    page = f"""<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
      <main><h1>Head &amp; line</h1><p>{long}<p>Short.<div class="ad-box">Buy</div><script>var a = "<p>no</p>";</script>
      <p>Two\n  lines<br>here</p><section id="comments"><p>{long}</p></section></main>
      <aside>{long}</aside><div class="cookie-notice">Cookies</div><footer>End</footer></body></html>"""
    assert main_text.main_text(page) == "\n".join(["Head & line", long.strip(), "Short.", "Two lines here"])
    assert main_text.main_text("") == "" and main_text.main_text("<nav>a</nav>") == ""


def test_main_text_without_an_article_element():
    long = "A sentence of the text that says something. " * 6
    menu = "".join(f"<li><a href=x>Menu {i}</a>" for i in range(8))
    page = f"""<body><div><ul>{menu}</ul></div><table><tr><td>Buy<td>now</table><div>A notice.</div><div><h1>Head</h1>
      <p>{long}<p>Short.<ul><li>One<li>Two</ul><p>{long}<p>End.</div><div>Copyright</div><div><ul>{menu}</ul></div></body>"""
    assert main_text.main_text(page).split("\n") == ["Head", long.strip(), "Short.", "One", "Two", long.strip(), "End."]


def test_main_text_of_several_articles():
    long = "A sentence of the text that says something. " * 6
    page = f"<main><h1>Head</h1><article><p>{long}<p>a</article><article><p>b<p>{long}{long}</article></main>"
    assert main_text.main_text(page).split("\n") == ["Head", long.strip(), "a", "b", (long + long).strip()]


@pytest.mark.parametrize("start", [
    "<div class='content has-sidebar'>", "<article class='post comments-open'>", "<p class='ad'>Buy<p>",
    "<ul><li class='ad'>Buy<li>", "<table><tr class='ad'><td>Buy<tr><td>", "<form>",
])
def test_main_text_in_or_after_marked_elements(start):
    long = "A sentence of the text that says something. " * 6
    assert main_text.main_text(f"<body>{start}{long}<p>{long}</body>") == f"{long.strip()}\n{long.strip()}"


def test_pipeline_keeps_rows_without_an_id_and_one_of_a_repeated_row(spark, tmp_path):
    rng = random.Random(9)
    texts = [_prose(rng, 50) for _ in range(20)]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(3, texts[3], "a"), (4, _prose(rng, 50), "a")]
    rows += [(None, _prose(rng, 50), "a"), (None, _prose(rng, 50), "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0").collect()
    assert Counter(r.doc_id for r in got) == Counter([*range(20), 4, None, None])
    assert len({r.row_key for r in got}) == len({r.ids_crc32 for r in got}) == 23


def test_word_counts_match_sql(spark, sf001):
    got = mixing.mix_corpus(spark, sf001).agg(F.sum("size"), F.sum("taken")).first()
    sql = f"SELECT sum(len(regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+'))) FROM read_parquet('{sf001}/documents.parquet')"
    assert got[0] == duckdb.sql(sql).fetchall()[0][0]
