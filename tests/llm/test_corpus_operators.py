"""Text operators against brute force, exact round trips and held-out accuracy. Texts are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmetrics.llm import (decontamination, language_id, near_duplicates, page_text, personal_data,
                             piece_sampling, quality_ranking, quality_rules, token_files)
from starmetrics.llm.staging import Staged
from starmetrics.llm.textscan import blocks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "\n\n", "a", "é ü  z ", "日本 語", "x" * 5000, "a b " * 3000]


def texts(n=60, seed=1):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo", "zu", "")]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(30, 90))) + "." for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    plain = texts()
    near = [t.replace(" ", "  ", 3) for t in plain[:5]] + [t + " extra" for t in plain[:10]] + plain[:3]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(plain + near + ODD)]
    return spark.createDataFrame(rows + rows[-2:] + [(None, plain[0], None, None, None)], SCHEMA).repartition(3).cache()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_brute_force(docs):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    group = {i: i for i, _ in rows}
    for _ in range(4):
        for i, x in rows:
            for j, y in rows:
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates.near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(x), group[i]) for i, x in rows}
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.schema == docs.schema
    ids = Counter(r.doc_id for r in kept.collect() if r.text and r.text.strip() and r.doc_id is not None)
    assert ids == Counter({group[i] for i, x in rows if x})


def test_a_notice_does_not_part_a_text_from_its_copies(spark):
    # The long text makes shingles with two places count as rare.
    p, s, notice = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("p", 84), ("s", 84), ("q", 18)))
    rows = [p, s] * 40 + [f"{p} {notice}", f"{s} {notice}", "a " * 600_000]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: i % 2 if i < 82 else i for i in range(83)}


def test_texts_around_one_passage_are_not_all_compared(spark, monkeypatch):
    saved = {}

    class Recorded(Staged):
        def save(self, df, name):
            saved[name] = super().save(df, name)
            return saved[name]

    monkeypatch.setattr(near_duplicates, "Staged", Recorded)
    passage = " ".join(f"p{i}" for i in range(89))
    rows = [(n, " ".join([passage, *(f"own{n}x{i}" for i in range(15))])) for n in range(60)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in got) and len(got) == 60
    assert saved["pairs"].count() < 60


def test_quality_rules_keep_clean_and_drop_junk(spark):
    clean = texts(40)
    junk = ["word### other$$$ more%%% " * 10, "LOUD!! WORDS!! HERE!! AGAIN!! " * 12, "same same same same " * 20]
    rows = [(i, t, None, None, None) for i, t in enumerate(clean + junk + ODD)]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, SCHEMA))
    assert kept.schema.simpleString() == spark.createDataFrame(rows, SCHEMA).schema.simpleString()
    assert {r.doc_id for r in kept.collect()} == set(range(len(clean)))


def test_ranking_orders_held_out_rows():
    rng = np.random.default_rng(0)
    x = rng.random((400, 3))
    good = x[:, 0] > 0.3
    ranking = quality_ranking.fit_ranking(x[:200], good[:200])
    score = x[200:] @ np.array(ranking.weights)
    assert ((score > ranking.threshold) == good[200:]).mean() > 0.95


def test_pieces_are_found_by_their_hashes_where_low_bits_agree():
    vocabulary = piece_sampling.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL))
    assert vocabulary.slot_size > 1
    other = vocabulary.hashes ^ np.uint64(1 << 40)
    at, found = vocabulary.find(np.concatenate([other, vocabulary.hashes]))
    assert (at == len(other) + np.arange(len(other))).all() and (found == np.arange(len(other))).all()


def test_samples_are_distinct_and_follow_their_probabilities():
    vocabulary = piece_sampling.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL))
    column, first = pa.array(["the cat"] * 8000), Counter()
    for block in blocks(column):
        for samples in piece_sampling.sample_block(block, np.arange(block.n, dtype=np.uint64) * np.uint64(977), vocabulary, 3):
            assert len({tuple(s.ids) for s in samples}) == 3
            first[tuple(samples[0].ids), round(samples[0].log_prob, 6)] += 1
    for (_, log_prob), n in first.most_common(2):
        assert abs(n / 8000 - math.exp(log_prob)) < 0.03


def test_segmentations_decode_to_their_texts(docs):
    rows = piece_sampling.sampled_pieces(docs).collect()
    assert all(r.decoded for r in rows) and {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}


def test_personal_data_spans_and_redaction(spark):
    text = "Call +1 (555) 234-5678, mail jo.d@example.com, from 10.0.0.1 and 300.1.1.1 with 4111 1111 1111 1111."
    found = [text[a:b] for _, a, b in personal_data.pattern_spans(text)]
    assert found == ["jo.d@example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 234-5678"]
    rows = [(i, t, None, None, None) for i, t in enumerate([text, "Nothing here.", None, "1" * 50_000, "a@" * 20_000])]
    clean = {r.doc_id: r for r in personal_data.redact_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert "example.com" not in clean[0].text and clean[0].n_chars == len(clean[0].text)
    assert clean[1].text == "Nothing here." and clean[2].text is None


def test_a_label_reaches_a_distant_repetition():
    unary = np.zeros((18, 5))
    unary[0, 0] = 1.0
    field = personal_data.Field(unary, np.zeros((5, 5)), 4.0 * np.eye(5))
    text = "+1 (555) 234-5678 then many words, and 234-5678 again"
    base, added = personal_data.find_spans(text, field)
    assert len(base) == 1 and [text[a:b] for _, a, b in added] == ["234-5678"]


@pytest.mark.parametrize("repeats", [1, 2, 5, 30])
def test_every_repetition_of_a_known_number_is_found(repeats):
    unary = np.zeros((18, 5))
    unary[0, 0] = 1.0
    field = personal_data.Field(unary, np.zeros((5, 5)), 4.0 * np.eye(5))
    text = "+1 (555) 234-5678" + " then many words, and 234-5678 again" * repeats
    _, added = personal_data.find_spans(text, field)
    assert [text[a:b] for _, a, b in added] == ["234-5678"] * repeats


def test_languages_of_held_out_texts():
    rng = random.Random(3)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    kinds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ver", "ein"]}
    known = [(make(p), k) for k, p in kinds.items() for _ in range(20)]
    network = language_id.train([t for t, _ in known], [k for _, k in known], steps=80)
    p = network.pooled(pa.array([make(kinds["aa"]), make(kinds["bb"]), None, "123 !"]))
    assert [network.languages[i] for i in p[:2].argmax(1)] == ["aa", "bb"] and not p[2:].any()


def test_benchmark_passages_are_found_and_cut(spark):
    items = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(14))), (2, "short item"), (3, None), (3, "")],
                                  "item_id long, text string")
    rows = ["Start W3 w4, w5 w6 w7 w8 w9 w10 w11 w12 end", "w0 w1 w2 no", "a Short ITEM here", *ODD]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(rows)], SCHEMA)
    found = {r.doc.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert [(found[i].n_hit, found[i]["items"]) for i in range(3)] == [(10, [1]), (0, []), (2, [2])]
    clean = decontamination.remove_passages(docs, items)
    assert not decontamination.contamination(clean, items).where("n_hit > 0").count()
    assert clean.orderBy("doc_id").first().text == "Start  end"
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_token_files_equal_whole_encoding(spark, docs, tmp_path):
    path = str(tmp_path / "ids")
    marked = ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|>b  <|endoftext|> c", "<|endoftext| >", " <|endoftext|>\n"]
    docs = docs.unionByName(spark.createDataFrame([(1000 + i, t, None, None, None) for i, t in enumerate(marked)], SCHEMA))
    token_files.write_token_files(docs, path)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start, expected = 0, []
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_index(spark, path).collect()), key=lambda r: r[1]) == expected


def test_main_text_of_pages(spark):
    page = ("<body><nav>Menu</nav><div class='cookie-notice'>Cookies</div>{open}<h1>T {n}</h1><p>One &amp; {n}<p>two <i>w</i>"
            "<form>f</form>{close}<div>Same on all</div><footer>F</footer></body>")
    rows = [(n, "https://a.example/x", page.format(n=n, open="<article>" if n % 2 else "", close="</article>" if n % 2 else ""))
            for n in range(12)] + [(90, None, None), (91, "bad", ""), (92, "http://[", "<p>only" + "<b" * 9000)]
    got = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[n] == f"T {n}\nOne & {n}\ntwo w" for n in range(12)), got
    assert got[90] == got[91] == "" and got[92].startswith("only")


def test_copies_of_an_article_keep_their_text(spark):
    quoted = "<article><h1>Quoted</h1><blockquote>Only here</blockquote><p>End</article>"
    rows = [(n, f"https://a.example/{n}", quoted if n < 6 else f"<article><h1>T {n}</h1><p>Text {n}</article>")
            for n in range(12)]
    got = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: "Quoted\nOnly here\nEnd" if n < 6 else f"T {n}\nText {n}" for n in range(12)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.keep_one_of_each_group(none), quality_rules.keep_good_documents(none),
                   decontamination.remove_passages(none, items), personal_data.redact_documents(none),
                   piece_sampling.sampled_pieces(none), language_id.with_language(none, language_id.train_on(none))):
        assert result.count() == 0


def test_texts_without_letters_have_no_language(spark):
    network = language_id.train(["the cat and the dog", "der Hund und die Katze"] * 20, ["en", "de"] * 20)
    texts = ["— “…” –", "🙂 🙂", "１２３ ４５", "12 - 3", None, "the dog", "Ж"]
    rows = language_id.with_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), network)
    assert [r.lang_pred == "und" for r in rows.orderBy("doc.doc_id").collect()] == [True] * 5 + [False] * 2
