"""Operators that answer for each text by itself: page text, language, quality, toxicity, tokens, fingerprints."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from flightlake.llm import bpe, fingerprints, html_text, language, quality, toxicity

DOCS = "doc_id long, text string, lang string, source string, score double, label int"


def texts_of(kind: str, count: int, rng: np.random.Generator) -> list[str]:
    """Texts made up for the test: syllables of one of two invented languages."""
    parts = {"aa": ["the", "ing", "er", "on", "sh", "wh"], "bb": ["ción", "ñas", "que", "lla", "ez", "or"]}[kind]
    return [" ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(int(rng.integers(5, 60)))) for _ in range(count)]


@pytest.fixture(scope="module")
def two_languages(spark):
    rng = np.random.default_rng(0)
    rows = [(i, t, k, "s", 0.0, 0) for i, (k, t) in enumerate((k, t) for k in ("aa", "bb") for t in texts_of(k, 150, rng))]
    odd = [(1000, None, None, None, None, None), (1001, "", "aa", "s", 0.0, 0), (1002, "12 34 !?", "bb", "s", 0.0, 0), (1003, rows[0][1] * 300, "aa", "s", 0.0, 0), (1003, rows[0][1] * 300, "aa", "s", 0.0, 0)]
    return spark.createDataFrame(rows + odd, DOCS)


def test_language_of_held_out_texts(two_languages):
    found = language.identify_languages(two_languages).collect()
    truth = {r.doc_id: r.lang for r in two_languages.collect()}
    assert len(found) == 305
    held = [r for r in found if r.held_out and r.doc_id < 1000]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.95
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found)


def test_language_filter_keeps_columns_and_drops_texts_without_letters(two_languages):
    kept = language.keep_identified(two_languages)
    assert kept.columns == two_languages.columns
    assert {1000, 1001, 1002}.isdisjoint(r.doc_id for r in kept.collect())
    assert kept.count() == 302


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert language.identify_languages(docs).count() == 0
    assert quality.score_quality(docs, labels).count() == 0
    assert toxicity.score_toxicity(docs, labels).count() == 0
    assert quality.keep_good(docs, labels).count() == 0
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_quality_finds_shouting(spark):
    rng = np.random.default_rng(1)
    texts = texts_of("aa", 300, rng)
    rows = [(i, t.upper().replace(" ", "!! ") if i % 3 == 0 else t, "aa", "s", 0.5, 1) for i, t in enumerate(texts)] + [(900, None, None, None, None, None), (901, "", None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    held = [r for r in found.values() if r.held_out and r.doc_id < 900]
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.95
    assert found[900].score == found[901].score == 0
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and 150 < kept.count() < 250


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    texts = [b"One two three. " * 40, b"", b"ABC!! " * 100]
    data = lambda held: (np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)]))
    together = quality.passages(*data(texts))[0]
    apart = np.concatenate([quality.passages(*data([t]))[0] for t in texts])
    assert np.allclose(together, apart)


def test_toxicity_learns_stems_and_marks_clauses(spark):
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for i, text in enumerate(texts_of("aa", 400, rng)):
        words = text.split()
        if i % 4 == 0:  # "grolf…" is an insult invented for the test
            words.insert(len(words) // 2, "grolf" + str(rng.choice(["en", "ing", "er"])))
        rows.append((i, " ".join(words), "aa", "s", 0.0, 0))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, None, None, None, None), (900, None, None, None, None, None)], DOCS)
    found = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(found) == 402 and len(held) > 40
    assert np.mean([r.predicted == int(r.doc_id % 4 == 0) for r in held]) > 0.97


def test_toxicity_scores_clauses():
    lexicon = toxicity.Lexicon({"gro": 2.0})  # "grolf" is an insult invented for the test
    score = lambda text: sum(insult for insult, _ in toxicity.clause_scores(text, lexicon))
    assert score("You are a grolf.") == score("A grolf, that is what you are.") == 2.0
    assert score("A grolf.") == score("You came. A grolf!") == 1.0
    assert 0 < score("You are not a grolf.") < score("He said: you are a grolf.") < 0.5
    assert toxicity.clause_scores("I will hurt you. They will not burn it", lexicon) == [(0.0, 1.0), (0.0, toxicity.NEGATED)]
    assert toxicity.clause_scores("To burn wood. Or not", lexicon) == toxicity.clause_scores("", lexicon) == []


def test_aimed_insults_score_above_negated_and_reported_ones(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i, text in enumerate(texts_of("aa", 600, rng)):
        rows.append((i, text + (". You are a grolfing." if i % 3 == 0 else ". You are a friend."), int(i % 3 == 0)))
    asked = ["You are a grolfing.", "You are not a grolfing.", "He said: you are a grolfing."]
    rows += [(5000 + i, texts_of("aa", 1, np.random.default_rng(9))[0] + ". " + t, None) for i, t in enumerate(asked)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(df, df.select("doc_id", "toxic")).collect()}
    assert found[5000].predicted == 1 and found[5001].predicted == found[5002].predicted == 0
    assert found[5000].score > max(found[5001].score, found[5002].score) + 0.3


def test_toxicity_reads_every_word_between_spaces():
    lexicon = toxicity.Lexicon({"gro": 2.0})  # "grolf" is an insult invented for the test
    for text in ("total/grolf", "end.Grolf", "_grolf_", "l'grolf", "(a)grolf"):
        assert toxicity.clause_scores(text, lexicon) == [(1.0, 0.0)], text
    assert toxicity.clause_scores("you,grolf", lexicon) == [(2.0, 0.0)]
    assert toxicity.clause_scores("isn't,grolf", lexicon) == [(toxicity.NEGATED, 0.0)]


def test_tokens_equal_the_tokenizers_library(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(3)
    texts = [None, "", " ", "a<|endoftext|>b", "don't  stop\n\n now", "日本語 🎉", "a" * 5000, "x  y \t z\x1c\x85"]
    texts += ["".join(rng.choice(list("abcdehinorst'  \n,.é0129"), 80)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    library = tokenizers.Tokenizer.from_file(path)
    for row in bpe.encode_documents(docs, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == (texts[row.doc_id] or "")


def test_page_text():
    forest = html_text.trained()
    page = "<html><head><title>T</title><style>p{}</style><script>x='</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>About</a></li></ul></nav><article><h1>A  title</h1><p><b>One &amp; two,\n three four five six seven.<br><p>Second block, with more words in it.</p><div class='comments'><p>nice</p></div></article><footer>&copy; someone</footer></body></html>"
    assert html_text.main_texts([page, None, "", "<p", "<article><p>cut off here, in the middle of a"], forest)[:3] == ["A title\n\nOne & two, three four five six seven.\n\nSecond block, with more words in it.", "", ""]


def test_scripts_that_compare_do_not_hide_the_article():
    article = "<article><h1>A title</h1><p>One two, three four five six seven eight.</p><p>Second block, with more words in it.</p></article>"
    script = "<script>for(var i=0;i<n;i++){f(i)}</script>"
    _, blocks = html_text.parse(f"<body>{script}{article}<svg>{script}</svg><p>Last</p></body>")
    assert [text for _, text in blocks] == ["A title", "One two, three four five six seven eight.", "Second block, with more words in it.", "Last"]


@pytest.mark.parametrize("fault", ['<a href="/x"">linked</a>', "<img alt=Bob's src=x>", "<button>Go", "<select><option>one", "<noscript>", "<a title='x' 'y' b=\"\" \">linked</a>"])
def test_faulty_tags_neither_show_nor_hide_text(fault):
    texts = ["One two, three four five six seven eight.", "The second block isn't short, it has more words.", "It's the last block, which ends the page."]
    page = f"<body><article><p>{texts[0]}</p>{fault}<p>{texts[1]}</p><p>{texts[2]}</p></article></body>"
    text = html_text.main_texts([page], html_text.trained())[0]
    assert all(t in text for t in texts) and not set("<>=") & set(text)


def test_page_text_of_unseen_layouts():
    forest, rng = html_text.trained(), np.random.default_rng(77)
    right = total = 0
    for _ in range(150):
        nodes, blocks = html_text.parse(html_text.generated_page(rng))
        kept = html_text.decode(nodes, forest.probabilities(html_text.describe(nodes)))
        assert all(kept[n.parent] for n, k in zip(nodes, kept) if k and n.parent >= 0)
        right += sum(kept[node] == (html_text.MARK in text) for node, text in blocks)
        total += len(blocks)
    assert right / total > 0.95


def test_fingerprints_survive_an_insertion(spark):
    rng = np.random.default_rng(4)
    text = texts_of("aa", 1, rng)[0] + " " + " ".join(texts_of("bb", 40, rng))
    rows = [(1, text, "inserted words " + text, 5.0), (1, text, text, 5.0), (2, None, "", 5.0), (3, text, None, 5.0)]
    found = fingerprints.fingerprint_texts(spark.createDataFrame(rows, "id long, text string, other string, near double"), ["text", "other"]).collect()
    assert [r.near for r in found] == [5.0] * 4
    assert 0.95 < found[0].near_other < 1 and [r.near_other for r in found[1:]] == [1.0, 1.0, 0.0]
    assert found[0].text_fingerprint == found[1].other_fingerprint and found[2].text_fingerprint == ""
    sizes = [int(c.split(":")[1]) for c in found[0].text_fingerprint.split()]
    assert sum(sizes) == len(text.encode())
