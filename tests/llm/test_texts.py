"""Decontamination, toxicity, languages, likelihoods, mixing, chats and pages on small rows
made up for the tests."""

import math
import random
import re
import time

import pytest

import corpus_pipeline
from airshed.llm import chat, decontamination, language, mixing, pages, scoring, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(seed, n, letters, length=60):
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(40)]
    return [". ".join(" ".join(rng.choices(words, k=8)) for _ in range(length // 8)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    plain = _texts(1, 100, "abcde")
    rows = [(i, t, "aa", "s", 1) for i, t in enumerate(plain[:60])]
    rows += [(100 + i, t, "zz", None, None) for i, t in enumerate(_texts(2, 30, "vwxyz"))]
    rows += [(200 + i, t.replace(". ", ". badword ", 1 + i % 3), "aa", "s", 1) for i, t in enumerate(plain[60:])]
    return spark.createDataFrame([*rows, (300, None, None, None, None), (301, "", "aa", "s", 0), (302, "12 34", None, "s", 5)], DOCS)


def test_benchmark_windows_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    items = [(i, " ".join(rng.sample(words, n))) for i, n in enumerate([30, 13, 5, 1, 40])] + [(9, None), (None, "odd one out")]
    texts = [" ".join(rng.choices(words, k=50)) + " " + (items[i % 5][1] or "").upper()[: 20 * i] for i in range(20)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for key, item in items:
            parts = split(item)
            for k in range(max(1, len(parts) - 12) if parts else 0):
                window = parts[k : k + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(key)
        assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(own), len(hit), {str(k) for k in found if k is not None})
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_hits_lead_to_the_original_text(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    passage = item.upper().replace(" ", ", é", 1).replace("é", "")
    rows = [(1, f"🙂 Öl -- {passage}! and more"), (1, "nothing here"), (None, item), (None, None), (2, item.replace("theta", "other")), (3, "x y " * 40_000 + item)]
    docs, items = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("a", item), ("a", item), ("b", "Öl")], "item_id string, text string")
    got = decontamination.benchmark_hits(docs, items).collect()
    assert [r.n_hit for r in got] == [16, 0, 15, 0, 0, 15] and got[0]["items"] == ["a", "b"]
    assert [rows[0][1][h.start : h.stop] for h in got[0].hits] == [f"Öl -- {passage}"]
    assert [rows[5][1][h.start : h.stop] for h in got[5].hits] == [item] and not got[5].contaminated


def test_characters_shared_by_words_make_no_hits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_LETTERS", [65, 66])
    one = decontamination.Benchmark([("a", "u v w x y z " * 3), ("b", "v u")], 13)
    assert one.passages(b"u v w x y z u v w x y z u x w v u".split()) == ([(0, 13), (15, 17)], {"a", "b"})


def test_toxic_sentences_are_found(spark, docs):
    labels = docs.selectExpr("doc_id", "CAST(doc_id BETWEEN 200 AND 299 AS INT) AS toxic")
    model = toxicity.train(docs, labels.where("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(got) == docs.count() and got[300].score == got[301].score == 0
    held_out = [i for i in got if i % 2]
    assert sum(got[i].predicted == (200 <= i < 300) for i in held_out) >= 0.95 * len(held_out)
    assert got[201].offending == [1, 2]
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_languages(docs):
    known = language.profiles(docs.where("doc_id % 3 > 0"))
    got = {r.doc_id: r for r in language.identify(docs, known).collect()}
    assert all(got[i].lang_pred == ("zz" if i >= 100 else "aa") for i in range(0, 130, 3) if i in got)
    assert {got[i].lang_pred for i in (300, 301, 302)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_likelihood_prefers_real_order(spark):
    rng = random.Random(6)
    cycle = "one two three four five six seven eight".split()
    rows = [(i, " ".join((cycle * 30)[i % 8 :])) for i in range(60)]
    network = scoring.train(spark.createDataFrame(rows, "doc_id long, text string"))
    mixed = rows[0][1].split()
    rng.shuffle(mixed)
    test = spark.createDataFrame([(1, rows[0][1]), (2, " ".join(mixed)), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in scoring.log_likelihoods(test, network).collect()}
    assert got[1].mean_log_likelihood > got[2].mean_log_likelihood + 0.5
    assert (got[3].n_tokens, got[3].log_likelihood, got[3].mean_log_likelihood) == (0, 0.0, None)


def test_every_word_is_learned(spark):
    text = " ".join(f"w{i}" for i in range(100, 120))
    network = scoring.train(spark.createDataFrame([(1, " ".join([text] * 5))], "doc_id long, text string"))
    # One step raises the bias of exactly the words that it predicts.
    assert (network.bias[:20] > 0).all() and (network.bias[20:] < 0).all()


@pytest.mark.parametrize("texts", [[], [""], ["one two"]])
def test_likelihoods_of_few_words(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = scoring.log_likelihoods(docs, scoring.train(docs)).collect()
    assert [r.n_tokens for r in got] == [len(t.split()) for t in texts]
    assert all((r.log_likelihood < 0) == (r.n_tokens > 0) for r in got)


def test_less_common_words_have_their_own_likelihood(spark):
    common = [f"w{i}" for i in range(100, 332)]
    rows = [(i, " ".join(common)) for i in range(40)] + [(50, "often " * 20 + "seven " * 10 + "rarer other")]
    network = scoring.train(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = ["w100 w101 often w102", "w100 w101 seven w102", "w100 w101 rarer w102", "w100 w101 never w102"]
    got = {r.doc_id: r.log_likelihood for r in scoring.log_likelihoods(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), network).collect()}
    assert got[0] - got[1] == pytest.approx(math.log(20 / 10), abs=1e-4)
    assert got[1] - got[2] == pytest.approx(math.log(10 / 1), abs=1e-4) and got[2] == pytest.approx(got[3])


def test_rates_reach_the_shares(docs):
    model = mixing.fit_domains(docs, "lang")
    got = mixing.mixing_rates(docs, model, {"aa": 1, "zz": 1})
    words = {r.domain: r.words for r in got.groupBy("domain").agg({"n_words": "sum"}).toDF("domain", "words").collect()}
    used = {r.domain: r.words for r in got.selectExpr("domain", "rate * n_words AS words").groupBy("domain").sum().toDF("domain", "words").collect()}
    assert words["aa"] > 1.5 * words["zz"] and used["zz"] == pytest.approx(used["aa"], rel=0.1)
    assert got.where("rate < 0").count() == 0 and got.count() == docs.count()
    assert {r.rate for r in mixing.mixing_rates(docs, None, {}).collect()} == {1.0}
    # A domain without a share keeps its part of the words, so here nothing changes.
    assert all(r.rate == pytest.approx(1, abs=1e-3) for r in mixing.mixing_rates(docs, model, {"aa": 1}).collect())
    with pytest.raises(ValueError, match="zz"):
        mixing.mixing_rates(docs, model, {"aa": 1, "zz": 0})
    copies = mixing.mixed(docs, model, {"aa": 1, "zz": 1})
    assert copies.select("doc_id").distinct().count() == docs.count() < copies.count()


def test_chats_round_trip(spark):
    odd = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", r"<\|im_end|> <\\|im_end|>", "<<<SYS>>", "", None, "50% %0A \\", "ü\n\n"]
    rows = [(i, t, r, odd[(i + t) % 8]) for i in range(8) for t, r in enumerate(["system", "user", "assistant", "user"])]
    rows += [(20, 0, "assistant", "a"), (21, 0, "us%er\nx", "b"), (22, 0, None, None), (23, 1, "user", "b"), (23, 0, "user", "a"), (23, 0, "user", "a")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.parse_conversations(formatted).collect()}
    for i, r in got.items():
        want = sorted([(t, role or "", text or "") for c, t, role, text in rows if c == i])
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in want]
        assert r.valid == (i < 20)
        assert r.formatted.count("<|im_start|>") == len(want) and "</s>" not in r.formatted
        assert sum(s.trained for s in r.segments) == sum(role == "assistant" for _, role, _ in want)


LONG = "a sentence of the article itself " * 12 + "ends"


@pytest.mark.parametrize("html,text", [
    ("<nav><ul><li><a href=x>Home</a></ul></nav><article><h1>T</h1><p>One <b>b</b>old&amp;\n new<p>Two</article><footer>F", "T One bold& new Two"),
    ("<body class='has-sidebar'><div id=cookie-notice>We use cookies</div><main>Text<aside>side</aside><div class=comments><p>nice</div></main>", "Text"),
    ("<article>a<script>var t='</p>';</script>b<style>p{}</style><form><input>mail</form></article>", "ab"),
    ("<div>" + "word " * 40 + "</div><div class=ad>buy</div>", "word " * 39 + "word"), ("", ""), (None, ""), ("<p", ""),
    # Titles, subheadings and short paragraphs stay where nothing marks the article.
    (f"<nav>Home</nav><h1>Title</h1><p>Short.</p><h2>Sub</h2><p>{LONG}</p><p>End.</p>", f"Title Short. Sub {LONG} End."),
    # Names that only share a word with those of surroundings mean something else.
    (f"<article><p class=share-price>Up 3</p><section id=social-history><p>{LONG}</p><p>Yes.</p></section></article>", f"Up 3 {LONG} Yes."),
    (f"<article><p>{LONG}</p><div class=share-buttons>Send it</div><ol id=commentList><li>{LONG}</ol></article>", LONG),
    # Links in a row are a menu, a link by itself is text.
    (f"<article><p>{LONG}</p><ul><li><a>Home</a><li><a>All our other news of today</a><li><a>About</a></ul><p>{LONG}</p><p><a>Source</a></p></article>", f"{LONG} {LONG} Source")])
def test_main_text(html, text):
    assert pages.main_text(html) == text


def test_blocks_match_a_plain_reading_of_the_rules():
    """Pages made of marked pieces: the text must be the kept pieces in order."""
    rng, page, want = random.Random(8), [], []
    for i in range(300):
        words = f"w{i} " * rng.choice([1, 3, 12, 60])
        kind = rng.choice(["p", "h2", "li", "nav", "aside", "form", "comment", "script", "header"])
        tag, name = ("div", " class=comments") if kind == "comment" else (kind, "")
        page.append(f"<{tag}{name}>{words}</{tag}>")
        want += words.split() if kind in ("p", "h2", "li") else []
    assert pages.main_text("".join(page)).split() == want
    inside = pages.main_text(f"<div>outside</div><main>{''.join(page)}</main>").split()
    # A header inside the article belongs to it.
    assert [w for w in inside if w in set(want)] == want and len(inside) > len(want) and "outside" not in inside


@pytest.mark.parametrize("html", ["<b>" * 60_000 + "x", "<i><p>" + "<b>" * 60_000 + "</i>" * 60_000, "<div>" * 60_000 + "x</p>" * 30_000, "<div><p>x" * 30_000])
def test_unclosed_tags_cost_linear_time(html):
    start = time.process_time()
    pages.main_text(html[: len(html) // 8])
    middle = time.process_time()
    pages.main_text(html)
    assert time.process_time() - middle < 25 * (middle - start) + 0.5


def test_pages_keep_their_columns(spark):
    got = pages.extract(spark.createDataFrame([(1, None, "old")], "page_id long, html string, text string")).collect()
    assert got == [(1, "")]


def test_stages_keep_the_columns(spark, data_dir):
    docs = start = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns == start.columns
    assert 0 < docs.count() < start.count()


def test_whole_pipeline_on_odd_rows(spark, scratch_dir):
    """All rows are made up. Ids repeat or are missing, one language has no share, and columns
    have names that the stages use themselves."""
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrs"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    item, shared, near = text(30), text(80), text(100).split()
    rows = [(i, text(60), "en" if i % 3 else "de") for i in range(60)]
    rows += [(100, shared, "en"), (101, shared.upper(), "en"), (101, text(50), "it"), (None, shared, None), (None, text(40), "fr"), (102, rows[0][1], "en")]
    rows += [(5, rows[5][1], "de"), (200, " ".join(near), "en"), (201, " ".join([*near[:-1], "changed"]), "en"), (202, item + " " + text(20), "es"), (203, None, "en"), (204, "", "en")]
    clashing = "gone string, sha string, rate string, copy string, text_sha256 string"
    table = spark.createDataFrame([(*r, *"abcde") for r in rows], f"doc_id long, text string, lang string, {clashing}")
    save = lambda name, df: df.write.parquet(f"{scratch_dir}/{name}.parquet")
    save("documents", table)
    save("labels", spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int"))
    save("benchmark", spark.createDataFrame([("q", item)], "item_id string, text string"))
    got = corpus_pipeline.run(spark, scratch_dir).where("copy_ = 1").collect()
    assert all((r.gone, r.sha, r.rate, r.copy, r.text_sha256) == tuple("abcde") for r in got)
    left = sorted(((r.doc_id, r.text) for r in got), key=str)
    lost = {(101, shared.upper()), (None, shared), (102, rows[0][1]), (201, rows[-4][1]), (202, rows[-3][1]), (204, "")}
    want = {(i, t) for i, t, _ in rows} - lost
    assert (203, None) in left and left == sorted(want, key=str)


def test_pipeline_on_empty_tables(spark, data_dir, scratch_dir):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
