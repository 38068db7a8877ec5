"""The corpus operators against brute force, round trips and held-out labels.

All texts, addresses, credentials and personal data here are made up."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from vitrine.llm import (decontaminate, main_text, near_dedup, packing, pii, quality_network, quality_rules, secrets,
                         toxicity, url_filter)
from vitrine.session import fresh_dir

WORDS = [a + b for a in ("ka", "lo", "mi", "ten", "ru", "sol", "ve", "dan") for b in ("ra", "ne", "to", "ki", "sum", "pel")]
ODD = [None, "", " \n\t ", "one", "one", "é\U0001f600 x", "w" * 30000]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """Documents with an extra column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, label long")


def test_near_duplicate_classes_equal_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for size in (5, 9, 30, 120):
        for _ in range(6):
            base = sentence(rng, size).split()
            for edits in (0, 0, 1, 1, 2, 3, 6):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(WORDS).upper()
                texts.append(" ".join(copy))
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(len(texts)):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    rows = near_dedup.near_duplicate_classes(documents(spark, texts), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(None, a), (5, b), (5, b), (None, c), (7, c), (3, c + " more"), (5, d), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(None, a), (5, b), (3, c + " more"), (5, d), (None, None)], key=str)


def test_packing_is_a_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = ODD + ["<|endoftext|> don't", "a\x00b", "ΣΑΣ é ½"] + [
        sentence(rng, rng.choice([3, 50, 900, 6000])) for _ in range(40)]
    rows = packing.pack_documents(documents(spark, texts), path).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    for i, text in enumerate(texts):
        ids = np.array(exact.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)


def test_tightest_window_equals_a_scan():
    rng = random.Random(5)
    lengths = np.array([rng.randint(1, 64) for _ in range(500)])
    windows, free = packing.Windows(64), []
    for n in sorted(lengths.tolist(), reverse=True):
        best = min((c for c in free if c >= n), default=0)
        assert windows.tightest(n) == best
        windows.place(n)
        if best:
            free.remove(best)
        free.append((best or 64) - n)


def test_index_search_equals_full_scoring():
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.randint(2, 90)) + ". " + sentence(rng, 3)) for i in range(300)]
    index = decontaminate.ItemIndex(items)
    for _ in range(100):
        terms = rng.sample(range(len(index.terms)), 60)
        score = defaultdict(float)
        for t in terms:
            for part, s in zip(*index.postings[t]):
                score[part] += s
        for least in (0.02, 0.1, 0.3):
            assert sorted(index.search(terms, least)) == sorted(p for p, s in score.items() if s >= least - 1e-9)


def test_documents_with_test_items_are_found(spark):
    rng = random.Random(4)
    item = sentence(rng, 30) + ". " + sentence(rng, 8) + "."
    filler = lambda: sentence(rng, 200)
    texts = ODD + [filler() + " " + item + " " + filler(), item.upper(), filler(), " ".join(item.split()[:15]) + filler()]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    docs = documents(spark, texts)
    found = decontaminate.contaminated_documents(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(len(ODD), 7), (len(ODD) + 1, 7)}
    clean = decontaminate.without_test_items(docs, bench)
    assert clean.columns == docs.columns and clean.count() == len(texts) - 2
    assert decontaminate.contaminated_documents(docs, bench.where("false")).count() == 0


def test_answers_apart_from_their_questions_are_found(spark):
    rng = random.Random(14)
    pairs = [(sentence(rng, n), sentence(rng, m)) for n, m in ((20, 20), (20, 2), (3, 20), (1, 12), (70, 6))]
    bench = spark.createDataFrame([(i, f"{q}? {a}.") for i, (q, a) in enumerate(pairs)], "item_id long, text string")
    asked, told = ("\n".join(p[k] + "." for p in pairs) for k in (0, 1))
    filler = "x" + " x".join(sentence(rng, 300).split())
    docs = documents(spark, [f"{asked} {filler} {told}", f"{asked} {filler}", filler])
    found = decontaminate.contaminated_documents(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, i) for i in range(len(pairs))}
    assert decontaminate.without_test_items(docs, bench).count() == 2


def test_secrets_are_found_redacted_and_scanned_once(spark):
    key = "AKIA" + "Q7" * 8
    texts = ODD + [f"\U0001f600 password = 'abcdef-123456' and {key}", "token: token:abcdefghijklmn", "0123456789abcdef0"]
    docs = documents(spark, texts + texts[-3:-2])
    rows = {r.doc_id: r.spans for r in secrets.secret_report(docs, fresh_dir(spark, 'ledger')).collect()}
    n = len(ODD)
    assert rows[n] == rows[n + 3] == "assign:2:27,access:33:53"
    assert rows[n + 1] == "" and rows[n + 2] == "hex:0:17" and not any(rows[i] for i in range(n))
    clean = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert clean[n] == "\U0001f600 <secret>' and <secret>" and clean[0] is None and clean[3] == "one"
    _, ledger = secrets.find_secrets(docs)
    found, fresh = secrets.find_secrets(docs, ledger=ledger)
    assert fresh.count() == 0 and found.where("size(spans) > 0").count() == 3


def test_a_stored_ledger_spares_known_contents(spark, monkeypatch):
    """All credentials are made up."""
    folder = fresh_dir(spark, "ledger")
    texts = ["token=abcdefghijklmnop", "nothing", None]
    report = lambda docs: {r.doc_id: r.spans for r in secrets.secret_report(docs, folder).collect()}
    assert report(documents(spark, texts)) == {0: "assign:0:22", 1: "", 2: ""}
    # Known contents are not scanned again, new ones are, whatever their place.
    monkeypatch.setattr(secrets, "ASSIGNMENT", "(n)(o)")
    monkeypatch.setattr(secrets, "ASSIGNMENT_HINT", "no")
    assert report(documents(spark, ["new"] + texts)) == {0: "", 1: "assign:0:22", 2: "", 3: ""}
    monkeypatch.setattr(secrets, "RULES_VERSION", 2)
    assert report(documents(spark, texts))[0] == ""
    assert "abcdefgh" not in str(spark.read.parquet(f"{folder}/scanned").collect())


def test_context_discovers_unseen_identifiers(spark):
    texts = [f"please write customer record {n}{n}@mail.test now" for n in "abcdefgh"]
    texts += ["please write customer record ZX-4471-90 now", "batch ZX-9999-11 left", "ip 300.1.1.1 or 10.0.0.255",
              "card 4111 1111 1111 1111, 4111 1111 1111 1112", "1" * 30000, None]
    rows = {r.doc_id: r.spans for r in pii.personal_data_report(documents(spark, texts)).collect()}
    assert rows[0] == "email:29:41" and rows[8] == "id:29:39" and rows[9] == ""
    assert rows[10] == "ip:16:26" and rows[11] == "card:5:24" and rows[12] == rows[13] == ""


def test_any_token_after_a_confident_context_is_found(spark):
    """Made-up people.  Ordinary words after the same context, and contexts that
    mostly announce other things, give nothing."""
    texts = [f"her user name: {n}{n}@mail.test today" for n in "abcdefgh"]
    texts += ["His User name (jsmith), as before", "no user name today", "it is cold today", "today we walk"]
    texts += [f"they sat by the {w}" for w in "sea lake door fire oak wall gate {0}{0}@mail.test {1}{1}@mail.test".format(*"xy").split()]
    texts += [f"they sat by the {n}{n}@mail.test" for n in "pqr"] + ["they sat by the zebra"]
    spans = [r.spans for r in sorted(pii.personal_data_report(documents(spark, texts)).collect())]
    assert spans[8] == "id:15:21" and set(spans[9:12] + spans[12:19] + spans[-1:]) == {""}
    assert all(s.startswith("email:") and "id" not in s for s in spans[:8] + spans[19:-1])


def test_common_words_before_seeds_are_no_possible_pattern(spark):
    """Made-up people.  Every text has "on the", which a few addresses follow by chance."""
    texts = [f"cat {i} sat on the mat and on the bed" for i in range(2000)]
    texts += [f"on the {n}{n}@mail.test, her login is {n}{n}@mail.test" for n in "abcdefgh"]
    docs = documents(spark, texts)
    rich = spark.createDataFrame([("on the", 8), ("login is", 8)], "context string, times long")
    assert [r.context for r in pii._possible_patterns(rich, docs).collect()] == ["login is"]
    assert {r.context for r in pii.confident_patterns(pii.occurrences(docs), docs)[0].collect()} == {"login is"}


def test_repeated_rows_have_each_identifier_once(spark):
    """Made-up people."""
    texts = [f"their own login is {n}{n}@mail.test now" for n in "abcdefgh"] + ["Their own login is J-4711-S, ok", "login J-4711-S is idle"]
    docs = documents(spark, texts)
    rows = [(r.doc_id, r.spans) for r in pii.personal_data_report(docs.union(docs)).collect()]
    assert sorted(rows)[16:] == [(8, "id:19:27")] * 2 + [(9, "")] * 2


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_spans_equal_python_patterns_on_random_texts(spark):
    """Random characters that the patterns are made of, in short and long texts."""
    rng = random.Random(10)
    bits = ["1", "22", "4111111111111111", ".", "-", " ", "+", "(", "@", "a", "b.c", "é\U0001f600", "token=", "secret: '", "AKIA", "Q7Q7Q7Q7",
            "0af3", "\n", "255", "10.0.0.1", "x@y.zz"]
    texts = ["".join(rng.choice(bits) for _ in range(n)) for n in [30] * 200 + [300] * 60 + [20000]]
    digits = lambda v: re.sub("[^0-9]", "", v)
    forms = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15)}
    hidden = {"assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 12),
              "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16)}

    def spans(text, kinds):
        return [(k, m.start(), m.end()) for k, (p, keep) in kinds.items() for m in re.finditer(p, text) if keep(m)]

    docs = documents(spark, texts)
    seeds = {r.doc_id: [(s.kind, s.start, s.end) for s in r.seeds] for r in pii.occurrences(docs).collect()}
    assert seeds == {i: spans(t, forms) for i, t in enumerate(texts)}
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs)[0].collect()}
    assert found == {i: spans(t, hidden) for i, t in enumerate(texts)}


def test_quality_statistics_equal_brute_force(spark):
    rng = random.Random(6)
    texts = ODD + ["x\n\n \nx\nx y\nx y", "a a a a a a a a a a a a"] + [
        " ".join(rng.choice("a b c".split()) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    for r in quality_rules.judge_quality(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^ \t-\r]+", text)
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)), text[:80]
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w)) and not (r.base_failed and r.kept)


def page(menu, body, extra=""):
    return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>{menu}</a></nav>"
            f"<div class=top>Read our house rules</div><div>{body}</div>{extra}<footer>&copy; us</footer></body></html>")


def test_site_template_is_removed(spark):
    rng = random.Random(8)
    bodies = [sentence(rng, 20) for _ in range(20)]
    rows = [(i, "http://a.test/x", page("menu", f"<p>{b}  &amp;\n c<p>second {i}", "<div class='comments'>nice</div>"))
            for i, b in enumerate(bodies)]
    rows += [(90, None, None), (91, "no address", ""), (92, "http://b.test/", "<article><h1>T</h1>a<br>b <b>c</b></article><p>x")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"{b} & c\nsecond {i}" for i, b in enumerate(bodies))
    assert got[90] == got[91] == "" and got[92] == "T\na b c"


@pytest.mark.parametrize("source, text", [
    ("<article><span class='ad'>x</span><p>a</p><p>b</p></article>", "a\nb"),
    ("<article>a <span class='ad'>x <span>y</span> z</span> b</article>", "a b"),
    ("<span class='social'>x</span><p>a</p><p>b</p>", "a\nb"),
    ("<a class='ad'><div>x</a>a</div><p>b", "a\nb"),
    ("<p class='ad'>x<p>a<p>b", "a\nb"),
    ("<ul><li class='ad'><p>x<li>a<li>b</ul>", "a\nb"),
    ("<table><tr class='ad'><td>x<tr><td>a<td>b</table>", "a\nb"),
])
def test_text_after_a_removed_element_stays(source, text):
    assert main_text.Page(source).text(set()) == text


@pytest.mark.parametrize("attribute, shown", [
    ("style='overflow:hidden'", True), ("aria-hidden=false", True), ('title="A hidden id=ad valley"', True),
    ("data-class='ad'", True), ("hidden", False), ("lang=en HIDDEN=''", False), ("data-x='1'class='ad'", False)])
def test_only_the_attribute_itself_hides_text(attribute, shown):
    assert main_text.Page(f"<article><div {attribute}>a</div></article>").text(set()) == "a" * shown


def test_named_parts_of_an_article_stay_unless_all_pages_share_them(spark):
    rows = [(i, "http://a.test/x", f"<article><header class='entry-header'><h1>Title {i}</h1></header><p class='share-price'>"
             f"up {i}</p><div class='ad-slot'>buy {i}</div><div class='share'>Share this</div></article>") for i in range(20)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Title {i}\nup {i}" for i in range(20)}


def test_repeated_parts_of_an_article_stay(spark):
    """Made-up recipes that share a heading, and one report under many headlines."""
    rows = [(i, "http://a.test/x", f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><p>{i} eggs</p></article>") for i in range(12)]
    rows += [(50 + i, "http://b.test/x", f"<main><h1>Headline {i}</h1><p>The same report.</p></main>") for i in range(12)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Dish {i}\nIngredients\n{i} eggs" for i in range(12)} | {
        50 + i: f"Headline {i}\nThe same report." for i in range(12)}


@pytest.mark.parametrize("source", [
    "<main><div class='sidebar'>x</div><article><p>a</p></article><p>x</p></main>",
    "<main><p>a</p><div class='sidebar'>x</div><div class='cookie-notice'>x</div></main>",
    "<main><header class='entry-header'><h1>a</h1></header></main><p>x</p>",
    "<article><p>a</p><ol class='comment-list'><li>x</ol></article>",
    "<article><p>a</p><article class='comment'><p>x</p></article></article>",
    "<article>a</article><div class='replies'><article class='comment'>x</article></div>",
])
def test_sidebars_notices_and_comments_go_from_single_pages(source):
    assert main_text.Page(source).text(set()) == "a"


def test_template_on_few_pages_of_a_large_site_is_removed(spark):
    rows = [(i, "http://a.test/x", f"<p>text {i}</p>" + "<div class='hint'>Offices are closed</div>" * (i < 10)) for i in range(400)]
    rows += [(1000 + i, "http://b.test/x", f"<div class='top'>Our rules</div><p>page {i % 10}</p>") for i in range(3000)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"text {i}" if i < 400 else f"page {i % 10}" for i, *_ in rows}


def test_url_rules_and_filter(spark):
    labelled = spark.createDataFrame([(f"http://{h}{k}.test/a", int(h == "casino")) for h in ("casino", "museum")
                                      for k in range(8)], "url string, blocked int")
    urls = ["HTTP://WWW.Site.ORG/es/1?q#f", "http://notsite.org/es/1", "http://casino9.test/a", "http://museum9.test/a", None, "x"]
    rules = [("allow", "org/"), ("block", "site.org/es/")]
    rows = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), labelled, rules).collect()}
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("www.site.org", "/es/1", "site.org/es/", "block")
    assert rows[1].rule == "org/" and rows[2].verdict == "block" and rows[3].verdict == "allow"
    assert (rows[4].host, rows[5].path, rows[5].rule) == ("", "", None)


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_models_hold_on_unseen_texts(kind):
    rng = random.Random(9)
    def text(bad):
        w = sentence(rng, 60).split()
        if bad:
            w[10:14] = ["grobble"] * 2 + ["snarfed", "grobbling"] if kind == "toxicity" else ["##%%##"] * 4
        return " ".join(w)
    marks = np.array([k % 3 == 0 for k in range(600)]).astype(int)
    texts = pa.array([text(m) for m in marks])
    if kind == "toxicity":
        model = toxicity.fit(texts.slice(0, 400), marks[:400])
        guess = model.above(texts.slice(400))[:, 0] >= 0.5
        assert not (model.above(pa.array(["", None]))[:, 0] >= 0.5).any()
    else:
        network = quality_network.ByteNetwork()
        network.train(texts.slice(0, 400), 1.0 - marks[:400])
        guess = network.predict(texts.slice(400)) < 0.5
        assert ((network.predict(pa.array(ODD)) >= 0) & (network.predict(pa.array(ODD)) <= 1)).all()
    assert (guess == marks[400:]).mean() > 0.97


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = toxicity.fit(pa.array([], pa.string()), np.zeros(0, int))
    for result in (near_dedup.near_duplicate_classes(docs), packing.pack_documents(docs, path), secrets.secret_report(docs, fresh_dir(spark, 'ledger')),
                   pii.personal_data_report(docs), quality_rules.judge_quality(docs), toxicity.toxicity(docs, model),
                   quality_network.quality_scores(docs, quality_network.ByteNetwork())):
        assert result.count() == 0


def test_toxicity_fits_in_little_memory():
    """Made-up texts: features are counted part by part, never held for all texts at once."""
    import tracemalloc
    rng = np.random.default_rng(4)
    texts = pa.array([" ".join(f"word{n}" for n in rng.integers(0, 3000, 900)) + " vile" * (i % 4 == 0) for i in range(1500)])
    toxicity.fit(texts.slice(0, 4), np.array([1, 0, 0, 0]))  # fills tables kept per process
    tracemalloc.start()
    model = toxicity.fit(texts, (np.arange(1500) % 4 == 0).astype(np.int64), steps=20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.terms) and peak < 20e6
