"""Operators on single texts. All texts, credentials and personal data are made up."""

import base64
import gzip
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from driftwood.llm import bpe, html_text, pii, quality, secrets, toxicity

TEXTS = [(1, "It's a test, isn't it?  \n\n  Ja: 12345 größer 漢字 🙂", None), (2, None, None), (3, "", None),
         (4, "a" * 20_000, None), (4, "a" * 20_000, None), (5, "<|endoftext|> \x1c x", None)]


def test_tokens_equal_the_tokenizer_library(texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS))
    plain = tiktoken.Encoding("plain", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(texts(*TEXTS), ranks), ranks).collect()
    expected = {k: text or "" for k, text, _ in TEXTS}
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == plain.encode_ordinary(expected[row.doc_id])
        assert bytes(row.bytes).decode() == expected[row.doc_id]


def test_pieces_merged_together_equal_pieces_merged_alone():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS))
    random = np.random.default_rng(5)
    pieces = ["".join(random.choice(list("aabentr é中🙂"), n)) for n in random.integers(1, 70, 2_000)]
    encoder = bpe.Encoder(ranks, most=500)
    for some in (pieces[:900], pieces[900:], pieces[:50]):
        for piece, ids in zip(some, encoder([[piece] for piece in some])):
            assert np.frombuffer(ids, "<u4").tolist() == merged_in_turn(piece.encode(), ranks)


def test_a_worker_remembers_pieces_in_little_memory():
    encoder = bpe.Encoder(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS)))
    tracemalloc.start()
    try:
        for start in range(0, 400_000, 80_000):
            encoder([[f" {k:09}" for k in range(start, start + 80_000)]])
        assert tracemalloc.get_traced_memory()[0] < 45 << 20
    finally:
        tracemalloc.stop()


def test_batches_of_tokens_are_small_whichever_column_is_long():
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("bytes", pa.binary())])
    batches = list(bpe._batches(((k, bytes(1 << 20), b"x") for k in range(9)), schema))
    assert [k for batch in batches for k in batch.column("doc_id").to_pylist()] == list(range(9))
    assert max(batch.nbytes for batch in batches) < 4 << 20


def merged_in_turn(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    tokens = [bytes([b]) for b in piece]
    while pairs := [(ranks[a + b], k) for k, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in ranks]:
        k = min(pairs)[1]
        tokens[k:k + 2] = [tokens[k] + tokens[k + 1]]
    return [ranks[token] for token in tokens]


def test_hidden_secrets_are_mapped_to_the_text():
    secret = "password=hunter22x"
    packed = base64.b64encode(gzip.compress(quote(secret, safe="").encode())).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in secret)
    text = f"é {packed} and {escaped} or {secret}"
    at = [(text.index(part), text.index(part) + len(part)) for part in (packed, escaped, secret)]
    assert secrets.find_secrets(text) == [("assign", *at[0], False), ("assign", *at[1], False), ("assign", *at[2], True)]


def test_every_copy_of_a_hidden_secret_is_found():
    packed = base64.b64encode(b"password=hunter22x").decode()  # made up
    text = f"{packed} and {packed}, {packed}"
    assert secrets.find_secrets(text) == [("assign", m.start(), m.end(), False) for m in re.finditer(packed, text)]


def test_secrets_in_wrapped_and_glued_base64():
    filler = " ".join(str(k * k) for k in range(60))
    secret = f"{filler} password=hunter22x {filler}".encode()  # made up
    for data in (secret, gzip.compress(secret), zlib.compress(secret)):
        packed = base64.b64encode(data).decode()
        for line_end in ("\n", "\r\n", "\n    ", "\\n"):
            wrapped = line_end.join(re.findall(".{1,76}", packed))
            text = f"Here it is:\n{wrapped}\nThat was all"
            a = text.index(wrapped)
            assert secrets.find_secrets(text) == [("assign", a, a + len(wrapped), False)]
    packed = base64.b64encode(b"password=hunter22x").decode()
    for before in ("/v1/", "/api/", "x-", "id_", "/files/"):
        text = f"see {before}{packed} there"
        (kind, a, b, plain), = secrets.find_secrets(text)
        assert (kind, b, plain) == ("assign", text.index(" there"), False) and 4 <= a <= text.index(packed)
    text = f"{packed}\n{packed}"
    assert [(a, b) for _, a, b, _ in secrets.find_secrets(text)] == [(0, len(packed)), (len(packed) + 1, len(text))]


def test_plain_secrets():
    key = "AKIA" + "A1" * 8
    text = f'API_KEY: "abcdef" token=short {key} ' + "0f" * 12 + " " + "0f" * 11
    assert [(kind, text[a:b]) for kind, a, b, _ in secrets.find_secrets(text)] == [
        ("assign", 'API_KEY: "abcdef'), ("access", key), ("hex", "0f" * 12)]


def test_article_of_a_page():
    page = """<title>t</title><header>Site</header><nav><a href=/>Home</a></nav><div class="ad">Buy</div>
        <article><h1>Tea &amp; toast</h1><p>First <b>line<br>goes on<p>caf&eacute; <a href=x>with</a> milk
        <ul><li>one<li>two</ul><script>var a = "<p>";</script></article>
        <div id="comments"><p>A long comment by a reader that says very little.</div><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Tea & toast\n\nFirst line goes on\n\ncafé with milk\n\none\n\ntwo"
    assert html_text.main_text("") == "" and html_text.main_text("<nav>a</nav>") == ""


def test_sparse_parts_of_an_article_stay():
    def section(title, size, n):
        return f"<h2>{title}</h2>" + "".join(f"<p>{str(k) * size}</p>" for k in range(n))

    parts = f"<section>{section('A', 400, 5)}</section><section>{section('B', 120, 3)}</section>"
    whole = "\n\n".join(["Title", "A", *(str(k) * 400 for k in range(5)), "B", *(str(k) * 120 for k in range(3))])
    links = "<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    assert html_text.main_text(f"<body>{links}<article><header><h1>Title</h1></header>{parts}</article>") == whole
    assert html_text.main_text(f"<body>{links}<h1>Title</h1><div>{parts}</div>") == whole


def test_marks_remove_only_elements_that_they_name():
    text = "A long enough paragraph of the article. " * 5
    article = f"""<h2 id="search-algorithm">Search</h2><p>{text}</p><section id="related-work"><h3>Others</h3><p>{text}</p>
        </section><pre><span class="comment"># why</span></pre>"""
    whole = "\n\n".join(["Search", text.strip(), "Others", text.strip(), "# why"])
    for layout in ("layout has-sidebar", "no-comments", "sidebar-layout"):
        aside = '<div class="sidebar-left">Other things</div><div id="comment-list"><p>Nice!</div>'
        assert html_text.main_text(f'<div class="{layout}"><article>{article}</article>{aside}</div>') == whole
        assert html_text.main_text(f'<div class="{layout}">{article}{aside}</div>') == whole
    comments = f'<div id="comments"><article>{text * 9}</article></div><div class="related"><article>More</article></div>'
    assert html_text.main_text(f"<main><article>{article}</article>{comments}</main>") == whole
    assert html_text.main_text(f"<article>{article}{comments}</article>") == whole


def test_surrogates_are_consistent_and_distinct(texts):
    rows = [(k, f"Call +1 (212) 555-{k:04d} or 212-555-{k:04d}, write p{k}@mail.example.com", None) for k in range(300)]
    rows += [(900, "Frau Weber, Herr Weber", None), (901, None, None), (902, "clean 3.14", None)]
    found = {r.doc_id: r.text for r in pii.pseudonymized(texts(*rows), "key").collect()}
    assert found[901] is None and found[902] == "clean 3.14"
    phones, mails = set(), set()
    for k in range(300):
        a, b, c, d, e, f, mail = re.fullmatch(
            r"Call \+1 \((\d{3})\) (\d{3})-(\d{4}) or (\d{3})-(\d{3})-(\d{4}), write (\S+@\S+\.com)", found[k]).groups()
        assert (a, b, c) == (d, e, f)
        phones.add((a, b, c))
        mails.add(mail)
    assert len(phones) == len(mails) == 300
    assert not phones & {("212", "555", f"{k:04d}") for k in range(300)}
    assert re.fullmatch(r"Frau (\w+), Herr \1", found[900]) and "Weber" not in found[900]


def test_names_stay_one_person(texts):
    """Made-up people, mentioned in full, by title and by bare name."""
    rows = ["Mr. John Smith came. Mr. Smith left. Smith slept. Smithson, blacksmith Smith's",
            "Mrs. Anna Maria Schmidt and Mr. McDonald met Mr. J. O'Brien and Frau Dr. von Berg-Thal. SCHMIDT",
            "госпожа Иванова, господин Иванов", "Smith is no titled name here"]
    found = {r.doc_id: r.text for r in pii.pseudonymized(texts(*((k, t, None) for k, t in enumerate(rows))), "key").collect()}
    john, smith = re.fullmatch(r"Mr\. (\w+) (\w+) came\. Mr\. \2 left\. \2 slept\. Smithson, blacksmith \2's", found[0]).groups()
    people = re.fullmatch(r"Mrs\. (\w+) (\w+) (\w+) and Mr\. (\w+) met Mr\. J\. (\w+) and Frau Dr\. von (\w+)-(\w+)\. (\w+)",
                          found[1]).groups()
    assert people[-1] == people[2].upper()
    people = people[:-1]
    assert len({john, smith, *people}) == 9
    assert not {john, smith, *people} & set(re.findall(r"[\w']+", " ".join(rows)))
    woman, man = re.fullmatch(r"госпожа (\w+), господин (\w+)", found[2]).groups()
    assert woman == man + "а" and man != "Иванов"
    assert found[3] == rows[3]


def test_phone_numbers_of_many_countries(texts):
    """Made-up numbers; the same line is written with and without its calling code."""
    pairs = [("+49 30 1234567", "030 1234567"), ("+33 6 12 34 56 78", "06 12 34 56 78"), ("+1 212-555-0143", "(212) 555-0143"),
             ("+44 (0)20 7946 0958", "+442079460958")]
    found = pii.pseudonymized(texts(*((k, f"{a}; {b}", None) for k, (a, b) in enumerate(pairs))), "key").collect()
    for r in found:
        a, b = r.text.split("; ")
        for old, new in zip(pairs[r.doc_id], (a, b)):
            assert re.sub(r"\d", "9", old) == re.sub(r"\d", "9", new) and old[-7:] != new[-7:]
        assert re.sub(r"\D", "", a)[-9:] == re.sub(r"\D", "", b)[-9:]
        assert r.n_replaced == 2
    kept = "On 2024-01-02 12:30 we sold 1 234 567 of 12.5 million in 1999 2000"
    assert pii.pseudonymized(texts((1, kept, None)), "key").first().text == kept


def test_surrogates_of_odd_tables(spark, texts):
    """Repeated rows stay, empty tables work, and very long texts are replaced to their end."""
    rows = [(1, "a@x.com", None)] * 2 + [(1, "", None), (2, "plain words " * 50_000 + "b@x.com", None)]
    found = pii.pseudonymized(texts(*rows), "key").collect()
    assert len(found) == 4 and sorted(r.n_replaced for r in found) == [0, 1, 1, 1]
    assert not any("a@x.com" in r.text or "b@x.com" in r.text for r in found)
    assert pii.pseudonymized(texts(*rows).limit(0), "key").collect() == []


def repeated_words(text):
    words = (text or "").split()
    count = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) if count[tuple(words[i:i + 3])] > 1 for k in range(3)})


def test_text_statistics(texts):
    choose = random.Random(5)
    rows = [(k, " ".join(choose.choices("abcd", k=k)), None) for k in range(40)]
    rows += [(100, "x y\n\nx y\n \n#1 <b>\nx y", None), (101, None, None)]
    found = {r.doc_id: r for r in quality.text_statistics(texts(*rows)).collect()}
    assert {k: found[k].n_repeat_words for k, _, _ in rows} == {k: repeated_words(text) for k, text, _ in rows}
    assert (found[100].n_dup_lines, found[100].n_symbols, found[100].n_words, found[100].word_chars) == (2, 3, 8, 11)
    assert found[101].n_words == 0


def test_rules_find_bad_texts(spark, texts):
    words = [f"word{k}" for k in range(60)]
    rows = [(k, " ".join(w + "##" * (k % 4 == 0) for w in random.Random(k).sample(words, 55)), None) for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(200)], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in quality.judged(texts(*rows), labels).collect()} == {k: k % 4 != 0 for k in range(240)}
    assert quality.without_low_quality(texts(*rows), labels.filter("false")).count() == 240


def test_toxicity_on_held_out_texts(spark, texts):
    words = [f"word{k}" for k in range(300)]
    rows = [(k, " ".join(random.Random(k).sample(words, 60) + ["nasty", "vile"] * (k % 5 == 0)), None) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)], "doc_id long, toxic int")
    found = toxicity.scored(texts(*rows, (900, None, None)), toxicity.fit(texts(*rows), labels)).collect()
    assert all((r.score >= toxicity.TOXIC_FROM) == (r.doc_id % 5 == 0) for r in found if 400 <= r.doc_id < 600)
    assert toxicity.fit(texts(*rows), labels.filter("false")).score("vile") == pytest.approx(0.5)


def test_milder_and_rarer_words_tell_toxic_texts(spark, texts):
    words = [f"word{k}" for k in range(300)]
    # Half of the ordinary texts have "mild" once, toxic ones always twice; each "rare" word marks a few toxic texts.
    rows = [(k, " ".join(random.Random(k).sample(words, 60) + (["mild"] * 2 + [f"rare{k % 35}"] * 3 if k % 5 == 0 else
                                                               ["mild"] * (k % 2))), None) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(600)], "doc_id long, toxic int")
    model = toxicity.fit(texts(*rows), labels, scale_rows=100)
    found = {r.word: r for r in model.words.collect()}
    assert found["mild"].documents == sum("mild" in text for _, text, _ in rows)  # more than the scale's rows
    assert 0.5 < found["mild"].difference < 2 < found["rare0"].difference


def test_short_addresses_never_run_out_of_surrogates(texts):
    mails = [f"{c}@x.com" for c in "abcdefghijklmnopqrstuvwxyz0123456789"]
    found = pii.pseudonymized(texts(*((k, mail, None) for k, mail in enumerate(mails))), "key").collect()
    assert len({r.text for r in found}) == len(mails) and not {r.text for r in found} & set(mails)


def test_rules_reach_rare_kinds_of_bad_texts(spark):
    def row(k):
        symbols = 300 if k % 10 == 0 else 50 if k % 200 == 1 else 0
        return k, 100, 500, symbols, 0, 0, 0, 0, int(symbols == 0)

    rows = spark.createDataFrame([row(k) for k in range(4000)], """doc_id long, n_words long, word_chars long, n_symbols long,
        n_dup_lines long, n_repeat_words long, n_capitals long, n_shouts long, good int""")
    rules = quality.learn_rules(rows)
    assert rows.filter(quality.verdict(rules) != (rows.good == 1)).count() == 0
