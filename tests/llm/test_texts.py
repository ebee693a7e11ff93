"""Surrogates, page texts, languages and tokens."""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from personflow.llm import byte_bpe, html_text, language_id, queries, surrogates
from personflow.llm.support import read
from tests.llm.conftest import odd_rows

KEY = b"key of the tests"

# Made up for the tests: no such people, cards or secrets exist.
PERSONAL = (
    "Mr. John Smith met Mrs Garcia. JOHN SMITH wrote to jo.smith@mail.example.com from 10.2.3.4, "
    "paid with 4111 1111 1111 1111 or 4111111111111111, called +1 (826) 555-7388 "
    'and set token = "27660c51feb63980dfaee7464f96210544c03fc3". Г-жа Иванова, 123-45-6789.'
)


def test_surrogates_keep_format_gender_script_and_identity():
    made, count = surrogates.replace_entities(KEY, PERSONAL, {})
    assert count == 13
    for value in ("John", "Smith", "SMITH", "Garcia", "jo.smith", "10.2.3.4", "4111 1111", "555-7388", "27660c51", "Иванова", "6789"):
        assert value not in made
    pattern = (
        r"Mr\. (\w+) (\w+) met Mrs \w+\. ([A-Z]+) ([A-Z]+) wrote to [a-z]{2}\.[a-z]{5}@\S+ from \d+\.\d+\.\d+\.\d+, "
        r"paid with (\d{4} \d{4} \d{4} \d{4}) or (\d{16}), called \+1 \(\d{3}\) \d{3}-\d{4} "
        r'and set token = "[0-9a-f]{40}"\. Г-жа [А-Яа-я]+, \d{3}-\d{2}-\d{4}\.'
    )
    given, surname, given_again, surname_again, card, card_again = re.fullmatch(pattern, made).groups()
    assert (given.upper(), surname.upper()) == (given_again, surname_again)
    assert card.replace(" ", "") == card_again and surrogates._luhn_sum(card_again) == 0
    assert given.lower().endswith(tuple(surrogates.ENDINGS["LATIN"]["m"]))
    assert surrogates.replace_entities(b"other", PERSONAL, {})[0] != made


@pytest.mark.parametrize(
    ("text", "pattern"),
    [
        ("Dr. Anna Keller spoke. Keller's son thanked Anna.", r"Dr\. (\w+) (\w+) spoke\. \2's son thanked \1\."),
        ("Frau Dr. Meier-Lenz and MR O'BRIEN; Meier-Lenz left", r"Frau Dr\. (\w+) and MR [A-Z]+; \1 left"),
        ("Prof. Robin Hale, Ms Robin Hale", r"Prof\. (\w+) (\w+), Ms \1 \2"),
    ],
)
def test_later_mentions_of_a_person_get_the_same_surrogate(text, pattern):
    # Made-up people.
    made, _ = surrogates.replace_entities(KEY, text, {})
    assert re.fullmatch(pattern, made) and made != text
    assert not re.search("Anna|Keller|Meier|Lenz|BRIEN|Robin|Hale", made)


def test_account_numbers_keep_valid_check_digits():
    # The published example number, not a real account.
    made, count = surrogates.replace_entities(KEY, "to GB82 WEST 1234 5698 7654 32 today", {})
    account = re.fullmatch(r"to (GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d) today", made)[1].replace(" ", "")
    assert count == 1 and account != "GB82WEST12345698765432"
    digits = "".join(str(int(c, 36)) for c in account[4:] + account[:4])
    assert int(digits) % 97 == 1


def test_overlapping_entities_are_replaced_once():
    # Made-up addresses, in a text long enough for thousands of them.
    text = " ".join(f"password=user{i}@mail.example.com 10.0.{i % 250}.7" for i in range(20_000))
    spans = surrogates.find_entities(text)
    assert len(spans) == 40_000
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:], strict=False))


def test_text_without_personal_data_is_left_alone():
    text = "Version 2.0 of 2024-05-01 costs 1,234.50. The Big House: see section 3.1.4, page 12345. a@b"
    assert surrogates.replace_entities(KEY, text, {}) == (text, 0)


@pytest.mark.parametrize(
    "number",
    ["01 23 45 67 89", "01.23.45.67.89", "0123456789", "030 1234567", "030/1234567", "(030) 123 45 67", "0171-1234567", "01711234567"]
    + ["089 123456", "612 345 678", "612 34 56 78", "612345678", "91 234 56 78"],
)
def test_national_phone_numbers_are_replaced(number):
    # Made-up numbers.
    made, count = surrogates.replace_entities(KEY, f"Tel. {number}, or later.", {})
    assert count == 1 and number not in made
    assert re.sub(r"\d", "0", made) == re.sub(r"\d", "0", f"Tel. {number}, or later.")


def test_dates_prices_and_versions_are_no_phone_numbers():
    text = (
        "On 01.02.2024, 01-02-2024, 01/02/2024 and 2024-05-01 at 09:30, version 0.12.3 or 10.0.19.45678 cost 612.345.678 €, "
        "$712,345,678, 1 612 345 678, 612 345 678 euros, 0.123456789 or 1.234,50 EUR; ISBN 0306406152; pages 612 345."
    )
    assert surrogates.replace_entities(KEY, text, {}) == (text, 0)


def test_masked_and_similar_secrets_come_to_an_end(spark):
    # Made up for the test: masked passwords, and more values of one form than it has surrogates.
    masked = ["password: ********", "token: ........", "secret = ________"]
    texts = masked + [f"password: {i % 10}{'-' * (7 + i // 10)}" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.text for row in surrogates.replace_personal_data(docs, KEY).collect()}
    assert [found[i] for i in range(3)] == masked
    assert len(set(found.values())) == len(texts) and not set(texts[3:]) & set(found.values())


def test_addresses_of_either_kind_and_common_nouns():
    text = "From 2001:db8::ff00:42:8329 and fe80::1 to 1:2:3:4:5:6:7:8, at 12:30:45, std::max, a::b."
    made, count = surrogates.replace_entities(KEY, text, {})
    assert count == 3 and "db8" not in made and made.endswith("at 12:30:45, std::max, a::b.")
    for text in ("Eine Frau Anfang dreißig kam am Anfang.", "The Paul Street office and Maria Park."):
        assert surrogates.replace_entities(KEY, text, {}) == (text, 0)


# Made up for the test: sentences with the names that stand in them, if any.
SENTENCES = [
    ("My name is Aisha Rahman and I moved here last year.", "Aisha Rahman"),
    ("We spoke to Mr. Wei Zhang about the harvest.", "Wei Zhang"),
    ("Priya Patel, aged 34, won the race.", "Priya Patel"),
    ("Kwame Mensah was born in Accra.", "Kwame Mensah"),
    ("The minister Tomasz Nowak said that taxes would fall.", "Tomasz Nowak"),
    ("The United Nations said that Paul Street was closed.", ""),
    ("The White House was built in Washington.", ""),
    ("My name is on the list.", ""),
    ("Guten Tag, ich heiße Emre Yılmaz.", "Emre Yılmaz"),
    ("Frau Dr. Ngozi Okafor leitet die Klinik.", "Ngozi Okafor"),
    ("Leyla Demir wurde am 3. Mai 1980 in Köln geboren.", "Leyla Demir"),
    ("Jonas Weber, 41 Jahre alt, gewann das Rennen.", "Jonas Weber"),
    ("Der Trainer Milan Horvat war zufrieden.", "Milan Horvat"),
    ("Ich heiße Sie herzlich willkommen.", ""),
    ("Eine Frau Anfang dreißig wartete am Anfang der Straße.", ""),
    ("Die Deutsche Bahn fährt nach Frankfurt.", ""),
    ("Bonjour, je m'appelle Inès Benali.", "Inès Benali"),
    ("Madame Fatou Diallo habite à Lyon.", "Fatou Diallo"),
    ("Hugo Lefèvre est né à Lille.", "Hugo Lefèvre"),
    ("Chloé Garnier, 29 ans, est infirmière.", "Chloé Garnier"),
    ("Le peintre Bastien Roux expose à Nantes.", "Bastien Roux"),
    ("La Comédie Française est fermée.", ""),
    ("Le Mont Blanc est haut.", ""),
    ("Hola, me llamo Itziar Etxeberria.", "Itziar Etxeberria"),
    ("El señor vive cerca. Doña Rocío Vidal también.", "Rocío Vidal"),
    ("Nahuel Quispe nació en Cusco.", "Nahuel Quispe"),
    ("Ximena Salas, 52 años, es maestra.", "Ximena Salas"),
    ("La alcaldesa Noelia Prieto dimitió.", "Noelia Prieto"),
    ("El Banco Central subió los tipos en Buenos Aires.", ""),
    ("La Plaza Mayor está llena.", ""),
]


def test_most_people_are_found_and_little_else():
    found, expected = (Counter() for _ in range(2))
    for i, (text, name) in enumerate(SENTENCES):
        found.update((i, text[start:end]) for start, end, _ in surrogates.find_entities(text))
        expected.update((i, word) for word in name.split())
    right = (found & expected).total()
    assert right == found.total()
    assert right >= 0.8 * expected.total()


def test_surrogates_need_a_key(spark, tables_mid, monkeypatch):
    monkeypatch.delenv("PERSONFLOW_SURROGATE_KEY", raising=False)
    with pytest.raises(ValueError, match="no key"):
        queries.depersonalised_documents(spark, tables_mid)


def test_different_values_keep_different_surrogates(spark, either_join):
    # Two-letter mailboxes: far more of them than a first draw keeps apart.
    names = [f"{a}{b}@mail.example.com" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    docs = spark.createDataFrame([(i, f"to {name} and {name}") for i, name in enumerate(names)], "doc_id long, text string")
    rows = surrogates.replace_personal_data(docs, KEY).collect()
    made = [re.fullmatch(r"to (\S+) and \1", row.text)[1] for row in rows]
    assert len(set(made)) == len(names) and not set(made) & set(names)
    assert {row.n_replaced for row in rows} == {2}


def test_surrogates_of_odd_rows(odd_docs, no_docs):
    result = surrogates.replace_personal_data(odd_docs, KEY)
    assert result.columns == [*odd_docs.columns, "n_replaced"]
    assert Counter(row.text for row in result.collect()) == Counter(row[1] for row in odd_rows())
    assert surrogates.replace_personal_data(no_docs, KEY).count() == 0


PAGE = """<html><head><title>x</title></head><body class="has-sidebar"><header><a href="/">Site</a> Logo</header>
<div class="cookie-notice">We use cookies</div><div class=wrap><div class="content"><h2>Head &amp; line</h2>
<p>One  two<br>three <a href=x>four</a>.<p>Second <b>para</b>graph&nbsp;here that is longer.<ul><li>item a<li>item b</ul></div>
<div class="sidebar"><ul><li><a>a</a><li><a>b</a></ul></div>
<div id="comments"><p>A comment with more text than the article itself, and then some more text, and more of it.</p></div></div>
<form><p>Mail</p></form><script>var t = "</p>";</script><footer>c</footer></body></html>"""


def test_main_text_of_a_page():
    expected = "Head & line\nOne two three four.\nSecond paragraph here that is longer.\nitem a\nitem b"
    assert html_text.main_text(PAGE) == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<nav><a>x</a></nav>", ""),
        ("plain &lt;b&gt; text", "plain <b> text"),
        ("<p>open <!-- never closed", "open"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p class='a>b'>quoted", "quoted"),
        ("<article><header><h1>Title</h1></header><p>Body text.</p></article>", "Title\nBody text."),
        ("<div class='with sidebar'><article><p>Body text.</p></article></div>", "Body text."),
        ("<main><h1>Title</h1><div class='elementor-widget'><p>Body text.</p></div></main>", "Title\nBody text."),
        ("<div><h1>Title</h1><p>Lead.</p><div class='text-widget'><p>A longer text.</p></div></div>", "Title\nLead.\nA longer text."),
        (
            "<ul><li><a>Home</a><li><a>News</a><li><a>Shop</a></ul><article><p>Body text.</p>"
            "<ul><li><a>Source one</a><li><a>Source two</a><li><a>Source three</a></ul></article>",
            "Body text.\nSource one\nSource two\nSource three",
        ),
        (
            "<div class='banner'><h1>Site</h1></div><main><h1>Title</h1><p>Body text.</p></main>"
            "<section id='comments'><article><p>A reader's long answer to the text above.</p></article></section>",
            "Title\nBody text.",
        ),
    ],
)
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


LONG = "The long part of the article goes on about its subject, sentence after sentence. " * 4


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article class='post comments-open has-sidebar'><p>@</p></article>", "@"),
        ("<article><h2>Title</h2><p>@</p><section id='related-work'><h3>Related work</h3><p>Short.</p></section></article>", "Title\n@\nRelated work\nShort."),
        ("<article><h2 id='search-trees'>Search trees</h2><p>@</p><h2 id='social-policy'>Social policy</h2><p>End.</p></article>", "Search trees\n@\nSocial policy\nEnd."),
        ("<div id=page><p>A lead.</p><div><p>@</p><p>@</p></div><p>The end.</p></div>", "A lead.\n@\n@\nThe end."),
        ("<body><h2>Title</h2><p>A lead.</p><div><p>@</p></div><section><h3>More</h3><p>Few words.</p></section>", "Title\nA lead.\n@\nMore\nFew words."),
        ("<main><article><h2>One</h2><p>@</p></article><article><h2>Two</h2><p>Short.</p></article></main>", "One\n@\nTwo\nShort."),
        ("<div class='site-header-banner'>Logo</div><div class=content><h1>T</h1><p>@</p></div><div class='site-footer'><p>@</p></div>", "T\n@"),
        ("<div><div class='post-comments'><p>@</p><p>@</p></div><h1>T</h1><p>@</p></div>", "T\n@"),
        ("<article><p>@</p><div class='social-share-buttons'>Tell all</div><div class='ad-slot-3'>Buy</div></article>", "@"),
        ("<article><p>@</p></article><div id='cookie-notice'>Cookies</div><ul class='related-posts'><li>Other</ul>", "@"),
        ("<article><p>@</p><article class='comment'><p>@</p></article></article>", "@"),
        ("<div><div><p>@</p></div><div><a>One</a> <a>Two</a> <a>Three</a></div><div>See <a>this long list of links</a></div></div>", "@"),
    ],
)
def test_layouts_keep_the_whole_article_and_nothing_else(page, text):
    assert html_text.main_text(page.replace("@", LONG)) == text.replace("@", LONG.strip())


def test_articles_of_the_page_table(spark, tables_small):
    pages = read(spark, tables_small, "pages")
    for row in html_text.extract_text(pages).collect():
        article = re.search(r"<article>(.*?)</article>", row.html, re.S)[1]
        blocks = [re.sub(r"<[^>]+>", "", b.replace("<br>", " ")) for b in re.split(r"</?(?:p|h1)>", article)]
        assert row.text == "\n".join(filter(None, (" ".join(html.unescape(b).split()) for b in blocks)))


def test_page_texts_of_odd_rows(odd_docs, no_docs):
    result = html_text.extract_text(odd_docs, html_col="text", text_col="text")
    assert Counter(row.text for row in result.collect())[""] == 4
    assert html_text.extract_text(no_docs, html_col="text").count() == 0


def _slow_code_length(sample: str, text: str) -> float:
    """Prediction by partial matching, one byte and context at a time."""
    followers = defaultdict(Counter)
    data = b"\n\n\n" + sample.lower().encode()
    for at in range(3, len(data)):
        for order in range(4):
            followers[data[at - order : at]][data[at]] += 1
    bits, data = 0.0, b"\n\n\n" + text.lower().encode()
    for at in range(3, len(data)):
        for order in (3, 2, 1, 0):
            seen = followers.get(data[at - order : at])
            if seen and data[at] in seen:
                bits += math.log2((sum(seen.values()) + len(seen)) / seen[data[at]])
                break
            if seen:
                bits += math.log2((sum(seen.values()) + len(seen)) / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_are_those_of_partial_matching():
    samples = {"en": "the cat sat on the mat and the hat", "de": "die katze saß auf der matte und dem hut"}
    counts = {}
    for language, sample in samples.items():
        grams, times = np.unique(language_id.byte_grams(sample), return_counts=True)
        counts[language] = grams, times.astype(float)
    trees = language_id.grow_trees(counts)
    for text in ("the mat", "der hut saß", "zzz qqq", "é", "THE the dem 漢字", "a"):
        expected = [_slow_code_length(samples[language], text) for language in trees.languages]
        assert trees.code_lengths(text) == pytest.approx(expected, rel=1e-5)


def test_languages_of_held_out_documents(spark, tables_mid):
    docs = read(spark, tables_mid, "documents")
    trees = language_id.learn_languages(docs.where("doc_id % 4 <> 2"), "text", "lang")
    rows = language_id.identify_languages(docs.where("doc_id % 4 = 2"), trees).collect()
    assert sum(row.lang == row.lang_pred for row in rows) > 0.97 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_many_languages_share_the_text_to_learn_from(spark):
    # Made up for the test: 40 languages of 5,000 words with letters of their own.
    draw = random.Random(3)
    letters = {f"l{i:02d}": [chr(0x4E00 + 50 * i + j) for j in range(50)] for i in range(40)}
    rows = [(lang, " ".join("".join(draw.choices(own, k=3)) for _ in range(50))) for lang, own in letters.items() for _ in range(100)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    whole = language_id.learn_languages(docs, "text", "lang")
    trees = language_id.learn_languages(docs, "text", "lang", learn_bytes_in_all=200_000)
    assert trees.languages == whole.languages == sorted(letters)
    sizes = [sum(len(tree.grams[-1]) for tree in model.trees.values()) for model in (trees, whole)]
    assert sizes[0] < 0.5 * sizes[1]
    assert all(trees.predict("".join(own[:20]))[0] == lang for lang, own in letters.items())


def test_languages_of_odd_rows(odd_docs, no_docs):
    trees = language_id.learn_languages(odd_docs, "text", "lang")
    assert trees.languages == ["en", "ja"]
    result = language_id.identify_languages(odd_docs, trees).collect()
    assert {row.lang_pred for row in result if not (row.text or "").strip()} == {"und"}
    assert {row.lang_pred for row in result if row.doc_id == 7} == {"ja"}
    nothing = language_id.learn_languages(no_docs, "text", "lang")
    assert {row.lang_pred for row in language_id.identify_languages(odd_docs, nothing).collect()} == {"und"}
    assert language_id.identify_languages(no_docs, trees).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.default_ranks_path())


def test_stitched_pieces_encode_like_the_whole_text(ranks):
    encode = byte_bpe.encoding_of(ranks).encode_ordinary
    signs = ["a", "b", " ", "  ", "\n", "\n\n", "'", "'s", "'re", "é", "1", "!", "\t", "漢", "x" * 9]
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choice(signs) for _ in range(draw.randint(1, 60)))
        chunk, overlap = draw.choice([4, 7, 12]), draw.choice([3, 4])
        chunks = byte_bpe.overlapping_chunks(text, chunk, overlap)
        starts = [byte_bpe.chunk_starts(part, chunk, overlap) for part in chunks]
        pieces = byte_bpe.stitched_pieces(chunks, starts, chunk)
        assert "".join(pieces) == text
        assert [i for piece in pieces for i in encode(piece)] == encode(text)


@pytest.mark.parametrize("chunk", [byte_bpe.CHUNK, 1000, 20])
def test_tokens_and_round_trip_of_odd_rows(odd_docs, no_docs, ranks, chunk):
    docs = odd_docs if chunk > 100 else odd_docs.where("doc_id <> 5 OR doc_id IS NULL")
    encoded = byte_bpe.encode_documents(docs, ranks, chunk=chunk, overlap=chunk // 4)
    encode = byte_bpe.encoding_of(ranks).encode_ordinary
    texts = [(row.doc_id, row.text or "") for row in docs.collect()]
    found = byte_bpe.decode_documents(encoded, ranks).collect()
    assert Counter((row.doc_id, tuple(row.token_ids), bytes(row.decoded)) for row in found) == Counter(
        (i, tuple(encode(text)), text.encode()) for i, text in texts
    )
    assert byte_bpe.encode_documents(no_docs, ranks).count() == 0
