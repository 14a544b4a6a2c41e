"""Quality rules, url rules, main text and pseudonyms on made-up rows."""

import random
import re
import time
from collections import Counter

import pytest

from wxbars.llm.main_text import Network, extract_main_text, main_text
from wxbars.llm.pseudonyms import Pseudonyms, luhn_digit, pseudonymise
from wxbars.llm.quality_rules import judge_quality, keep_quality
from wxbars.llm.url_filter import filter_urls

PROSE = " ".join(f"Word{i} follows{i} some{i} other{i} one{i}." for i in range(12))
TEXTS = [None, "", " \n\t", "one two three", PROSE, PROSE + "\n" + PROSE, "a b c a b c a b",
         "# $ % & | < > *", "same same same same same same", "x\r\ny\nx\nx\n\n", PROSE.replace(" ", "!! "),
         "\n".join(["home | news | sport | shop | about"] * 30), PROSE + "\nThis site uses a cookie."]


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_a_count_by_hand(spark):
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)],
                                  "doc_id int, text string, n_words int")
    rows = judge_quality(frame).orderBy("doc_id").collect()
    for row in rows:
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == counts_by_hand(TEXTS[row.doc_id]), TEXTS[row.doc_id]
    assert [r.doc_id for r in rows if r.kept] == [4, 12]
    kept = keep_quality(frame).orderBy("doc_id").collect()
    assert [r.text for r in kept] == [PROSE, PROSE]
    assert keep_quality(frame.where("false")).count() == 0


def test_clean_lines_with_marks_are_kept(spark):
    clean = ["# Introduction", "* Buy fresh milk", "Q&A session", "**Note** this *one* word",
             "$ ls | wc", "if (a < b && c > d) {", "#include <stdio.h>",
             "Crumble the cookie dough into a bowl.", "This JavaScript tutorial is about loops."]
    # Made-up junk.
    junk = ["word### other***", "# one | two | three | four", "This site uses cookies.",
            "Please enable JavaScript.", "$$$ cheap $$$"]
    text = "\n".join([PROSE, *(x for pair in zip(clean, junk) for x in pair), *clean[len(junk):]])
    listed = "\n".join(f"* Buy milk{i} and bread{i}" for i in range(20))
    frame = spark.createDataFrame([(1, text), (2, listed)], "doc_id int, text string")
    assert [r.text for r in keep_quality(frame).orderBy("doc_id").collect()] == [
        "\n".join([PROSE, *clean]), listed]


def test_verse_and_speech_without_punctuation_are_kept(spark):
    # Made up for the test.
    verse = ["The rain has gone to sleep in the hills", "and all the roads are full of light",
             "a bird comes back to the old stone wall", "it has no song but the wind in its wings",
             "we sat by the door until it was dark", "and none of us said what we came to say",
             "the lamp was out and the bread was cold", "so I took my coat and the long way home"]
    speech = ["so yeah um I was at the shop", "and he said to me you can not park here",
              "right but there is no sign at all", "no there is one it is just behind the tree",
              "oh well I did not see it did I", "and what did you do then",
              "I got in the car and drove off", "ha you did not even buy the milk",
              "no and now we have none for tea"]
    texts = ["\n".join(verse), "\n".join(speech)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.text for r in keep_quality(frame).orderBy("doc_id").collect()] == texts


def test_menus_without_separators_are_removed(spark):
    names = [f"{a}{b}" for a in ("Home", "News", "Sport", "Shop", "Help", "Jobs", "Maps", "Cars")
             for b in ("land", "page", "list", "room", "line", "desk", "care", "zone")]
    rows = ["\n".join(names), "\r\n\r\n".join(names).lower(), " ".join(names),
            "\n".join(" ".join(names[i:i + 8]).lower() for i in range(0, 64, 8)),
            "\n".join(names * 2000)]
    menu = "\n".join(names[:9])
    wrapped = PROSE.replace(" some", "\nsome")
    kept = [f"{menu}\n{PROSE}\n{menu}", f"A Title\n\n{PROSE}", wrapped]
    frame = spark.createDataFrame(list(enumerate(rows + kept)), "doc_id int, text string")
    found = keep_quality(frame).orderBy("doc_id").collect()
    assert [r.text for r in found] == [PROSE, *kept[1:]]


@pytest.mark.parametrize("url, expected", [
    ("http://a.net/x", ("a.net", "/x", "net/", "block")),
    ("http://A.Example.NET/en/1?q", ("a.example.net", "/en/1", "example.net/en/", "allow")),
    ("http://notexample.com/de/", ("notexample.com", "/de/", None, "allow")),
    ("http://b.org/fr/#x", ("b.org", "/fr/", "org/fr/", "allow")),
    ("http://a.net", ("a.net", "", None, "allow")),
    ("http://best-casino.example.com/", ("best-casino.example.com", "/", None, "block")),
    ("http://x.com/cheap/pills", ("x.com", "/cheap/pills", None, "block")),
    ("http://essex.example.com/hot-water", ("essex.example.com", "/hot-water", None, "allow")),
    ("http://milford.example.com/", ("milford.example.com", "/", None, "allow")),
    ("http://pornic.example.fr/", ("pornic.example.fr", "/", None, "allow")),
    ("http://x.com/win-cheap-flights", ("x.com", "/win-cheap-flights", None, "allow")),
    ("http://x.com/adult-education/student-loan",
     ("x.com", "/adult-education/student-loan", None, "allow")),
    ("http://mycasino.example.com/", ("mycasino.example.com", "/", None, "block")),
    ("no scheme", ("", "", None, "allow")), (None, ("", "", None, "allow"))])
def test_url_verdicts(spark, url, expected):
    frame = spark.createDataFrame([(1, url, "x")], "page_id int, url string, host string")
    assert tuple(filter_urls(frame).first())[1:] == expected


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header>Site name</header><nav><a href="/">Home</a></nav><form>
<div class="cookie-notice">We use small files to make this site better for you.</div>
<main><h1>A &amp; B</h1><p>First   paragraph, with <b>enough</b> words to be
read as prose.<p>Second one <a title="x>y">with a link</a>.<script>var a = "</p>";</script>
<aside>A side note that is as long as a paragraph, but is not wanted here.</aside>
<section id="comments"><p>I think this is a great article, thank you for it.</p></section></main>
</form><footer>The end</footer>"""


def test_main_text_is_the_article():
    assert main_text(PAGE) == ("A & B First paragraph, with enough words to be read as prose. "
                               "Second one with a link.")


@pytest.mark.parametrize("html", ["", "<", "<p", "<!-- open", "<nav>Menu", "<script>x", "</p></div>"])
def test_pages_without_content_have_no_text(html):
    assert main_text(html) == ""


def test_main_text_of_pages_without_marks():
    prose = "<p>This is a long paragraph of plain prose, which no element marks as the article.</p>"
    menu = "<ul>" + "<li><a href='/'>Link</a></li>" * 8 + "</ul>"
    assert main_text(menu + prose * 3 + menu).count("paragraph") == 3
    assert "Link" not in main_text(menu + prose * 3 + menu)


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar">', '<div class="elementor-widget"><div class="widget-box">'])
@pytest.mark.parametrize("inner", ["<article>", "<main class='no-sidebar'>", "<div>"])
def test_a_name_on_a_wrapper_does_not_cost_the_article(wrapper, inner):
    prose = "<p>This is a long paragraph of plain prose, " + "which goes on " * 6 + "to its end.</p>"
    notice = '<div class="cookie-notice">We use small files to make this site better.</div>'
    text = main_text(f"<body>{notice}{wrapper}{inner}{prose * 4}{notice}")
    assert text.count("paragraph") == 4 and "small files" not in text


ARTICLE = "<p>This is a long paragraph of plain prose, which goes on and on to its very end.</p>"


@pytest.mark.parametrize("name", ['id="comments"', 'class="siteFooter"', 'class="post-replies"'])
@pytest.mark.parametrize("outer", ["<div>", "<article>"])
def test_comments_and_footers_are_out_whatever_their_length(name, outer):
    remarks = "<p>I read this twice, and I still think that the author is right about it.</p>" * 9
    page = f"<body>{outer}{ARTICLE * 2}<div {name}>{remarks}</div>"
    assert main_text(page).count("paragraph") == 2 and "twice" not in main_text(page)


def test_short_cut_and_oddly_named_pages():
    assert main_text("<p>Shop closed today.</p>") == "Shop closed today."
    assert main_text('<div class="comments-open">' + ARTICLE * 3 + "</div>").count("paragraph") == 3
    assert main_text(ARTICLE + '<div class="a') .endswith("very end.")


@pytest.mark.parametrize("html", [
    "<a" * 100_000, (ARTICLE + "<div><a href=x>Short</a></div>") * 25_000,
    "<div class='widget'>" * 300 + ARTICLE * 100])
def test_long_pages_end_in_time(html):
    start = time.process_time()
    main_text(html)
    assert time.process_time() - start < 60


def test_the_cut_is_the_cheapest_of_all():
    rng = random.Random(6)
    for _ in range(60):
        nodes = rng.randint(3, 8)
        edges = [(a, b, rng.randint(0, 9)) for a in range(nodes) for b in range(nodes)
                 if a != b and rng.random() < 0.6]
        network = Network(nodes - 2)
        for edge in edges:
            network.connect(*edge)

        def cost(side):
            return sum(c for a, b, c in edges if a in side and b not in side)
        others = range(2, nodes)
        sides = [{0, *(n for i, n in enumerate(others) if chosen >> i & 1)}
                 for chosen in range(1 << len(others))]
        assert cost(set(network.source_side())) == min(map(cost, sides))


def test_main_text_rows(spark):
    frame = spark.createDataFrame([(1, "u", PAGE, 1), (2, None, None, 1)],
                                  "page_id int, url string, html string, text int")
    assert [(r.page_id, r.n_chars > 0) for r in extract_main_text(frame).collect()] == [(1, True),
                                                                                        (2, False)]


# Made-up personal data in the formats that the checks accept.
PRIVATE = ["jane.doe@mail.example.com", "+1 (555) 010-7713", "4111 1111 1111 1111", "192.0.2.17",
           "1987-03-02", "DE89 3704 0044 0532 0130 00", "123-45-6789",
           "0123456789abcdef0123456789abcdef01234567"]
HARMLESS = ["4111111111111112", "999.1.1.1", "2023-02-30", "Version 2.0.", "2016-2017", "000-12-3456"]


def test_pseudonyms_keep_format_and_can_be_undone():
    names, back = Pseudonyms(b"key"), Pseudonyms(b"key", undo=True)
    for value in PRIVATE:
        text, count = names.replace(f"See {value} here, {value}.")
        first, second = re.fullmatch(r"See (.+) here, (.+)\.", text).groups()
        assert count == 2 and first == second != value
        if "." not in value or "@" in value:
            assert re.sub(r"\w", "x", first) == re.sub(r"\w", "x", value)
        assert back.replace(text)[0] == f"See {value} here, {value}."
    card = names.replace("4111111111111111")[0]
    assert luhn_digit(card[:-1]) == card[-1]
    for value in HARMLESS:
        assert names.replace(value) == (value, 0)


# Made-up values next to text that looks like a part of them.
@pytest.mark.parametrize("before, value, after", [
    ("", "AT61 1904 3002 3457 3201", " BIC"), ("", "AT611904300234573201", "BIC"),
    ("XX12 ", "AT61 1904 3002 3457 3201", ""), ("", "+44 20 7946 0958", " 2023"),
    ("1234 ", "4111 1111 1111 1111", ""), ("", "25/12/1980", ""), ("", "12/25/1980", "")])
def test_values_are_found_next_to_other_text(before, value, after):
    text, count = Pseudonyms(b"key").replace(before + value + after)
    assert count == 1 and value not in text
    assert text.startswith(before) and text.endswith(after)
    if not before:
        assert Pseudonyms(b"key", undo=True).replace(text) == (value + after, 1)


# Made-up values in two notations each.
@pytest.mark.parametrize("one, other", [
    ("+1 (555) 010-7713", "+15550107713"), ("+44 20 7946 0958", "+442079460958"),
    ("25/12/1980", "1980-12-25"), ("05.04.1980", "1980-04-05"), ("04/05/1980", "1980-04-05"),
    ("Jane.Doe@Example.com", "jane.doe@example.com"), ("4111 1111 1111 1111", "4111111111111111")])
def test_one_value_in_two_notations_has_one_pseudonym(one, other):
    names = Pseudonyms(b"key")
    found = [names.replace(v)[0] for v in (one, other)]
    if "@" in one or "+" in one or "4111" in one:
        found = [re.sub(r"[ ()-]", "", v.lower()) for v in found]
    else:
        numbers = [re.findall(r"\d+", v) for v in found]
        order = [1, 0, 2] if one.startswith("04/") else [0, 1, 2]
        found = [[numbers[0][i] for i in order], numbers[1][::-1]]
    assert found[0] == found[1] and found[0] != other


def test_a_text_without_spaces_ends_in_time():
    start = time.process_time()
    names, back = Pseudonyms(b"key"), Pseudonyms(b"key", undo=True)
    assert names.replace("x" * 1_000_000 + "1@")[1] == 0
    for value in ("0a" * 50_000, "long.Name" * 9_000 + "@mail.example.com"):
        text, count = names.replace(value)
        assert count == 1 and len(text) == len(value) and back.replace(text) == (value, 1)
    assert time.process_time() - start < 30


def test_pseudonyms_are_a_permutation():
    network = Pseudonyms(b"k").network
    for size in (1, 2, 7, 100):
        assert sorted(network.permute(i, size, "t") for i in range(size)) == list(range(size))


def test_pseudonymised_rows_keep_their_columns(spark):
    frame = spark.createDataFrame([(1, "a@b.example.com", 1), (None, None, 2), (3, "", 3)],
                                  "doc_id int, text string, n int")
    rows = pseudonymise(frame, b"k").collect()
    assert [(r.doc_id, r.n, r.text is None) for r in rows] == [(1, 1, False), (None, 2, True),
                                                               (3, 3, False)]
    assert rows[0].text != "a@b.example.com" and rows[2].text == ""
