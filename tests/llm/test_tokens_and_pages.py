import random
import time

import pytest
from tokenizers import Tokenizer

from badgelog.llm import html_text, packing, token_counts


def test_counts_after_random_edits_equal_a_fresh_count():
    encoding = packing.load_encoding(packing.tokenizer_file())
    rng = random.Random(12)
    parts = ["word", " ", "  ", "\n", "it's", "42", "!?", "été", " ", "\x85", "a b c", "<|endoftext|>", "<|endof", "text|>", "\U0001f600"]
    some = lambda n: "".join(rng.choices(parts, k=rng.randint(0, n)))
    for _ in range(150):
        text = some(1500)
        tree = token_counts.TokenTree.of(text, encoding)
        held = tree.texts(text)
        for _ in range(8):
            start = rng.randint(0, len(text))
            end, new = min(len(text), start + rng.randint(0, 60)), some(6)
            tree.edit(held, (start, end, new), encoding)
            text = text[:start] + new + text[end:]
            assert "".join(held) == text and tree.total == len(encoding.encode(text, allowed_special="all"))
            assert tree.chars[1] == len(text)


def test_an_edit_encodes_only_its_surroundings():
    encoding = packing.load_encoding(packing.tokenizer_file())
    text = "some words here " * 20_000
    tree = token_counts.TokenTree.of(text, encoding)
    assert tree.edit(tree.texts(text), (160_000, 160_004, "other"), encoding) < 4 * token_counts.LEAF_CHARS


def test_counts_of_odd_documents(odd_docs, no_docs):
    got = token_counts.counts_after(token_counts.token_trees(odd_docs)).collect()
    assert sorted(repr(r["doc_id"]) for r in got) == sorted(repr(r["doc_id"]) for r in odd_docs.collect())
    lines = next(r for r in got if r["doc_id"] == 7)
    assert lines["n_edits"] == 2 and lines["n_tokens_after"] == 2
    assert token_counts.counts_after(token_counts.token_trees(no_docs)).count() == 0
    whole = Tokenizer.from_file(packing.tokenizer_file())
    size = lambda text: len(whole.encode(text, add_special_tokens=False).ids)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect() if r["doc_id"] != 8}
    for r in got:
        if r["doc_id"] in texts:
            text = texts[r["doc_id"]]
            lines = text.split("\n")
            kept = [line for i, line in enumerate(lines) if not line.strip() or line not in lines[:i]]
            assert (r["n_tokens"], r["n_tokens_after"]) == (size(text), size("\n".join(kept)))


def test_many_edits_take_linear_time():
    encoding = packing.load_encoding(packing.tokenizer_file())
    text = "the same line again and again\n" * 60_000
    start = time.process_time()
    tree = token_counts.TokenTree.of(text, encoding)
    parts = tree.texts(text)
    for change in token_counts.repeated_lines(text):
        tree.edit(parts, change, encoding)
    assert "".join(parts).strip() == "the same line again and again"
    assert time.process_time() - start < 30


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>One<p>Two<br>lines</p>rest", "One\n\nTwo\nlines\n\nrest"),
    ("<div>a</div><div>b</div>", "a\nb"),
    ("<title>no</title><style>p{}</style><p hidden>no<p style='display: none'>no</p><p>yes", "yes"),
    ("<script>if (a < b) '</p>'</script>x<!-- <p>no -->y", "xy"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
    ("<table><tr><th>Name<th>No<tr><td>Somebody<td>7</table>", "Name      No\nSomebody  7"),
    ("<table><tbody><tr><td>a</td><td>b</td></tr></tbody></table>after", "a  b\n\nafter"),
    ("<table><tr><th colspan=2>Both<th>End<tr><td>a<td>bb<td>c</table>", "Both   End\na  bb  c"),
    ("<table><tr><th rowspan=2>Day<th>In<tr><td>8<tr><td>Monday<td>9</table>", "Day     In\n        8\nMonday  9"),
    ("<table><tr><td rowspan=0>x<td>1<tr><td>2<tbody><tr><td>y<td>3</table>", "x  1\n   2\ny  3"),
    ("<table><tr><td>a<td>b<tr><td colspan=2>wide as a line<tr><td>c<td>d</table>", "a  b\nwide as a line\nc  d"),
    ("<pre>\n a\n   b </pre>", " a\n   b"),
    ("<b>bold</b> and <i>more\n  text</i>", "bold and more text"),
    ("a < b and <", "a < b and <"),
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>", "so x=2"),
    ("<svg><title>no</title><desc/><rect/><text>North</text><text>South</text></svg>", "North\nSouth"),
    ("<head><title>no</title><meta charset=utf-8> first <b>words</b><p>then", "first words\n\nthen"),
    ("<head><title>no</title><a href=x>link</a> and text", "link and text"),
])
def test_pages_read_as_they_look(page, text):
    assert html_text.visible_text(page) == text


def test_hard_pages_take_linear_time():
    start = time.process_time()
    for page in ("<div>" * 100_000 + "x", "<a '" * 100_000, "<" * 200_000, "</p>" * 100_000, "<p>" * 100_000,
                 "<li>x" * 50_000, "<!--" * 50_000, "<td>x" * 50_000, "<script>" * 50_000):
        html_text.visible_text(page)
    assert time.process_time() - start < 60


def test_page_table(spark):
    pages = spark.createDataFrame([(1, "<p>a<p>b", "u"), (1, "<p>a<p>b", "u"), (None, None, None)],
                                  "page_id long, html string, text string")
    rows = sorted(map(tuple, html_text.page_texts(pages).collect()), key=repr)
    assert rows == [(1, "a\n\nb", 3), (1, "a\n\nb", 3), (None, "", 0)]
    assert html_text.page_texts(pages.limit(0)).count() == 0
