"""Encoding, token counts, page texts, quality and nearest neighbours."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quantpanel.llm.bpe import decode_ids, encode_documents
from quantpanel.llm.lexicon import Lexicon, compile_lexicon
from quantpanel.llm.neighbours import nearest_neighbours
from quantpanel.llm.page_text import extract_text, main_text
from quantpanel.llm.quality import fit_quality, ratings, score_quality
from quantpanel.llm.token_counts import PieceCounter, count_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_library_and_decode_to_the_text(odd_docs, no_docs):
    library = Tokenizer.from_file(TOKENIZER)
    encoded = encode_documents(odd_docs, TOKENIZER, lexicon_words=5, decode=True)
    assert encoded.where(decode_ids("ids", TOKENIZER) != F.col("decoded")).count() == 0
    rows = encoded.collect()
    texts = sorted(r["text"] or "" for r in odd_docs.collect())
    assert sorted(r["decoded"] for r in rows) == texts
    assert sorted(r["ids"] for r in rows) == sorted(library.encode(t, add_special_tokens=False).ids for t in texts)
    assert encode_documents(no_docs, TOKENIZER).count() == 0


def test_lexicon_shares_suffixes_and_finds_only_its_words(tmp_path):
    words = {f"{a}{b}ing".encode(): [i, i + 1] for i, (a, b) in enumerate((a, b) for a in "abcd" for b in "xyz")}
    words |= {b"a": [7], b"ax": [8, 9, 10]}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    places = lexicon.find([*words, b"", b"axin", b"axings", b"a\0", b"z" * 100])
    assert (places[-5:] == -1).all()
    assert [np.frombuffer(i, dtype="<i4").tolist() for i in lexicon.ids_at(places[:-5])] == list(words.values())
    assert len(lexicon.final) < 12


def naive_pieces(vocabulary, word):
    count = 0
    while word:
        length = next((k for k in range(len(word), 0, -1) if word[:k] in vocabulary), 0)
        if not length:
            return 1
        word, count = word[length:], count + 1
    return count


def test_piece_counts_equal_greedy_matching(odd_docs, no_docs):
    random = np.random.default_rng(3)
    draw = lambda letters, most, least=0: bytes(random.choice(list(letters), random.integers(least, most + 1)).tolist())
    for _ in range(400):
        vocabulary = {draw(b"abc", 5, 1) for _ in range(random.integers(1, 10))}
        counter = PieceCounter(vocabulary)
        for _ in range(10):
            word = draw(b"abcd" if random.random() < 0.1 else b"abc", 12)
            assert counter.count(word) == naive_pieces(vocabulary, word)
    counts = {r["doc_id"]: r for r in count_tokens(odd_docs, TOKENIZER).collect()}
    assert counts[12]["n_tokens"] == 0 and counts[36]["n_words"] == 6000 and counts[36]["n_tokens"] >= 6000
    assert count_tokens(no_docs, TOKENIZER).count() == 0


ARTICLE = "This is the long first paragraph of the text, and it has many of the words that one would expect in it."


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain", "plain"), ("<p>unclosed <b", "unclosed"),
    (f"<title>T</title><nav><a href=/>Home</a></nav><article><h1>Head&amp;line</h1><p>{ARTICLE}<br>\n Next<p>Short."
     "<div class='ad'>Buy this now</div></article><footer>&copy; me</footer>", f"Head&line\n{ARTICLE} Next\nShort."),
    (f"<div id=menu>{ARTICLE}</div><h1>Title</h1><p>{ARTICLE}</p><p>Yes.</p><p>{ARTICLE}</p><section class='comments'><p>{ARTICLE}"
     "</p></section><p><a href=1>one</a> <a href=2>two</a></p><script>var t='</p>';</script>", f"Title\n{ARTICLE}\nYes.\n{ARTICLE}"),
])
def test_main_text_of_pages(page, text):
    assert main_text(page) == text


# Made-up sentences without any of the listed stop words.
RUSSIAN = "Вчера вечером жители города собрались возле реки, чтобы увидеть большой праздничный салют."


@pytest.mark.parametrize("page, text", [
    (f"<nav><a href=/>Сайт</a></nav><h1>Салют</h1><p>{RUSSIAN}</p><p><a href=1>Ещё</a></p><p>{RUSSIAN * 6}</p>",
     f"Салют\n{RUSSIAN}\n{RUSSIAN * 6}"),
    (f"<nav>{ARTICLE}</nav><h2>Closed</h2><p>Back on Monday.</p><footer>Us</footer>", "Closed\nBack on Monday."),
    (f"<p>{'昨天晚上市民聚集河边观看烟花' * 4}</p><p>Yes.</p><p><a href=1>one</a></p>", f"{'昨天晚上市民聚集河边观看烟花' * 4}\nYes."),
])
def test_text_without_known_words_or_long_blocks_is_kept(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("story", [ARTICLE, RUSSIAN])
def test_a_story_beside_a_marked_teaser_is_kept(story):
    page = (f"<nav><a href=/>Home</a></nav><div><h1>Title</h1><p>{story}</p><p>Yes.</p><p>{story}</p></div>"
            "<article><a href=2>Another story</a></article><div><a href=3>More</a></div>")
    assert main_text(page) == f"Title\n{story}\nYes.\n{story}"
    assert main_text(f"<h1>Title</h1><article><p>{story}</p><p>Yes.</p></article><div>Late edition</div>") == f"Title\n{story}\nYes."


@pytest.mark.parametrize("opening, closing", [
    ('<div class="site has-sidebar">', "</div>"), ('<article class="post comments-open">', "</article>"), ('<div id="share-price-report">', "</div>"),
    ('<div class="social-science">', "</div>"), ('<form id="page-form">', "</form>"), ('<div class="layout sidebar-right">', "</div>"),
])
def test_an_everyday_name_keeps_the_article(opening, closing):
    story = f"<h1>Title</h1><p>{ARTICLE}</p><p>Yes.</p><p>{ARTICLE}</p>"
    around = (f"<div class='comment-list'><p>{ARTICLE}</p></div><div id=siteFooter>{ARTICLE}</div><div class='x ad-slot-300x250'>Buy</div>"
              f"<section aria-label='Related stories'><p>{ARTICLE}</p></section><form><label>Your name</label></form>")
    for page in (opening + story + closing + around, opening + story + around + closing):
        assert main_text(page) == f"Title\n{ARTICLE}\nYes.\n{ARTICLE}"


def test_links_in_an_article_stay_but_for_rows_of_short_ones():
    topics = "".join(f"<li><a href={i}>Topic {i}</a></li>" for i in range(4))
    sources = "".join(f"<li><a href={i}>A longer title of the source number {i}</a></li>" for i in range(3))
    page = f"<article><p>{ARTICLE}</p><p><a href=x>{ARTICLE}</a></p><ul>{topics}</ul><ul>{sources}</ul><p><a href=y>See here</a></p></article>"
    titles = [f"A longer title of the source number {i}" for i in range(3)]
    assert main_text(page) == "\n".join([ARTICLE, ARTICLE, *titles, "See here"])


def test_extraction_keeps_every_page(spark):
    pages = spark.createDataFrame(
        [(1, None, None, "x"), (1, None, None, "x"), (None, "u", f"<main><p>{ARTICLE}</main>", "y")],
        "page_id long, url string, html string, text string",
    )
    rows = extract_text(pages).collect()
    assert sorted(r["n_chars"] for r in rows) == [0, 0, len(ARTICLE)]
    assert extract_text(pages.where("page_id > 5")).count() == 0


def test_quality_tells_held_out_documents_apart(spark, odd_docs, no_docs):
    # Made-up prose; some of it shouts, some insults.
    random = np.random.default_rng(4)
    words = np.array(["river", "stone", "the", "of", "and", "light", "walks", "under", "green", "hill"])
    rows, labels = [], []
    for i in range(900):
        text = " ".join(random.choice(words, 40))
        fault = i % 3
        rows.append((i, [text, text.upper() + " !!", text + " dimwit"][fault]))
        if i < 600:
            labels.append((i, int(fault != 1), int(fault == 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rated = ratings(spark.createDataFrame([*labels, (None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int"))
    scored = score_quality(docs, rated, max_rows=500).where("doc_id >= 600").toPandas()
    assert ((scored["doc_id"] % 3 == 0) == scored["selected"]).mean() > 0.97
    assert scored["expected_grade"].between(0, 2).all()
    assert fit_quality(docs, rated.where("grade = 2")) is None
    few = score_quality(docs, rated.where("doc_id < 15"))
    assert few.where("selected and tail_probability is null").count() == docs.count()
    assert score_quality(odd_docs, rated.where("grade > 9")).where("selected").count() == odd_docs.count()
    assert score_quality(no_docs, rated).count() == 0


def test_neighbours_match_a_full_search(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((6, 24))
    vectors = centres[random.integers(0, 6, 1500)] + 0.3 * random.standard_normal((1500, 24))
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0.0), (2001, [0.0] * 24, 0.0), (2002, [float("nan")] * 24, 0.0), (2003, [None] * 24, 0.0),
           (None, [1.0] * 24, 0.0), (2004, [1.0, 2.0], 0.0), (7, vectors[7].tolist(), 1.0), (2100, vectors[3].tolist(), 0.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score double")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0"), 10).toPandas()
    every = {i: v for i, v, _ in rows} | {2100: rows[3][1]}
    hits = 0
    for query in [*range(0, 1500, 100), 2100]:
        distance = sorted((float(np.linalg.norm(np.subtract(v, every[query]))), i) for i, v in every.items() if i != query)[:10]
        got = found[found["query_id"] == query].sort_values("rank")
        assert got["rank"].tolist() == list(range(1, 11))
        hits += len(set(got["vec_id"]) & {i for _, i in distance})
        for i, score in zip(got["vec_id"], got["score"]):
            assert np.isclose(score, np.linalg.norm(np.subtract(every[i], every[query])), rtol=1e-12, atol=1e-15)
    assert hits >= 0.97 * 160
    assert nearest_neighbours(table.where("vec_id < 0"), table, 10).count() == 0
