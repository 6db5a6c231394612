"""Operators on single texts and pages, against exact or independent results."""

from __future__ import annotations

import io
import os
import random
import time

import numpy as np
import pytest

from channelscope.llm.common import tidy
from channelscope.llm.elias_fano import EliasFano, packed, unpacked
from channelscope.llm.html_text import extract_text
from channelscope.llm.ngram_model import _restored, build_trie, look_up
from channelscope.llm.quality import fit_linear_svm, indicators, word_shape
from channelscope.llm.sentencepiece_bpe import PieceModel
from channelscope.llm.small_numbers import restored, shrunk
from channelscope.llm.toxicity import ToxicityModel, fold
from channelscope.llm.warc import WarcError, build_record, page_of_record, read_archive, write_archive
from channelscope.llm.words import forget_words


def test_article_without_its_surroundings():
    # Page made up for the test.
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><header>Site</header>
    <article><header><h1>Big&nbsp;news</h1></header><p>One &amp; <b>two<br>three<p>Four
       five<ul><li>six<li>seven</ul><form>Name</form></article>
    <section id="comments"><p>First!</p></section><aside>More</aside><footer>&copy;</footer></body></html>"""
    assert extract_text(page) == "Big news\n\nOne & two three\n\nFour five\n\nsix\n\nseven"


@pytest.mark.parametrize(
    "page",
    [
        "<div class='site no-sidebar'><div class=sidebar>Menu</div>{}</div>",
        "<div id=has-sidebar><article>{}</article></div><div class=comments>" + "<p>I say so too.</p>" * 99 + "</div>",
        "<div class=elementor-widget-text-editor>{}</div><div class=share>Share</div>",
    ],
)
def test_layout_names_around_the_article(page):
    # Pages made up for the test.
    text = ["The river rose by two metres in one night.", "Nobody in the village was hurt.", "Repairs begin in May."]
    assert extract_text(page.format("".join(f"<p>{t}</p>" for t in text))) == "\n\n".join(text)


def test_article_in_several_widgets():
    # Page made up for the test.
    text = ["The river rose by two metres in one night.", "Nobody in the village has been hurt.", "Repairs begin in early May."]
    page = "".join(f"<div class=elementor-widget-text><p>{t}</p></div>" for t in text)
    assert extract_text(f"<div>{page}</div><div class=sidebar>Menu</div>") == "\n\n".join(text)


@pytest.mark.parametrize(
    "page",
    [
        "<h1>{}</h1><div><p>{}</p><p>{}</p></div>",
        "<p>{}</p><div><p>{}</p><p>{}</p></div>",
        "<div><p>{}</p><p>{}</p></div><div><p>{}</p></div>",
        "<article><p>{}</p><p>{}</p></article><article><p>{}</p></article>",
        "<div>{}<div><div><p>{}</p></div><section><p>{}</p></section></div></div>",
    ],
)
def test_all_parts_of_an_article_stay(page):
    # Pages made up for the test.
    text = ["The river rises", "It rose by two metres in one night, and nobody was hurt.", "Repairs of the bridge begin in May, says the mayor."]
    links = "<div>" + "".join(f"<a href=/{i}>Another story {i}</a>" for i in range(9)) + "</div>"
    body = page.format(*text)
    assert extract_text(f"<body><nav>Menu</nav>{body}{links}</body>") == "\n\n".join(text)


def test_stray_end_tags_cost_little():
    started = time.perf_counter()
    assert extract_text("<p>" + "<span>" * 20_000 + "</b>" * 100_000 + "text") == "text"
    assert time.perf_counter() - started < 5


def test_exception_phrases_in_long_texts():
    # Terms and texts made up for the test.
    model = ToxicityModel({"trash": 3.0})
    once = model.rate("trash " + "word " * 99)
    assert once > 0 and model.rate("trash can " + "word " * 98) == 0.0
    started = time.perf_counter()
    assert model.rate("trash can " * 100_000) == 0.0
    assert time.perf_counter() - started < 5


def test_quality_features_cover_whole_words():
    long = "a" * 70 + "-" * 10
    assert word_shape(long + "x") != word_shape(long + "7")
    assert set(indicators("x" * 100 + "1")) != set(indicators("x" * 100 + "2"))
    # Words of a text without spaces count one by one.
    assert len(indicators("質の高い文章")) > len(indicators("質質質"))
    assert len(indicators("")) == 0


@pytest.mark.parametrize("page", [None, "", "   ", "<", "<p", "<!-- never closed", "<script>x", "<nav>menu</nav>"])
def test_pages_without_text(page):
    assert extract_text(page) in ("", "<")


def test_pieces_equal_the_library():
    model = PieceModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).prepare()
    pick = random.Random(5)
    parts = ["a", "the", "▁", " ", "  ", "\n", "\t", "é", "漢", "<s>", "<0x0A>", "\x00", "😀", "ing", "\xa0"]
    texts = ["", " ", "x" * 3000, *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(3000))]
    ids = model.encode_batch(texts)
    expected = model.library.encode(texts, add_bos=True, add_eos=True)
    assert [i.tolist() for i in ids] == expected
    assert [model.decode(i) for i in ids] == model.library.decode(expected)


def test_short_words_side_by_side_equal_one_by_one():
    model = PieceModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).prepare()
    pick = random.Random(7)
    letters = [c for c in "aeiouthnsrdlmgzäéß▁.,1" if model.plain.fullmatch(c)]
    words = ["▁the", "aaaaaaa", "a", *("".join(pick.choices(letters, k=pick.randint(1, 24))) for _ in range(2000))]
    got = [np.frombuffer(b, dtype="<u4").tolist() for b in model.merge_short(words)]
    assert got == [model.merge(w) for w in words]
    assert model.merge_short([]) == []


def test_disguised_insults_and_exceptions():
    model = ToxicityModel({"idiot": 3.0, "trash": 3.0})
    assert fold("1d1ÓT").strip() == fold("іdіоt").strip() == "idiot"
    assert model.rate("you 1di0t") > 0 and model.rate("the trash can is full") == 0
    assert model.rate("") == 0 and model.rate("idiot " + "fine " * 500) < model.rate("idiot fine")


def test_hinge_loss_separates():
    rows = [np.array([i % 2, 2 + i % 5]) for i in range(60)]
    y = np.array([1.0 if i % 2 else -1.0 for i in range(60)])
    w, bias = fit_linear_svm(rows, np.ones(8), y)
    assert all(np.sign(w[r].sum() / 2**0.5 + bias) == v for r, v in zip(rows, y, strict=True))
    assert word_shape("Word,%%") == "Aa,%"


def test_rare_pairs_after_a_very_frequent_word():
    words, counts = np.array([5], np.uint64), np.array([300_000_000])
    successors, seen = np.array([7, 8], np.uint64), np.array([2, 299_999_998])
    trie = unpacked(build_trie(words, counts, successors, seen))
    _, backoff, shares = look_up(trie, words, np.array([2]), successors)
    assert _restored(shares) == pytest.approx((seen - 0.75) / 3e8, rel=1e-3)
    assert _restored(backoff) == pytest.approx([1.5 / 3e8], rel=1e-3)


def test_archive_round_trip_and_damage():
    records = [build_record(i, None if i % 3 else f"http://a/{i}\n", b"page %d" % i * i, None) for i in range(50)]
    records.append(build_record(99, "http://b", b"page 1", 1))
    out = io.BytesIO()
    write_archive(out, records, b"")
    pages = [page_of_record(*r) for r in read_archive(io.BytesIO(out.getvalue()))]
    assert [p["payload"] for p in pages[:50]] == [b"page %d" % i * i for i in range(50)]
    assert pages[-1]["refers_to"] == 1 and pages[-1]["payload_digest"] == pages[1]["payload_digest"]
    with pytest.raises(WarcError):
        list(read_archive(io.BytesIO(out.getvalue()[:-5])))


@pytest.mark.parametrize("numbers", [[], [0, 0], [7], [255, 256, 0], [2**64 - 1, 1], range(70_000)])
def test_numbers_in_few_bytes(numbers):
    numbers = np.array(numbers, dtype=np.uint64)
    assert restored(shrunk(numbers)).tolist() == numbers.tolist()


@pytest.mark.parametrize("top", [1, 300, 2**40, 2**64 - 1])
def test_elias_fano_finds_what_is_there(top):
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, top, 2000, dtype=np.uint64))
    sequence = unpacked(packed({"s": EliasFano.of(values)}))["s"]
    assert (sequence[np.arange(len(values))] == values).all()
    wanted = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64)])
    assert ((sequence.find(wanted) >= 0) == np.isin(wanted, values)).all()


def test_freed_memory_is_given_back():
    def held() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    def freed_blocks() -> bytes:
        """Frees 200 MB below a block that stays, so that the process keeps them."""
        blocks = [b"x" * 100_000 for _ in range(2000)]
        return blocks.pop()

    model = PieceModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).prepare()
    for work in (lambda: model.encode_batch(["one two"]), forget_words, tidy(lambda: None)):
        last = freed_blocks()
        before = held()
        work()
        assert before - held() > 150 and last
    model.forget()
    assert not hasattr(model, "known") and model.decode(model.encode_batch(["one two"])[0]) == "one two"
