"""Corpus operators against plain-Python versions on small rows, odd ones included.

All texts are made up for these tests.
"""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from mobiflow.llm import near_dups
from mobiflow.llm.decontaminate import benchmark_overlap, drop_contaminated
from mobiflow.llm.licenses import find_licenses
from mobiflow.llm.line_dedup import drop_shared_lines
from mobiflow.llm.main_text import extract_main_text, main_text
from mobiflow.llm.near_dups import drop_near_duplicates, near_duplicates
from mobiflow.llm.pieces import decode_pieces, encode_pieces, read_model, vocabulary
from mobiflow.llm.quality_model import fit_quality_model, score_quality
from mobiflow.llm.quality_votes import drop_low_quality, estimate_votes, judged_documents
from mobiflow.llm.repeats import remove_repeated_passages
from mobiflow.llm.shards import assign_shards

BLANK_WORD = r"[^\x20\x09-\x0D]+"
ITEM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_rows():
    """Texts with shared lines, copies, near copies and odd cases: (doc_id, text)."""
    draw = random.Random(4)
    words = [draw.choice("bdfgklmnprst") + draw.choice("aeiouéÉ") + draw.choice("nrsTL") for _ in range(400)]

    def text(n):
        return "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\n", ".\n"]) for _ in range(n))

    base = text(260)
    near = base.split(" ")
    rows = [(i, text(draw.choice([3, 12, 80, 300]))) for i in range(30)]
    rows += [(100, base), (101, base), (102, " ".join(near[:-20])), (103, " ".join(near[10:])), (104, text(70) + base[:900] + text(40))]
    line = "A Line that several documents share"
    rows += [(110, f"{line}\n{text(20)}\n{line}"), (111, f"  {line.upper()}\t\n{text(20)}"), (112, line)]
    rows += [(120, None), (121, ""), (122, " \n\t "), (123, "one"), (124, "one"), (125, "de " * 200), (126, "x" * 3000), (127, "漢字" * 40)]
    return rows + [(100, base)]


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with extra columns named like those that operators return."""
    rows = [(i, t, "a", 1, True) for i, t in [*ROWS, (None, ROWS[30][1]), (None, None)]]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n_words int, kept boolean").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id = -1")


def known(found):
    return [r for r in found.collect() if r["doc_id"] is not None]


def test_quality_measures_match_plain_counts(docs, empty):
    texts = dict(ROWS)
    judged = known(judged_documents(docs))
    assert len(judged) == len(ROWS)
    for r in judged:
        text = texts[r.doc_id] or ""
        words = re.findall(BLANK_WORD, text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(BLANK_WORD, x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert judged_documents(empty).count() == 0
    assert drop_low_quality(docs).columns == docs.columns


def test_votes_find_the_bad_group_without_labels():
    model = estimate_votes({(2, 2, 2): 900, (0, 0, 2): 60, (0, 0, 1): 30, (2, 2, 1): 50, (2, 0, 2): 5}, 3)
    score = lambda votes: model.prior + sum(w[v] for w, v in zip(model.weights, votes, strict=True))
    assert score((2, 2, 2)) > 0 > score((0, 0, 2))
    assert estimate_votes({}, 3).prior == 0


def test_shared_lines_stay_in_the_first_document(docs, empty):
    key = lambda x: lower(x.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in ROWS:
        for x in (text or "").split("\n"):
            holders[key(x)].add(i)
    texts = dict(ROWS)
    left = drop_shared_lines(docs)
    for r in known(left):
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert left.count() == docs.count()
    assert drop_shared_lines(empty).count() == 0


def test_repeated_passages_stay_in_the_first_document(docs, empty):
    texts = {i: re.findall(BLANK_WORD, t or "") for i, t in ROWS}
    first = {}
    expected = {}
    for i in sorted(texts):
        words, covered = texts[i], set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                covered.update(range(at, at + 50))
        expected[i] = (len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered))
    for r in known(remove_repeated_passages(docs)):
        assert (r.n_words, r.n_removed, r.text) == expected[r.doc_id]
    assert any(n for _, n, _ in expected.values())
    assert remove_repeated_passages(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for i, text in ROWS:
        words = re.findall(BLANK_WORD, lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = known(near_duplicates(docs))
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert group[103] == group[101] == 100
    assert near_duplicates(empty).count() == 0
    assert {r.doc_id for r in known(drop_near_duplicates(docs))} == {i for i, g in group.items() if i == g}


def test_texts_just_below_the_threshold_are_not_compared_in_full(spark, monkeypatch):
    base = [f"shared{k}" for k in range(100)]
    # Any two texts have 96 of 136 shingles in common: 0.71.
    rows = [(i, " ".join([*base, *(f"own{i}x{k}" for k in range(20))])) for i in range(40)]
    confirm, sizes = near_dups.confirmed_links, []

    def counted(pairs, *args):
        sizes.append(pairs.count())
        return confirm(pairs, *args)

    monkeypatch.setattr(near_dups, "confirmed_links", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i) for i in range(40)}
    assert len(sizes) == 2 and sum(sizes) < len(rows)


def test_benchmark_overlap_matches_a_scan(spark, docs, empty):
    source = re.findall(ITEM_WORD, lower(dict(ROWS)[100]))
    items = [(1, " ".join(source[20:45]).upper().replace("É", "é")), (2, "one"), (3, None), (4, "..."), (5, "not in any text"), (None, "one"), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for i, text in items:
        words = re.findall(ITEM_WORD, lower(text))
        for at in range(max(1, len(words) - 9) if words and i is not None else 0):
            windows[tuple(words[at : at + 10])].add(i)
    texts = dict(ROWS)
    hits = 0
    for r in known(benchmark_overlap(docs, benchmark)):
        words, hit, found = re.findall(ITEM_WORD, lower(texts[r.doc_id])), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= ids
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))
        hits += bool(hit)
    assert hits
    assert benchmark_overlap(empty, benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.where("item_id = -1")).count() == docs.count()


def test_shards_are_even_and_gapless(docs, empty):
    rows = assign_shards(docs, 4).collect()
    slots = defaultdict(list)
    sizes = Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert len(rows) == docs.count()
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    largest = max(r["size"] for r in rows)
    assert all(abs(x - sum(sizes.values()) / 4) <= largest for x in sizes.values())
    texts = dict(ROWS)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows if r.doc_id is not None)
    assert assign_shards(empty, 4).count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use</div>"
        "<article><h1>Head</h1><p>A long  paragraph &amp; more\nof it, long enough to count.<p>Short.<div class=ad>Buy</div></article>"
        "<section id=comments><p>A reader's comment that is rather long as well.</p></section><footer>Foot"
    )
    assert main_text(page) == "Head A long paragraph & more of it, long enough to count. Short."
    assert main_text("plain text") == "plain text"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p>")], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [main_text(page), "", "", ""]


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ("<p class=notice>Note<p>Body<p>More", "Body More"),
        ("<p class=notice>Note <b>bold<div>Body</div>", "Body"),
        ("<div><p class=notice>Note</div>Body", "Body"),
        ("<p class=notice>Note</b> still</section> the same</p>Body", "Body"),
        ("<ul><li class=ad>Buy<ul><li>this<li>that</ul>now<li>Body</ul>More", "Body More"),
        ("<ul><li>Body<li class=ad>Buy <p>now</ul>More", "Body More"),
        ("<table><tr><td class=ad>Buy<table><tr><td>this</table>now<td>Body<tr><th class=ad>Buy</table>More", "Body More"),
        ("<dl><dt class=ad>Buy<dd>Body<dd class=ad>now</dl>More", "Body More"),
        ("<p class=ad>Buy<p class=ad>now<p>Body", "Body"),
    ],
)
def test_marked_elements_end_without_an_end_tag(body, text):
    assert main_text(f"<body><article>{body}</article><div>Foot</div></body>") == text


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram_path(model_path, tmp_path_factory):
    """The same pieces as a unigram model."""
    with open(model_path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("chunk", [41, 100_000])
def test_merged_pieces_are_those_of_the_library(spark, data_dir, model_path, chunk):
    real = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").orderBy("doc_id").limit(40)
    odd = [(-1, "therefore The"), (-2, "  two  blanks \n\t"), (-3, "漢字" * 90 + "é" * 90), (-4, "x" * 3000), (-5, " "), (-6, None), (-7, "a<s>b")]
    texts = real.union(spark.createDataFrame(odd + [(-8 - i, t) for i, t in ROWS if i is not None], "doc_id long, text string"))
    library = SentencePieceProcessor(model_file=model_path)
    expected = {r.doc_id: library.encode(r.text or "") for r in texts.collect()}
    assert {r.doc_id: r.ids for r in encode_pieces(texts.dropDuplicates(["doc_id"]), model_path, chunk).collect()} == expected


@pytest.mark.parametrize("kind", ["model_path", "unigram_path"])
def test_a_literal_blank_mark_stays(spark, request, kind):
    path = request.getfixturevalue(kind)
    texts = {1: "a▁b ▁ ▁▁c", 2: "▁" * 50 + " therefore▁" * 9}
    for chunk in (7, 1000):
        encoded = encode_pieces(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, chunk)
        assert {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()} == texts


@pytest.mark.parametrize("kind", ["model_path", "unigram_path"])
@pytest.mark.parametrize("chunk", [41, 100_000])
def test_pieces_round_trip_with_any_chunk_length(docs, empty, request, kind, chunk):
    model_path = request.getfixturevalue(kind)
    texts = dict(ROWS)
    encoded = encode_pieces(docs, model_path, chunk)
    decoded = known(decode_pieces(encoded, model_path))
    assert len(decoded) == len(ROWS)
    assert all(r.text == (texts[r.doc_id] or "") for r in decoded)
    assert encode_pieces(empty, model_path, chunk).count() == 0


def test_pieces_have_the_best_score(unigram_path):
    pieces = vocabulary(read_model(unigram_path))

    def best(text):
        tails = [0.0]
        for at in range(len(text) - 1, -1, -1):
            scores = [pieces.scores[text[at:end]][0] + tails[end - at - 1] for end in range(at + 1, len(text) + 1) if text[at:end] in pieces.scores]
            tails.insert(0, max(scores, default=pieces.unknown + tails[0]))
        return tails[0]

    for word in ("▁therefore", "▁unbelievable", "▁the", "▁x漢y", "▁▁▁a"):
        assert pieces.score(word) == best(word)


def test_license_notices_are_found_inside_long_texts(spark, empty):
    filler = " ".join(f"w{i}" for i in range(900))
    rows = [
        (1, f"{filler} Released under the MIT license. {filler}"), (2, "licensed under the Apache License, version 2.0"),
        (3, filler), (4, None), (5, "under the license"), (6, "Licensed under the Apache License, Version 2.0." * 2),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (2, "Apache-2.0"), (6, "Apache-2.0")}
    assert find_licenses(empty).count() == 0


def test_short_license_notices_are_found_word_for_word(spark, empty):
    filler = " ".join(f"w{i}" for i in range(900))
    rows = [
        (1, f"{filler}\n(c) 2020. ALL rights  reserved. {filler}"), (2, "All rights reserved"), (3, "all rights are reserved"),
        (4, "overall rights reserved"), (5, None), (6, "all rights reserved, all rights reserved; public domain"),
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.license, r.containment, r.first_word) for r in find_licenses(texts).collect()}
    assert found == {(i, "All rights reserved", 1.0, at) for i, at in [(1, 902), (2, 0), (6, 0)]}
    found = find_licenses(texts, [("PD", "Public domain"), ("none", "...")])
    assert [(r.doc_id, r.license, r.first_word) for r in found.collect()] == [(6, "PD", 6)]


def test_learned_quality_ranks_held_out_documents(spark, data_dir, docs):
    texts = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held = "crc32(cast(doc_id as string)) % 5 = 0"
    scored = score_quality(texts, fit_quality_model(texts, labels.where(f"not {held}"))).join(labels.where(held), "doc_id").collect()
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in scored)
    assert right >= 0.9 * len(scored)
    assert score_quality(docs, fit_quality_model(docs, labels.where("doc_id = -1"))).count() == docs.count()


def test_articles_inside_marked_elements_and_compound_names():
    """Comments and teasers written as articles, an advert that is never closed, and names of several words."""
    comments = "<section class='comments'><article>First!</article></section><aside><article>Teaser</article></aside>"
    assert main_text(f"<body><article><p>The article itself</p></article>{comments}</body>") == "The article itself"
    assert main_text("<body><div class='ad'>Buy<article><p>The article itself</p></article></body>") == "The article itself"
    kept = "<div class='search-results share-prices'>Prices fell</div><div class='share-buttons'>Post this</div>"
    assert main_text(f"<body><article><p>One</p>{kept}</article></body>") == "One Prices fell"


def test_clusters_decide_on_pages_without_articles():
    links = "".join(f"<li><a href=/{i}>{i}</a></li>" for i in range(12))
    body = "".join(f"<p>{'a long sentence of the story ' * 8}{i}.</p>" for i in range(5))
    found = main_text(f"<body><div><ul>{links}</ul></div><div>{body}</div><div><ul>{links}</ul></div></body>")
    assert found.startswith("a long sentence") and found.endswith("4.")


def test_last_documents_stay_in_the_last_shard(spark):
    """One tiny document after very large ones must not open a shard of its own."""
    rows = [(i, "x" * 2_000_000) for i in range(40)] + [(99, None)]
    shards = [r["shard"] for r in assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()]
    assert max(shards) == 39 and min(shards) == 0
