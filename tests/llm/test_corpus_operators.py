"""The corpus operators against plain versions of them, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerforge.llm import simhash, substrings
from ledgerforge.llm.bpe import ROWS_TOGETHER, SPLIT_PATTERN, bpe_decode, bpe_encode, read_ranks
from ledgerforge.llm.cuckoo import CuckooFilter
from ledgerforge.llm.exact import exact_duplicates
from ledgerforge.llm.language_model import FAR, count_words, score_texts, train, vocabulary
from ledgerforge.llm.lines import LineIndex, drop_repeated_lines
from ledgerforge.llm.neighbors import largest_products, top_of_block
from ledgerforge.llm.packing import best_two_fit, pack, token_pieces
from ledgerforge.llm.simhash import segment_keys, simhash_groups
from ledgerforge.llm.substrings import repeated_words
from ledgerforge.llm.toxicity import toxicity_scores
from ledgerforge.llm.url_lists import filter_urls
from ledgerforge.llm.words import word_names

WORDS = "river stone amber lantern quiet meadow copper thistle harbour willow ember frost".split()
SCHEMA = "doc_id long, text string, bucket string, rank int, row string"  # the last three clash with inner names


def made_up_texts(seed=3, count=60):
    """Texts with copies, shared lines and passages, odd white space, NULLs and one long text."""
    draw = random.Random(seed)

    def line(size):
        return " ".join(draw.choice(WORDS) + draw.choice(["", "", ",", "é", "7"]) for _ in range(size))

    shared = [line(14) for _ in range(4)]
    texts = ["\n".join(draw.choice([line(9), line(3), draw.choice(shared), "  " + shared[0].upper() + "\t"]) for _ in range(6)) for _ in range(count)]
    odd = [None, "", "", " ", "\n\n", "a", "a  b \n c", "漢字 かな " * 9, texts[0], texts[1] + " more", line(6000), "x" * 3000]
    return [*texts, *odd]


@pytest.fixture(scope="module")
def rows():
    return [(i, text) for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, text, "b", 1, "r") for i, text in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated_and_null(spark):
    """A row given twice, an id with two texts, and NULL ids."""
    text = "one line that is long enough\nshort"
    return spark.createDataFrame([(i, t, None, None, None) for i, t in [(1, text), (1, text), (1, "other"), (None, text), (None, None)]], SCHEMA)


def ranks(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_bpe_equals_public_tokenizer_and_decodes_back(docs, rows, nothing, repeated_and_null):
    file = ranks("byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as lines:
        public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines.read()), special_tokens={})
    found = {r.doc_id: r for r in bpe_decode(bpe_encode(docs, file), file).collect()}
    for i, text in rows:
        assert found[i].token_ids == public.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
    assert bpe_encode(nothing, file).count() == 0
    assert bpe_encode(repeated_and_null, file).count() == 5


def test_bpe_keeps_rows_and_ids_together_across_parts_of_a_batch(spark):
    file = ranks("byte_bpe_multi_50k.tiktoken")
    text = F.when(F.col("id") % 7 > 0, F.concat_ws(" ", F.lit("row"), "id"))
    docs = spark.range(0, 2 * ROWS_TOGETHER + 1, 1, 1).withColumn("text", text)
    found = bpe_decode(bpe_encode(docs, file), file).withColumn("decoded", F.col("decoded").cast("string"))
    assert found.count() == 2 * ROWS_TOGETHER + 1
    assert found.filter("decoded <> coalesce(text, '')").count() == 0


def test_pieces_have_the_tokenizers_ids_and_fill_sequences(docs, rows, nothing, repeated_and_null):
    file = ranks("byte_bpe_50k.tiktoken")
    public = Tokenizer.from_file(ranks("byte_bpe_50k.json"))
    found = pack(token_pieces(docs, file, capacity=256), capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in rows:
        ids = public.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 256 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:k]) for k in range(len(held))]
        assert sum(r.length for r in held) <= 256
    assert pack(token_pieces(nothing, file)).count() == 0
    assert token_pieces(repeated_and_null, file).count() == 5


def test_last_pipeline_stage_gives_sequences_that_hold_the_texts(spark, docs, rows, repeated_and_null):
    with open(ranks("byte_bpe_50k.tiktoken"), "rb") as lines:
        public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines.read()), special_tokens={})
    stage = dict(corpus_pipeline.STAGES)["packing"]
    pieces = defaultdict(dict)
    for row in stage(spark, docs, "").collect():
        assert len(row.token_ids) == sum(part.length for part in row.parts) <= 2048
        for part in row.parts:
            pieces[part.doc_id][part.start] = row.token_ids[part.offset : part.offset + part.length]
    assert any(len(own) > 1 for own in pieces.values())
    for i, text in rows:
        ids = [token for start in sorted(pieces[i]) for token in pieces[i][start]]
        assert ids[-1] == 0 and public.decode_bytes(ids[:-1]) == (text or "").encode()
    assert stage(spark, repeated_and_null, "").select(F.explode("parts")).count() == 5


def test_two_smaller_items_replace_the_last_one():
    bins, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)  # greedy alone: 6 + 3, then 2 + 2
    assert bins[0] == bins[2] == bins[3] != bins[1]
    lengths = np.random.default_rng(0).integers(1, 400, 3000)
    bins, offsets = best_two_fit(lengths, 1000)
    assert np.bincount(bins, lengths).max() <= 1000
    assert bins.max() + 1 <= math.ceil(lengths.sum() / 1000) + 1


@pytest.mark.parametrize("bucket", [F.xxhash64, lambda value: F.length(F.to_json(F.struct(value))) % 3])
def test_equal_texts_are_grouped_even_if_hashes_collide(docs, rows, nothing, repeated_and_null, bucket):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    found = {r.doc_id: r for r in exact_duplicates(docs, block_bytes=64, bucket=bucket).collect()}
    for i, text in rows:
        own, row = groups[text or ""], found[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), i == max(own))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_duplicates(nothing).count() == 0
    sizes = Counter((r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(repeated_and_null).collect())
    assert sizes == {(1, 1, 3): 2, (1, 1, 1): 1, (None, 1, 3): 1, (None, None, 1): 1}


def without_shared_lines(rows):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        out[i] = "\n".join(x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i)
    return out


def test_line_index_grows_and_shrinks_by_document(docs, rows, nothing, repeated_and_null):
    whole = without_shared_lines(rows)
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == whole
    index = LineIndex.empty(docs, 4).add(docs.filter("doc_id % 3 = 0")).add(docs.filter("doc_id % 3 > 0"))
    assert {r.doc_id: r.text for r in index.without_repeats(docs).collect()} == whole
    less = index.remove(docs.filter("doc_id % 5 = 0").select("doc_id"))
    rest = docs.filter("doc_id % 5 > 0")
    assert {r.doc_id: r.text for r in less.without_repeats(rest).collect()} == without_shared_lines([r for r in rows if r[0] % 5])
    assert drop_repeated_lines(nothing).count() == 0
    found = Counter((r.doc_id, r.text) for r in drop_repeated_lines(repeated_and_null).collect())
    text = "one line that is long enough\nshort"
    assert found == {(1, text): 2, (1, "other"): 1, (None, "short"): 1, (None, ""): 1}


def test_line_index_forgets_only_what_is_removed(spark):
    """Thousands of made-up lines, among them many whose tags meet in one filter."""
    draw = random.Random(8)
    rows = [(i, "\n".join(f"made-up line {draw.randrange(60_000)}" for _ in range(150))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    index = LineIndex.empty(docs, 1).add(docs.filter("doc_id < 200")).add(docs.filter("doc_id BETWEEN 200 AND 299"))
    index = index.remove(docs.filter("doc_id < 150").select("doc_id"))
    filters = {row.addition: CuckooFilter.from_bytes(row.cells) for row in index.filters.collect()}
    held = index.held.select("line", "addition").distinct().toPandas()
    assert set(held["addition"]) == {0, 1}
    for addition, lines in held.groupby("addition")["line"]:
        assert filters[addition].holds(np.frombuffer(b"".join(lines), "<i8")[::2]).all()
        assert np.count_nonzero(filters[addition].cells) == len(lines)

    index = index.add(docs.filter("doc_id >= 300"))
    assert index.counts.count() == index.counts.select("line").distinct().count()
    left = docs.filter("doc_id >= 150")
    assert {r.doc_id: r.text for r in index.without_repeats(left).collect()} == without_shared_lines(rows[150:])


def test_cuckoo_filter_holds_what_was_added_until_removed():
    digests = np.random.default_rng(5).integers(-(2**63), 2**63 - 1, 20_000)
    held = CuckooFilter.from_bytes(CuckooFilter.of(digests[:10_000]).to_bytes())
    assert held.holds(digests[:10_000]).all()
    assert held.holds(digests[10_000:]).mean() < 0.002
    held.remove(digests[:5_000])
    assert held.holds(digests[5_000:10_000]).all() and held.holds(digests[:5_000]).mean() < 0.002


@pytest.mark.parametrize("window,anchor", [(5, 3), (12, 4)])
def test_passages_that_occur_twice_are_cut(docs, rows, nothing, repeated_and_null, window, anchor):
    seen = Counter(tuple(words(t)[j : j + window]) for _, t in rows for j in range(len(words(t)) - window + 1))
    found = {r.doc_id: r for r in repeated_words(docs, window, anchor).collect()}
    for i, text in rows:
        own = words(text)
        cut = {k for j in range(len(own) - window + 1) if seen[tuple(own[j : j + window])] > 1 for k in range(j, j + window)}
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(cut))
        assert found[i].kept_text == " ".join(x for k, x in enumerate(own) if k not in cut)
    assert repeated_words(nothing).count() == 0
    assert repeated_words(repeated_and_null, 5, 3).filter("n_removed = 7").count() == 3


def test_different_passages_with_one_hash_stay(spark, docs, rows, monkeypatch):
    one, two = "a", "b"
    for _ in range(11):  # Two long words, made up so that sums of powers modulo 2**64 can't tell them apart.
        one, two = one + two, two + one
    assert word_names(one.encode()) == word_names(two.encode())
    start = " ".join(f"w{i}" for i in range(34))
    pair = spark.createDataFrame([(1, f"{start} {one}"), (2, f"{start} {two}")], "doc_id long, text string")
    assert [r.n_removed for r in repeated_words(pair).collect()] == [0, 0]
    expected = sorted(map(tuple, repeated_words(docs, 5, 3).select("doc_id", "n_removed", "kept_text").collect()))
    monkeypatch.setattr(substrings, "word_names", lambda text: word_names(text) % np.uint64(2))
    found = repeated_words(docs, 5, 3).select("doc_id", "n_removed", "kept_text")
    assert sorted(map(tuple, found.collect())) == expected


def test_nearby_fingerprints_share_a_key():
    draw = random.Random(2)
    prints = np.array([draw.getrandbits(64) for _ in range(3000)], np.uint64)
    flips = np.array([sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for _ in prints], np.uint64)
    one, two = (set(zip(*(part.tolist() for part in segment_keys(each.view(np.int64))))) for each in (prints, prints ^ flips))
    assert {row for row, _ in one & two} == set(range(3000))


@pytest.mark.parametrize("together", [1024, 4])
def test_linked_fingerprints_form_groups(spark, nothing, repeated_and_null, monkeypatch, together):
    monkeypatch.setattr(simhash, "COMPARED_TOGETHER", together)
    draw = random.Random(8)
    base = [[draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(150)] for _ in range(12)]
    texts = [" ".join(w if draw.random() > 0.004 else "new" for w in draw.choice(base)) for _ in range(120)] + [None, "", " ", "One two"]

    def bits(text):
        own = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[j : j + 4]).encode(), 42) for j in range(max(1, len(own) - 3))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, other in enumerate(prints) if (mine ^ other).bit_count() <= 4) for mine in prints]
    found = simhash_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert simhash_groups(nothing).count() == 0
    assert simhash_groups(repeated_and_null).count() == 5


def test_largest_products_equal_a_full_comparison(spark):
    draw = np.random.default_rng(4)
    vectors = np.rint(draw.normal(size=(700, 5)) * draw.exponential(40, size=(700, 1))).astype(int)
    vectors[::9], vectors[3] = vectors[0], 0
    ids = np.arange(700)

    def best(i):
        scores = vectors @ vectors[i]
        return [(int(ids[j]), int(scores[j])) for j in np.lexsort((ids, -scores)) if j != i][:5]

    row, found, scores = top_of_block(vectors[::7], ids[::7], vectors, ids, 5)
    assert [[(int(a), int(b)) for a, b in zip(found[row == k], scores[row == k])] for k in range(100)] == [best(i) for i in ids[::7]]
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)] + [(None, [1] * 5), (9000, None), (9001, [1])], "vec_id long, vector array<long>")
    rows = largest_products(table.filter("vec_id % 50 = 0"), table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in rows] == [(i, k + 1, *x) for i in range(0, 700, 50) for k, x in enumerate(best(i))]
    assert largest_products(table.limit(0), table).count() == 0


def test_language_model_beats_word_counts_on_unseen_texts(spark, nothing, repeated_and_null):
    draw = random.Random(6)
    kinds = [[a + b for a in "kmr" for b in ("ao", "eo", "iu")], [a + b for a in "tzv" for b in ("as", "en", "ir")]]
    texts = [" ".join(draw.choice(draw.choice(kinds[i % 2:][:1])) for _ in range(80)) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None), (401, "NEVER kao")], "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id") % 4 > 0).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in [*t.split(), ""])
    counts.update([""])  # document 401 is learned from, 400 is not
    counts.update(["never", "kao"])
    total, kinds_seen = sum(counts.values()), len(counts)
    for row in found:
        own = [*words((([*texts, None, "never kao"])[row.doc_id])), ""]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds_seen + 1))) for w in own)
        assert (row.n_tokens, row.train_tokens) == (len(own), total) and row.base_score == pytest.approx(base)
    unseen = [r for r in found if not r.learned and r.n_tokens > 1]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 10 * len(unseen)
    assert score_texts(nothing, F.lit(True)).count() == 0
    assert score_texts(repeated_and_null, F.lit(False)).count() == 5


def test_language_model_does_not_depend_on_how_texts_are_split(spark):
    draw = random.Random(4)
    rows = []
    for i in range(600):  # each word calls for one of two others
        at, text = draw.randrange(40), []
        for _ in range(60):
            text.append(f"w{at}")
            at = (at * 7 + draw.choice([1, 2])) % 40
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    means = []
    for parts in (1, 64):
        found = score_texts(docs.repartitionByRange(parts, "doc_id"), F.col("doc_id") % 5 > 0).filter("NOT learned")
        means.append(found.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first())
    assert abs(means[0][0] - means[1][0]) < 0.05
    assert means[0][0] > means[0][1] + 0.3 and abs(means[0][1] - means[1][1]) < 1e-9


def test_language_model_tells_less_frequent_words_apart(spark):
    """Two words that begin alike and are equally frequent, each among words of its own; 200 words are more frequent."""
    draw = random.Random(7)
    others = [f"{a}{b}{c}" for a in "bdfgl" for b in "aeiou" for c in "mnprstvw"]
    rare = ["kaone", "katwo"]

    def text(kind, word):
        found = draw.choices(others[kind::2], k=200)
        return " ".join([*found[:100], word, *found[100:]])

    texts = [text(i % 2, rare[i % 2]) for i in range(800)]
    counts = Counter(word for each in texts for word in each.split())
    assert counts["kaone"] == counts["katwo"] < min(counts[word] for word in others)
    unseen = [text(i % 2, rare[i % 2]) for i in range(20)]
    swapped = [each.replace("kaone", "?").replace("katwo", "kaone").replace("?", "katwo") for each in unseen]
    docs = spark.createDataFrame([*enumerate(texts), *((-1, each) for each in unseen), *((-2, each) for each in swapped)], "doc_id long, text string")
    scores = score_texts(docs, F.col("doc_id") >= 0).groupBy("doc_id").agg(F.avg("score")).filter("doc_id < 0")
    scores = dict(scores.collect())
    assert scores[-1] > scores[-2] + 0.1


def test_language_model_gives_all_symbols_a_sum_of_one(spark, docs):
    counts = count_words(docs)
    known = vocabulary(counts)
    weights, symbols = train(docs, known), np.arange(len(known.shares))
    before = np.tile(symbols[:FAR], (len(symbols), 1))
    assert len(known.class_starts) > 3
    assert sum(10 ** weights.log_shares(np.append(row, symbol))[0] for row, symbol in zip(before, symbols)) == pytest.approx(1, abs=1e-4)


def test_toxicity_finds_held_out_insults(spark, nothing, repeated_and_null):
    draw = random.Random(7)
    texts = []
    for i in range(900):  # made-up texts: every fifth holds insults
        own = [draw.choice(WORDS) for _ in range(40)]
        if i % 5 == 0:
            for _ in range(3):
                own[draw.randrange(40)] = draw.choice(["moron", "Scum", "trash!"])
        texts.append((i, " ".join(own)))
    docs = spark.createDataFrame([*texts, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity_scores(docs, labels, F.col("doc_id") % 3 > 0).collect()}
    held_out = [i for i in range(900) if i % 3 == 0]
    assert sum((found[i] >= 0.5) == (i % 5 == 0) for i in held_out) >= 0.97 * len(held_out)
    assert len(found) == 901 and all(0 <= score <= 1 for score in found.values())
    assert toxicity_scores(nothing, labels, F.lit(True)).count() == 0
    assert {r.toxicity for r in toxicity_scores(repeated_and_null, labels.limit(0), F.lit(True)).collect()} == {0.0}


def test_short_words_mark_toxic_texts(spark):
    """Texts made up for the test; the only telling word has three letters."""
    texts = [f"{WORDS[i % 12]} {WORDS[i % 7]} " + ("you zog" if i % 2 else "you are") for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    found = toxicity_scores(docs, labels, F.col("doc_id") < 300).filter("doc_id >= 300").collect()
    assert all((row.toxicity >= 0.5) == bool(row.doc_id % 2) for row in found)


def test_hosts_are_found_in_urls_as_crawled(spark):
    """URLs made up with characters that strict URI rules forbid."""
    entries = spark.createDataFrame(
        [("spam", domain, "add", "2026-01-01") for domain in ("bad.example", "bücher.example", "xn--mnchen-3ya.example")],
        "list_name string, domain string, action string, dated_at string",
    )
    listed = [
        "http://bad.example/a b", "http://bad.example/a|b", "http://bad.example/{x}", 'http://bad.example/"x"', "http://bad.example/100%",
        "http://my_shop.bad.example/", "http://é.bad.example/", "http://me:p@ss@BAD.example.:8080/x", "http://bad.example?q=a@b.example",
        " http://bad.example#x", "http:\\\\bad.example\\x", "http://b%61d.example/", "//bad.example/x", "ftp://bad.example/[x]",
        "http://BÜCHER.example/", "http://xn--bcher-kva.example/x", "http://münchen.example/a b", "http://bad.example:/",
    ]
    free = ["http://ok.example/http://bad.example/", "http://bad.example@ok.example/", "http://ok.example/?u=//bad.example", "bad.example", "file:///bad.example/x",
            "mailto:me@bad.example", "http://[::1]:80/a b", "http://", "http://a..b|c/", "http://%zz/", "http://é..é/"]
    captures = spark.createDataFrame([(url, "2026-01-02") for url in listed + free], "url string, fetched_at string")
    assert {r.url for r in filter_urls(captures, entries).filter("blocked").collect()} == set(listed)


def test_urls_meet_the_lists_of_their_day(spark):
    entries = spark.createDataFrame(
        [("spam", "bad.example", "add", "2026-01-10"), ("spam", "bad.example", "remove", "2026-02-01"),
         ("spam", "Bad.example.", "add", "2026-03-01"), ("adult", "a.bad.example", "add", "2026-01-20"),
         ("spam", None, "add", "2026-01-01"), ("spam", "ok.example", "maybe", "2026-01-01")],
        "list_name string, domain string, action string, dated_at string",
    )
    cases = [
        ("http://bad.example/x", "2026-01-09", []), ("http://bad.example/x", "2026-01-10", ["spam"]),
        ("https://A.bad.example:80/", "2026-01-25", ["adult", "spam"]), ("https://a.bad.example/", "2026-02-01", ["adult"]),
        ("https://b.a.bad.example/", "2026-03-05", ["adult", "spam"]), ("http://notbad.example/", "2026-01-15", []),
        ("http://ok.example/", "2026-01-15", []), (None, "2026-01-15", []), ("no url", "2026-01-15", []),
        ("http://bad.example/x", None, []), ("http://bad.example/x", "2026-01-10", ["spam"]),
    ]
    captures = spark.createDataFrame([(i, url, at, "h") for i, (url, at, _) in enumerate(cases)], "id int, url string, fetched_at string, host string")
    found = {r.id: (r.lists, r.blocked) for r in filter_urls(captures, entries).collect()}
    assert found == {i: (lists, bool(lists)) for i, (_, _, lists) in enumerate(cases)}
    assert filter_urls(captures, entries.limit(0)).filter("blocked").count() == 0
