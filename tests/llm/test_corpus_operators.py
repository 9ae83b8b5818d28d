"""Operators on small corpora made up here, compared with plain Python versions of what they compute."""

from __future__ import annotations

import os
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import decontamination, language, licences, near_dedup, page_text, perplexity, pieces, repetition, sharding, urls

random.seed(3)
VOCABULARY = ["".join(random.choices("abcdefgh", k=5)) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=words))


BASE = prose(120).split()
#: Made-up texts: a copy, an edited copy, odd ones, and a repeated row.
TEXTS = [
    (1, " ".join(BASE)),
    (2, " ".join(BASE).upper()),
    (3, " ".join([*BASE[:60], "changed", *BASE[61:]])),
    (4, prose(120)),
    (5, None),
    (6, ""),
    (7, " \n\t "),
    (8, "two words"),
    (9, "Two  words"),
    (10, "... 123 ..."),
    (11, prose(30) + "\n" + "line with words\n" * 3),
    (12, "x" * 200_000),
    (12, "x" * 200_000),
    (None, prose(50)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names the operators use themselves."""
    extra = [F.lit("z").alias(c) for c in ("id", "node", "size", "words", "item")]
    return spark.createDataFrame(TEXTS, "doc_id long, text string").select("*", *extra)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def shingles(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else Counter()


def test_near_duplicates_equal_all_pairs(docs, nothing):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    sets = {i: set(shingles(t)) for i, t in TEXTS}
    for i, own in sets.items():
        assert found[i].n_shingles == len(own)
        linked = [j for j, other in sets.items() if own and other and 100 * len(own & other) >= 75 * len(own | other)]
        assert found[i].component_id == min((j for j in linked if j is not None), default=i)
    assert [i for i in found if found[i].kept] == [i for i in found if found[i].component_id == i]
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_large_family_of_edited_copies(spark):
    made, texts = random.Random(2), []
    for _ in range(400):
        words = [f"w{i}" for i in range(200)]
        for at in made.sample(range(200), made.randint(1, 10)):
            words[at] = f"new{made.randrange(10**6)}"
        texts.append(" ".join(words))
    sets, group = [set(shingles(t)) for t in texts], list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(own & sets[j]) >= 75 * len(own | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table, every_pair=True).collect()} == dict(enumerate(group))
    joined = len(texts) - near_dedup.near_duplicates(table).filter("kept").count()
    assert joined >= 0.99 * (len(texts) - len(set(group)))


def test_links_that_no_bucket_shows_are_found(spark):
    """Three made-up pairs of exactly 75 % that have no bucket in common, among texts that share their common words."""
    pairs = [[f"w{i}x{k}" for k in range(8)] for i in (12054, 14848, 24054)]
    sets = [near_dedup.shingle_sets(near_dedup.find_words(pa.array([" ".join(p), " ".join(p[:7])]))) for p in pairs]
    assert not any((near_dedup.buckets(a) == near_dedup.buckets(b)).any() for a, b in sets)
    texts = [" ".join(p[:n]) for p in pairs for n in (8, 7)] + [f"one line that all of these have and then text{i} more{i}" for i in range(30)]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 if i < 6 else i for i in range(len(texts))}


def test_texts_of_a_family_are_not_compared_twice(spark, monkeypatch):
    """A made-up text shares 74 % with each of 12 near copies: their family has settled that it stays alone."""
    words, compared = [f"w{i}" for i in range(200)], []
    texts = [" ".join([*words, f"end{i}"]) for i in range(12)] + [" ".join([*words[:172], *(f"x{i}" for i in range(29))])]
    compare = near_dedup.compare
    monkeypatch.setattr(near_dedup, "COMMON_SAMPLE", 1 << 30)
    monkeypatch.setattr(near_dedup, "compare", lambda pairs, sets: compared.append(pairs.count()) or compare(pairs, sets))
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {**dict.fromkeys(range(12), 0), 12: 12}
    assert sum(compared) == 0


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 2_000])
def test_chain_of_shifted_copies_is_one_group(spark, monkeypatch, block):
    """Each text is like the next two only, so every link between neighbours counts; by the smaller block, the family fills many."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    words = [f"w{i}" for i in range(1400)]
    texts = [(i, " ".join(words[10 * i : 10 * i + 200])) for i in range(120)]
    found = near_dedup.near_duplicates(spark.createDataFrame([*texts, (500, "another text")], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {**{i: 0 for i, _ in texts}, 500: 500}


def test_star_pairs_do_not_grow_with_the_square(spark):
    members = spark.range(4000).select(F.col("id").cast("string").cast("binary").alias("node"), (F.col("id") % 2).alias("bucket"), F.lit(9).alias("size"))
    nothing = members.limit(0).select("node", F.col("node").alias("component"))
    unseen = members.limit(0).select("node", F.lit(0.0).alias("missed"))
    assert near_dedup.star_pairs(near_dedup.placed_members(members, nothing, unseen), 0).count() == 2 * 1999


def test_repeats_equal_window_counts():
    for _ in range(50):
        words = np.random.default_rng(random.randrange(9999)).integers(0, 4, 60)
        seen = Counter(tuple(words[i : i + 8]) for i in range(53))
        covered = {j for i in range(53) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        longest = max((n for n in range(8, 60) if max(Counter(tuple(words[i : i + n]) for i in range(61 - n)).values()) > 1), default=0)
        assert repetition.repeats(words) == (len(covered), longest)


def test_repetition_rules(docs, nothing):
    found = {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}
    assert (found[11].n_words, found[11].n_dup_lines, found[11].kept) == (39, 2, True)
    assert found[5].n_words == found[6].n_words == 0 and found[5].base_failed and not found[12].kept
    assert repetition.repetition_rules(nothing).count() == 0


def test_forward_backward_equals_plain_recursion():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(40, 3)), rng.normal(size=(3, 3))
    forward, backward = language.forward_backward(scores, np.isin(np.arange(40), [0, 25]), moves)
    chance = forward * backward / (forward * backward).sum(axis=1, keepdims=True)
    for part in (slice(0, 25), slice(25, 40)):
        e = np.exp(scores[part])
        a, b = [e[0]], [np.ones(3)]
        for x in e[1:]:
            a.append(a[-1] @ np.exp(moves) * x)
        for x in e[:0:-1]:
            b.insert(0, np.exp(moves) @ (x * b[0]))
        both = np.array(a) * np.array(b)
        assert np.allclose(chance[part], both / both.sum(axis=1, keepdims=True))


def test_languages_on_held_out_documents(spark, sf001, docs, nothing):
    tables = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang is not null")
    model = language.train(tables.filter("doc_id % 4 != 0"))
    held = language.identify(tables.filter("doc_id % 4 = 0"), model).join(tables, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert found[5] == found[6] == found[10] == ("und", 0.0)
    assert language.identify(nothing, language.train(nothing.withColumn("lang", F.lit("en")))).count() == 0


def test_shards_are_even_and_gapless_when_one_text_prevails(spark, docs, nothing):
    same = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "copy " * 20).otherwise(F.repeat(F.lit("t"), F.col("id").cast("int") % 200)).alias("text"))
    rows = sharding.shard(same, id_column="id").toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 2 * 201
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert sharding.shard(docs).count() == len(TEXTS) and sharding.shard(nothing).count() == 0


def test_equal_texts_share_a_shard(spark):
    texts = [(i, f"copy {i // 7} " * (i // 7 % 9 + 1)) for i in range(14_000)] + [(20_000 + i, "hot text") for i in range(8000)]
    rows = sharding.shard(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.03 * sizes.min()
    shards = rows[rows.doc_id < 20_000].groupby(rows.doc_id // 7)["shard"].nunique()
    assert len(shards) == 2000 and shards.max() == 1
    assert rows[rows.doc_id >= 20_000].shard.nunique() > 1


def test_benchmark_passages(spark, docs, nothing):
    item = prose(40).split()
    # One changed word leaves 31 of 41 shingles in common.
    close = [*item[:20], "other", *item[21:]]
    more = spark.createDataFrame([(20, prose(50) + " " + " ".join(item) + " " + prose(9)), (21, " ".join(close)), (22, " ".join(item[:15]) + prose(30))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, ""), (4, "TWO words")], "item_id long, text string")
    found = decontamination.find_passages(docs.select("doc_id", "text").union(more), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(20, 1), (21, 1), (8, 4), (9, 4)}
    assert next(r for r in found if r.doc_id == 20).first_word == 50
    assert decontamination.find_passages(nothing, items).count() == 0


def test_licences(spark, docs, nothing):
    known = licences.known_licences(spark)
    text = known.filter("licence = 'MIT' and not notice").first().text
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + text.upper()), (2, text + " more"), (3, "Words\nReleased under the MIT licence")]
    found = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert found == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"])}
    assert licences.find_licences(docs, known).count() == 13 and licences.find_licences(nothing, known).count() == 0


def test_pieces_equal_the_library_and_restore_the_text(spark, docs, nothing):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    odd = [(50, "Hello  wörld\n\tok ①"), (51, "aaaaaaaaaa------     x "), *[r for r in TEXTS if r[0] != 12]]
    encoded = pieces.encode_texts(spark.createDataFrame(odd, "doc_id long, text string"), path)
    for r in encoded.collect():
        text = dict(odd)[r.doc_id]
        assert (r.pieces, r.restored) == ((None, None) if text is None else (library.encode(text), True))
    assert {r.doc_id: r.text for r in pieces.decode_texts(encoded, path).collect()} == dict(odd)
    assert pieces.encode_texts(nothing, path).count() == 0


def test_workers_forget_encoded_parts(spark, docs):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    assert pieces.encode_texts(docs, path).agg(F.sum("n_pieces")).first()[0] > 0

    with open(path, "rb") as file:
        model = file.read()

    def remembered(batches):
        for _ in batches:
            cached = pieces.transducer.cache_info().currsize
            machine = pieces.transducer(model)
            yield pa.RecordBatch.from_arrays([pa.array([cached]), pa.array([len(machine.known) + len(machine.borders)])], ["cached", "parts"])

    found = spark.range(0, 64, 1, 64).mapInArrow(remembered, "cached long, parts long").agg(F.sum("cached"), F.sum("parts")).first()
    assert found[0] > 0 and found[1] == 0


def test_models_of_piece_probabilities_are_refused():
    """Their best path is another one, so the ids would be wrong."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    assert pieces.Transducer(model).encode("a word")
    changed = model.replace(b"\x15" + struct.pack("<f", -101), b"\x15" + struct.pack("<f", -101.5), 1)
    with pytest.raises(ValueError, match="probabilities"):
        pieces.Transducer(changed)


def test_url_rules_and_trees(spark):
    rules = [urls.Rule("org", "/", "allow"), urls.Rule("example.org", "/es/", "block")]
    made = [(i, f"http://h{i}.example.org/{'es' if i % 2 else 'en'}/{i}") for i in range(60)]
    made += [(100, None), (101, "no host"), (102, "HTTP://Sub.ORG?x=/es/"), (103, "http://notexample.org/es/1"), (104, "http://a.net/es/5")]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(made, "page_id long, url string"), rules).collect()}
    assert (found[1].rule, found[1].verdict, found[2].rule) == ("example.org/es/", "block", "org/")
    assert (found[100].host, found[101].host, found[102].host, found[102].path, found[102].rule) == ("", "", "sub.org", "", None)
    assert found[103].rule == "org/" and {r.verdict for r in found.values()} == {"allow", "block"}
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_scores_prefer_texts_like_the_chosen(spark, docs, nothing):
    rows = [(i, " ".join(random.choices(VOCABULARY[:30] if i % 2 else VOCABULARY[30:60], k=80))) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in perplexity.score(table, table.filter("doc_id % 2 = 1 and doc_id < 60")).collect()}
    assert min(found[i] for i in range(61, 80, 2)) > max(found[i] for i in range(60, 80, 2))
    assert {r.doc_id for r in perplexity.score(docs, docs).filter("score is null").collect()} == {5, 6, 7}
    assert perplexity.score(nothing, docs).count() == 0


def test_scores_equal_plain_counts(spark):
    texts = {i: prose(60).split() for i in range(40)}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in perplexity.score(table, table.filter("doc_id < 15")).collect()}
    size = len({w for t in texts.values() for w in t})
    for i, text in texts.items():
        for model, loss in ((range(15), found[i].target_loss), (range(40), found[i].background_loss)):
            others = [texts[j] for j in model if j != i]
            single, both = Counter(w for t in others for w in t), Counter(p for t in others for p in zip(t, t[1:]))
            bits = 0.0
            for before, word in zip([None, *text], text):
                alone = (single[word] + 0.1) / (60 * len(others) + 0.1 * size)
                bits -= np.log2(0.7 * (both[before, word] / single[before] if single[before] else alone) + 0.3 * alone)
            assert np.isclose(loss, bits / 60)


def test_page_text_cuts_what_a_site_repeats(spark):
    page = "<title>t</title><nav>menu</nav><div class=slogan>Always the same</div><div class=body><p>Story &amp; {0}<br>goes <b>o</b>n<p>End {0}</div><div id=comments>no</div><form>f</form><p>last{0} <a hr"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(40)] + [(90, None, None), (91, "http://b.org/", page.format(1))]
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[7][0] == "Story & 7 goes on\n\nEnd 7\n\nlast7" and found[90] == ("", 0)
    assert found[91][0].startswith("Always the same\n\nStory")
    assert page_text.main_text("<header>x</header><article><h1>A</h1><p>b</p><div class='ad'>c</div></article><p>d</p>") == "A\n\nb"


def test_page_text_keeps_articles_that_a_site_repeats(spark):
    page = "<div class=top>Top {0}</div><div class=wrap><article><h1>{1}</h1><section><p>Part of {1}</section></article></div>"
    rows = [(i, "http://a.org/", page.format(chr(97 + i), "Same" if i < 57 else f"Own {i}")) for i in range(60)]
    # Few pages have the list, and all of them are copies of one article.
    rows += [(100 + i, "http://a.org/", f"<p>{i}</p><article><p>Recipe<div class=list><ul><li>Salt</ul></div></article>") for i in range(12)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Same\n\nPart of Same" and found[58] == "Own 58\n\nPart of Own 58" and found[105] == "Recipe\n\nSalt"
    assert page_text.main_text(page.format(1, "A"), frozenset(["/div.wrap", "/div.wrap/article./section."])) == "A\n\nPart of A"
    # Copies of one article do not outvote the others on what stands beside them.
    seen = [("b.org", f"<div class=lead>{'Same' if i < 200 else i}</div><article>{'Same' if i < 200 else i}</article><i>{i}</i>") for i in range(215)]
    assert page_text.unimportant_branches(spark.createDataFrame(seen, "host string, html string")).count() == 0
