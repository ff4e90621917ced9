"""The corpus operators against plain versions, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import brute
import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeflow.llm import chat_format, queries
from gaugeflow.llm.dom import Page
from gaugeflow.llm.jaccard_join import near_duplicates
from gaugeflow.llm.mixing import mix_sources, mixing_plan
from gaugeflow.llm import overlap_search
from gaugeflow.llm.overlap_search import link_sets
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.quality import judge_quality
from gaugeflow.llm.sharding import shard_of, shuffle_into_shards, write_shards
from gaugeflow.llm.substring_dedup import remove_repeated_passages
from gaugeflow.llm.token_counts import WORD_START, LongestMatch, count_tokens
from gaugeflow.llm.vector_search import top_inner_products

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n))
    base, shared = say(90), say(60)
    near = base.split()
    near[40] = "changed"
    return [None, "", " \n\t ", "one", "one", "two words", base, base, base.upper(), " ".join(near), say(70) + "\n" + shared,
            shared + " " + say(80), say(20_000), "é ü " * 30, "a " * 200]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 == 0 else f"s{i % 3}", None, "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, width, percent):
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, width, percent).collect()}
    assert got == brute.components(list(enumerate(_texts())), width, percent)


def test_link_sets_in_crowded_lists():
    rng = np.random.default_rng(1)
    base = rng.choice(10_000, 120, replace=False)
    sets = [np.unique(np.concatenate([base[rng.random(120) > 0.06], rng.choice(10_000, 4)])).astype(np.int64) for _ in range(700)]
    root = link_sets(sets, 80)
    for a in range(0, 700, 35):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                assert root[a] == root[b]


@pytest.mark.parametrize("long", [2, 100])
def test_link_sets_with_long_lists(monkeypatch, long):
    """Near copies on both sides of the limit, with most lists looked up or merged late."""
    monkeypatch.setattr(overlap_search, "_LONG", long)
    monkeypatch.setattr(overlap_search, "_CHECKED", 5)
    rng = np.random.default_rng(2)
    base = np.arange(100)
    sets = [np.union1d(rng.choice(base, 100 - int(cut), False), 1000 * i + np.arange(cut)) for i, cut in enumerate(rng.integers(4, 16, 250), 1)]
    root = link_sets(sets, 80)
    expected = list(range(250))
    for a in range(250):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and expected[a] != expected[b]:
                old, new = expected[a], expected[b]
                expected = [new if x == old else x for x in expected]
    same = lambda labels: {tuple(i for i, x in enumerate(labels) if x == y) for y in labels}
    assert same(root.tolist()) == same(expected) and 1 < len(set(expected)) < 250


@pytest.mark.parametrize("width", [1, 2, 35, 50])
def test_repeated_passages(docs, width):
    got = {r.doc_id: brute.words(r.text) for r in remove_repeated_passages(docs, width).collect()}
    assert got == brute.without_repeats(list(enumerate(_texts())), width)


def test_packing_holds_every_token_once(docs):
    path = queries.vocabulary("byte_bpe_50k.tiktoken")
    pieces = pack_documents(docs, path, length=64).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(queries.vocabulary("byte_bpe_50k.json"))
    for i, text in enumerate(_texts()):
        ids = b"".join(pieces[pieces.doc_id == i].ids)
        assert np.frombuffer(ids, np.uint32).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    # The vocabulary's own end mark, quoted in a text made up for the test, is one id.
    text = "end  <|endoftext|> of<|endoftext|>"
    quoted = pack_documents(docs.sparkSession.createDataFrame([(1, text)], "doc_id long, text string"), path).first()
    assert np.frombuffer(quoted.ids, np.uint32).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum().tolist()[:-1]]
        assert part.length.sum() <= 64


def test_shards_hold_every_record_in_a_repeatable_order(docs):
    first, again = (shuffle_into_shards(docs, 4, bucket_bytes=2000).toPandas() for _ in range(2))
    assert sorted(first.doc_id) == list(range(len(_texts())))
    assert dict(zip(first.doc_id, zip(first.shard, first.slot))) == dict(zip(again.doc_id, zip(again.shard, again.slot)))
    for _, part in first.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))


def test_written_shards_read_back(docs, tmp_path):
    """Extra columns keep their values, names that clash with working columns included."""
    extra = docs.withColumns({name: F.col("doc_id") for name in ("_order", "_bucket", "_First", "n")})
    written = write_shards(shuffle_into_shards(extra, 4, bucket_bytes=2000), str(tmp_path / "shards")).toPandas()
    plain = shuffle_into_shards(docs, 4, bucket_bytes=2000).toPandas().sort_values("doc_id")
    written = written.sort_values("doc_id")
    assert written.text.tolist() == [t for t in _texts()] and written.shard.tolist() == plain.shard.tolist()
    assert all((written[name] == written.doc_id).all() for name in ("_order", "_bucket", "_First", "n"))
    for _, part in written.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    empty = write_shards(shuffle_into_shards(docs.limit(0), 4), str(tmp_path / "none"))
    assert empty.count() == 0


def test_one_more_shard_only_takes_rows(spark):
    ids = spark.range(20_000).select("id", *[shard_of("id", n).alias(f"of_{n}") for n in (7, 8)]).toPandas()
    moved = ids[ids.of_7 != ids.of_8]
    assert (moved.of_8 == 7).all() and 2_200 < len(moved) < 2_800
    assert ids.of_7.value_counts().between(2_600, 3_100).all()


def test_mix_meets_targets(docs):
    plan = mixing_plan(docs).toPandas()
    assert abs(plan.drop_duplicates("source").target.sum() - 1.5 * plan["size"].sum()) < 1
    assert (plan.target <= 2 * plan.source_size).all() and (plan.copies <= 2).all()
    assert mix_sources(docs).count() == plan.copies.sum()


def test_quality_counts(docs):
    got = judge_quality(docs, queries.vocabulary("piece_bpe_32k.model")).toPandas().set_index("doc_id")
    for i, text in enumerate(_texts()):
        words = brute.words(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + s for k, w in enumerate(windows) if windows.count(w) > 1 for s in range(3)} if len(words) < 999 else None
        assert got.n_words[i] == len(words) and got.word_chars[i] == sum(map(len, words))
        assert again is None or got.n_repeat_words[i] == len(again)
    assert not got.kept[14] and not got.kept[0]


def test_quality_bands_keep_good_texts(spark, sf_small):
    judged = queries.document_quality(spark, sf_small).filter("not base_failed")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    share = F.avg(F.col("kept").cast("int")).alias("share")
    kept = {r.quality: r.share for r in judged.join(labels, "doc_id").groupBy("quality").agg(share).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.5


#: Ordinary prose of 50 to 70 words, written for the tests.
SHORT_PROSE = (
    "You may copy the work and give copies to others, as long as you keep this notice with the work and say where you "
    "changed it. If you give the work to others, you must give them the same rights that you have, and you must tell "
    "them that they have these rights. You may ask for a fee for the copies.",
    "The function reads the file and returns the lines of the file as a list. If the file is not there, the function "
    "returns an empty list. If you want the lines of the file without the line ends, set the second argument of the "
    "function to true. The file is closed when the function returns, and it is not changed.",
)


def test_quality_keeps_short_prose(spark):
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(SHORT_PROSE)], "doc_id long, text string, lang string")
    judged = judge_quality(rows, queries.vocabulary("piece_bpe_32k.model")).collect()
    assert all(50 <= r.n_words < 70 and r.piece_entropy < 5.5 and r.kept for r in judged), judged


def test_quality_without_a_language(spark, sf_small):
    """Noise is found by script alone, and clean texts stay, also those in languages without a band."""
    path = queries.vocabulary("piece_bpe_32k.model")
    unnamed = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    judged = judge_quality(unnamed, path).filter("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.5
    texts = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem "
        "i powinni postępować wobec innych w duchu braterstwa. Każdy człowiek ma prawo do życia, wolności i bezpieczeństwa swej "
        "osoby. Nie wolno nikogo czynić niewolnikiem ani nakładać na nikogo służebności; niewolnictwo jest zakazane. Wszyscy są równi wobec prawa i mają prawo do jednakowej ochrony prawnej.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны "
        "поступать в отношении друг друга в духе братства. Каждый человек имеет право на жизнь, на свободу и на личную "
        "неприкосновенность. Никто не должен содержаться в рабстве или в подневольном состоянии; рабство запрещается. "
        "Все люди равны перед законом и имеют право на равную защиту закона.",
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και "
        "συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης. Κάθε άτομο έχει δικαίωμα στη ζωή, την "
        "ελευθερία και την προσωπική του ασφάλεια. Κανείς δεν επιτρέπεται να ζει υπό καθεστώς δουλείας. Όλοι είναι "
        "ίσοι απέναντι στον νόμο και έχουν δικαίωμα σε ίση προστασία του νόμου, χωρίς καμία διάκριση.",
    ]
    rows = spark.createDataFrame([(i, t, (None, "xx")[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert all(r.n_words >= 50 and r.kept for r in judge_quality(rows, path).collect())


def test_greedy_counts(docs):
    pieces = ["▁", "▁a", "ab", "abc", "b", "c", "cd", "▁abcx", "bcde", "d"]
    matcher, rng = LongestMatch(pieces), random.Random(3)
    for _ in range(3000):
        word = WORD_START + "".join(rng.choices("abcdexé", k=rng.randint(0, 9)))
        at = count = 0
        while at < len(word):
            match = max((p for p in pieces if word.startswith(p, at)), key=len, default="")
            count += 1 if match else len(word[at].encode())
            at += len(match) or 1
        assert matcher.count(word) == count, word
    assert count_tokens(docs, queries.vocabulary("piece_bpe_32k.model")).filter("n_tokens = 0").count() == 3


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = [(r.query_id, r.vec_id, r.score) for r in top_inner_products(rows, rows.filter("vec_id < 20"), 7).orderBy("query_id", "rank").collect()]
    scores = vectors @ vectors.T
    want = [(q, int(i), int(scores[q, i])) for q in range(20) for i in [i for i in np.argsort(-scores[q], kind="stable") if i != q][:7]]
    assert got == want


def test_conversations_survive_formatting():
    turns = [("user", "<|end|> <\\|says|> \n"), ("assistant", "<|turn|>user<|says|>"), ("assistant", ""), ("", " é<"), ("assistant", "\n\n|> ok ")]
    found = chat_format.encode_conversation(turns, queries.vocabulary("byte_bpe_50k.json"))
    assert chat_format.parse(found.text) == turns
    assert chat_format.learned_text(found.text, found.starts, found.ends, found.mask) == "".join(t for r, t in turns if r == "assistant")


SAYING = "The harbour was quiet that morning, and only two boats had come in. "
LINES = [SAYING.strip(), (SAYING * 3).strip(), (SAYING * 52).strip()]
PLAIN_PAGES = {
    f"<body><ul class=menu><li><a href=x>Home</a><li><a href=y>News</a></ul><div><p>{LINES[1]}</p><p>{LINES[0]}</p></div><footer>Copyright 2024</footer>": [1, 0],
    f"<body><p>{LINES[0]}</p><p>{LINES[1]}</p>": [0, 1],
    f"<body><nav><a href=x>Home</a> <a href=y>News</a></nav>{LINES[2]}<footer>Imprint</footer>": [2],
    f"<p>{LINES[0]}</p>": [0],
    LINES[0]: [0],
    f"<body><div id=wrap><div class=top><a href=x>Home</a></div><div><p>{LINES[1]}</p></div><div class=footer>Imprint</div></div>": [1],
    f"<nav><a href=x>Home</a></nav><article><p>{LINES[1]}</p><figure><img src=a><figcaption>{LINES[0]}</figcaption></figure><p>{LINES[1]}</p></article>": [1, 0, 1],
    "<body><nav><a href=x>Home</a> <a href=y>News</a></nav><footer>Imprint</footer>": [],
}


def test_equal_rows_and_nulls_in_passage_removal(spark):
    """Many copies of one row cost no more than other rows; rows that differ in their nulls alone are told apart."""
    passage = " ".join(f"w{i}" for i in range(80))
    rows = [(1, passage, None), (1, None, passage)] + [(2, passage, "x")] * 3000
    cut = remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string, note string"), 50).collect()
    assert len(cut) == 3002 and {(r.doc_id, r.text, r.n_removed) for r in cut} == {(1, "", 80), (1, None, 0), (2, "", 80)}


def test_text_outside_blocks_is_an_element_to_score():
    page = Page("<title>T</title>Some <b>loose</b> text.<div>More.</div>")
    assert [(page.tags[node], text) for node, text, _ in page.blocks] == [("p", "Some loose text."), ("div", "More.")]
    assert all(node for node, _, _ in page.blocks)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_on_an_empty_table(spark, docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, docs.filter("doc_id < 0"), os.devnull).count() == 0


def test_pipeline_runs_on_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, null ids and one id with two texts; the texts are made up."""
    rng = random.Random(8)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(5))
    texts = [(1, a), (2, b), (2, b), (2, b), (None, c), (None, c), (3, a), (3, d), (None, a), (None, None), (4, e), (None, e)]
    rows = [(i, t, "en", "s", n, "x", "y") for (i, t), n in zip(texts, [7] * 5 + [8] + [7] * 6)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, os.devnull)
    want = [(1, a), (2, b), (None, c), (3, d), (None, None), (4, e)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, os.devnull)
    assert sorted(((r.doc_id, r.text) for r in cut.collect()), key=str) == sorted(want, key=str)
