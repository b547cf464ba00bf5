"""Text operators on small collections, against plain Python versions and exact round trips.

All texts, labels and markup here are made up for the tests.
"""

import collections
import functools
import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tendero.llm import byte_pairs, language, toxicity
from tendero.llm.fingerprints import fingerprint_texts, likeness, sample_terms
from tendero.llm.mixture import mix_sources, repeat_to_mix, slot_of, source_targets
from tendero.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tendero.llm.rendered_text import render_html, render_pages
from tendero.llm.repeated_lines import LineIndex

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def words(seed, n, pool=400):
    r = random.Random(seed)
    return [f"w{r.randrange(pool)}" for _ in range(n)]


def collection():
    rows = [(i, " ".join(words(i, 40 + i)), "en", f"s{i % 3}", 1) for i in range(12)]
    base = words(99, 200, 10_000)
    for i in range(30):
        copy = list(base)
        for k in random.Random(i).sample(range(200), i % 12):
            copy[k] = f"x{i}-{k}"
        rows.append((100 + i, " ".join(copy), None, None, None))
    rows += [(200, rows[0][1].upper(), "en", "s0", 1), (201, None, None, None, None), (202, "", "", "", 0),
             (203, " \n\t", "en", "s1", 3), (204, "one", "en", "s1", 3), (205, "ONE", "en", "s1", 3)]
    return rows


def shingles(text, size):
    w = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
    k = min(size, len(w))
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if k else set()


def plain_groups(rows, size):
    sets = {r[0]: shingles(r[1], size) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rows = collection()
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS), shingle=size).collect()
    assert {r[0]: (r[1], r[2], r[3]) for r in got} == plain_groups(rows, size)


def test_near_duplicates_keep_columns_and_take_empty_tables(spark):
    docs = spark.createDataFrame(collection(), DOCS).withColumn("node", F.lit(1)).withColumn("id", F.lit("x"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, v in plain_groups(collection(), 5).items() if v[2]}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_stays_of_near_duplicates_without_or_with_repeated_ids(spark):
    a, b, c, d = (" ".join(words(i, 50, 10_000)) for i in range(4))
    rows = [(1, a), (1, a), (1, b), (2, a), (3, c), (3, d), (4, d), (None, b), (None, c + " more"), (None, "x y"),
            (None, "x y"), (None, "z"), (None, None), (None, None), (5, ""), (5, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, a), (1, b), (3, c), (3, d), (None, "x y"), (None, "z"), (None, None), (None, None), (5, ""), (5, "")], key=str)


def plain_clean(docs):
    low = {i: i + 32 for i in range(65, 91)}
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(low)
    held = {}
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                held.setdefault(key(line), set()).add(i)
    gone = lambda i, line: len(held.get(key(line), ())) >= 3 and max(held[key(line)]) != i
    return {i: "\n".join(x for x in (t or "").split("\n") if not gone(i, x)) for i, t in docs.items()}


def test_repeated_lines_go_and_come_back_after_removal(spark, tmp_path):
    shared = "This line stands in many documents"
    docs = {i: f"own line number {i} of this text\n  {shared if i % 2 else shared.upper()}\nshort" for i in range(6)}
    docs |= {6: None, 7: "", 8: f"{shared}\n{shared}\r"}
    frame = lambda d: spark.createDataFrame(list(d.items()), "doc_id long, text string")
    index = LineIndex(spark, str(tmp_path / "lines"), shards=4)
    index.add(frame({i: docs[i] for i in range(2)}))
    assert all(r.n_dropped == 0 for r in index.clean(frame(docs)).collect())
    index = LineIndex(spark, str(tmp_path / "lines"))                   # opened again
    assert (index.changes, index.shards) == (1, 4)
    index.add(frame({i: docs[i] for i in range(2, 9)}))
    assert {r.doc_id: r.text for r in index.clean(frame(docs)).collect()} == plain_clean(docs)
    index.remove(frame({i: docs[i] for i in (0, 1, 2, 3, 8)}))
    left = {i: docs[i] for i in (4, 5, 6, 7)}
    assert {r.doc_id: r.text for r in index.clean(frame(left)).collect()} == plain_clean(left)


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame(
        [(i, " ".join(words(i, 1 + i % 50)), "en", [None, "a", "b", "c"][min(3, i % 7)], 1) for i in range(3000)], DOCS)
    rows = mix_sources(docs).collect()
    for source in (None, "a", "b", "c"):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 50
        assert own[0].target <= 2 * own[0].source_size
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    assert sorted(rows, key=str) == sorted(mix_sources(docs.repartition(5)).collect(), key=str)
    assert repeat_to_mix(docs).count() == sum(r.copies for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_repeats_rows_without_or_with_repeated_ids(spark):
    rows = [(None if i % 3 else i // 6, " ".join(words(i // 2, 5 + i % 2)), "ab"[i % 2], i) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row long")
    mixed = mix_sources(docs, row_col="whole").collect()
    assert sorted(r.whole.row for r in mixed) == list(range(600))
    taken = repeat_to_mix(docs)
    assert taken.columns == docs.columns
    got = collections.Counter(r.row for r in taken.collect())
    for source in "ab":
        target = next(r.target for r in mixed if r.source == source)
        assert abs(sum(n * len(rows[i][1].split()) for i, n in got.items() if rows[i][2] == source) - target) <= 3
    assert set(got.values()) <= {1, 2}


def test_targets_share_what_small_sources_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 900), ("c", 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    # 3000 words: "a" stops at 200, "c" at 0; "b" (weight 1) and null (3) share 2800, null stops at 1800.
    assert got == {"a": 200, "b": 1000, None: 1800, "c": 0}


def test_fingerprints_estimate_weighted_similarity(spark):
    a = {f"t{i}": 1.0 + i % 5 for i in range(60)}
    b = {f"t{i}": 1.0 + i % 3 for i in range(20, 90)}
    rows = [(name, word, w) for name, terms in (("a", a), ("b", b)) for word, w in terms.items()]
    terms = spark.createDataFrame(rows, "k string, word string, weight double").withColumn("term", F.xxhash64("word"))
    prints = sample_terms(terms, ["k"], samples=200)
    pair = prints.where("k = 'a'").select(F.col("fingerprint").alias("x")).crossJoin(
        prints.where("k = 'b'").select(F.col("fingerprint").alias("y")))
    near = pair.select(likeness(F.col("x"), F.col("y"), 200)).first()[0]
    both = set(a) | set(b)
    true = sum(min(a.get(t, 0), b.get(t, 0)) for t in both) / sum(max(a.get(t, 0), b.get(t, 0)) for t in both)
    assert abs(near - true) < 0.12


def test_equal_texts_have_equal_fingerprints(spark):
    docs = spark.createDataFrame([(1, "a b b"), (2, "a b b"), (3, None), (4, ""), (5, "c")], "i int, text string")
    got = {r.i: r.fingerprint for r in fingerprint_texts(docs, ["i"]).collect()}
    assert got[1] == got[2] != got[5] and got[3] == got[4] and len(got) == 5


def test_byte_pairs_equal_tiktoken(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_pairs.read_ranks(path)
    known = tiktoken.Encoding("t", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(3)
    texts = ["".join(r.choice(chars) for _ in range(r.choice([0, 3, 50, 3000])))
             for chars in ("ab", "aeiouts", " \n\t.'s", "é漢🙂a²_ ", "0123 -=") for _ in range(12)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "i int, text string")
    for row in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_toxicity_learns_insults_and_leaves_clean_texts(spark):
    insult = ["dolt", "oafish", "nitwits"]
    text = lambda i: " ".join(words(i, 60, 300) + ([insult[i % 3]] if i % 5 == 0 else []))
    docs = spark.createDataFrame([(i, text(i)) for i in range(1500)] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(1, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    held = [r for r in scored if 1000 <= r.doc_id < 5000]
    assert np.mean([(r.toxicity >= 0.7) == (r.doc_id % 5 == 0) for r in held]) > 0.98
    assert all(r.toxicity < 0.7 for r in scored if r.doc_id >= 5000)


def test_toxicity_learns_a_pair_whose_members_tell_nothing(spark):
    """Made-up rule: a text is toxic if it has both marked words or none of them."""
    text = lambda i: " ".join(words(i, 40, 300) + ["oafs"] * (i % 2) + ["strangers"] * (i // 2 % 2))
    rows = [(i, text(i), int(i % 2 == i // 2 % 2)) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 1200").select("doc_id", F.col("label").alias("toxic")))
    held = toxicity.score_toxicity(docs.where("doc_id >= 1200"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.label == 1) for r in held]) > 0.95


def test_ordinary_words_are_encoded_by_joining(monkeypatch):
    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    merged, merge = [], pairs._merge
    monkeypatch.setattr(pairs, "_merge", lambda data: merged.append(data) or merge(data))
    assert pairs._tree(b" undeniable") == merge(b" undeniable")
    assert len(merged[0]) <= byte_pairs.LEAF and len(merged) > 4


def test_long_pieces_count(spark):
    pieces, longest = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert longest == 16 and len(pieces) > 31_000
    model = language.train(["x", "y"], pieces, longest, ["responsibility", "abc"], np.array([[9., 0], [1, 9]]))
    assert np.searchsorted(pieces, language._hash("▁responsibility")) < len(pieces)
    assert model.word_scores(["responsibility"]).argmax() == 0


def test_slots_of_the_mix_stay_even_for_poor_texts(spark):
    for quality in (0.05, 0.3, 1.0):
        keys = spark.range(20_000).select(slot_of(-F.ln(F.rand(1)) / quality).alias("slot"))
        assert keys.groupBy("slot").count().agg(F.max("count")).first()[0] < 60


def test_better_texts_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("s").alias("source"),
                                    F.when(F.col("id") % 2 == 0, 0.9).otherwise(0.1).alias("quality"))
    taken = mix_sources(docs, quality=F.col("quality")).groupBy(F.col("doc_id") % 2).agg(F.sum("copies")).collect()
    good, poor = (n for _, n in sorted(taken))
    assert good + poor == 6000 and good > 3600


def test_word_scores_sum_all_cuts():
    pieces = np.unique(np.array([language._hash(p) for p in ("▁", "▁a", "a", "b", "ab", "▁ab", "ba")], np.uint64))
    chance = np.zeros((len(pieces) + 2, 1))
    value = {"▁": .2, "▁a": .1, "a": .15, "b": .25, "ab": .1, "▁ab": .05, "ba": .15}
    for piece, p in value.items():
        chance[np.searchsorted(pieces, language._hash(piece)), 0] = p
    model = language.LanguageModel(["x"], pieces, chance, longest=3)

    @functools.cache
    def total(text):
        return 1.0 if not text else sum(p * total(text[len(k):]) for k, p in value.items() if text.startswith(k))

    for word in ("a", "ab", "abab", "ba" * 30):
        assert np.isclose(model.word_scores([word])[0, 0], np.log(total("▁" + word)))


def test_languages_are_told_apart(spark):
    say = {"en": "the of and with that this from", "de": "der und nicht mit auch einer sich", "fr": "les dans une pour avec est"}
    rows = [(i, " ".join(random.Random(i).choices(say[k].split(), k=20)), k) for i, k in enumerate(list(say) * 30)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in language.tell_languages(docs, model).collect():
        assert r.lang_pred == ("und" if r.doc_id >= 900 else r.lang)


def test_languages_without_spaces_are_learned(spark):
    say = {"ja": "これ は 私 の 本 です 日本 から 来た", "th": "ผม ไป ที่ บ้าน และ กิน ข้าว ครับ", "en": "the of and with that this"}
    rows = [(i, "".join(random.Random(i).choices(say[k].split(), k=90)), k) for i, k in enumerate(list(say) * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(r.lang_pred == r.lang for r in language.tell_languages(docs, model).collect())


def test_pages_are_laid_out_as_text(spark):
    html = ("<head><title>T</title><body><h1>Head</h1>a <b>b</b>\n c<p>one<p>two<br>three<ul><li>x<li>y</ul>"
            "<table><tr><th>Name<th>Qty<tr><td>Pear<td>3</table><div hidden>no</div><script>var t='</p>'</script>end")
    text = "Head\n\na b c\n\none\n\ntwo\nthree\n\n- x\n- y\n\nName  Qty\nPear  3\n\nend"
    pages = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in render_pages(pages).collect()} == {1: text, 2: "", 3: ""}
    assert render_html("<div>" * 20_000 + "deep") == "deep"


@pytest.mark.parametrize("html, text", [
    ("<table><form><tr><td>a<td>b<tr><td>c<td>d</form></table>e", "a  b\nc  d\n\ne"),
    ("<table><tr><form><td>a<td>b</form></table>", "a  b"),
    ("<div><table><tr><td>a</div><td>b<tr><td>c<td>d</table></div>e", "a  b\nc  d\ne"),
    ("<section><table></section><div><tr><td>a<tr><td>b</table></section>c", "a\nb\nc"),
    ("<table><caption>t<tr><td>a</table>", "t\na"),
    ("<div><tr><td>a<td>b</tr></div>c", "a  b\nc"),
    ("<pre><tr><td>a<td>b</pre>c", "a  b\n\nc"),
    ("<table><template><tr><td>no</template><tr><td>a</table>", "a"),
    ("<table><tr><td>a<table><tr><td>b</div></table>c<td>d</table>", "a  d\n\nb\n\nc"),
])
def test_rows_show_wherever_they_stand(html, text):
    assert render_html(html) == text
