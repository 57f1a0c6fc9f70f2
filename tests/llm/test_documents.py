"""The operators on small made-up documents, odd ones included, against plain Python."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import exact_dedup, mixing, near_dedup, nearest, private_data, repeated_text, secrets, token_counts, toxicity
from folio.llm.packing import tokenizer_path
from folio.session import materialize, read_table
from tests.conftest import tables

LONG = " ".join(f"word{i}" for i in range(3000))
SENTENCE = "This very sentence with many words stands in more than one text."
TEXTS = [None, "", " ", "one", "ONE", "one ", LONG, LONG + " more", LONG.upper(), "É", "é", SENTENCE, f"Before it. {SENTENCE}\nAfter it.", "x" * 70, "x" * 71, "x" * 70]


@pytest.fixture()
def docs(spark):
    """Odd texts, the last row repeated, and columns named like the operators' own."""
    rows = [(i, t, None if i % 3 else f"s{i % 2}", i, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, source string, key long, _range long")


def test_equal_texts(docs):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    found = {r.doc_id: r for r in exact_dedup.find_copies(docs).collect()}
    ids = [*range(len(TEXTS)), len(TEXTS) - 1]
    for i, text in enumerate(TEXTS):
        same = [j for j in ids if lower(TEXTS[j]) == lower(text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len({lower(t) for t in TEXTS})
    assert exact_dedup.find_copies(docs.where("false")).count() == 0


def test_near_copies_match_all_pairs(spark, docs):
    sets = {}
    sample = read_table(spark, tables("sf0.001"), "documents").select(F.col("doc_id") + 1000, "text")
    mixed = docs.select("doc_id", "text").union(sample)
    for i, text in mixed.collect():
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        before = dict(component)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if component == before:
            break
    found = near_dedup.find_near_copies(mixed).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert near_dedup.drop_near_copies(docs).columns == docs.columns
    assert near_dedup.find_near_copies(docs.where("false")).count() == 0


def test_crowded_node_links_chains(spark):
    """Sets that only a chain of links joins are one group, and a lone one stays out."""
    tokens = [np.arange(i, i + 100, dtype=np.uint64) for i in (0, 10, 20, 30, 500)]
    sets = spark.createDataFrame([(i, t.tobytes()) for i, t in enumerate(tokens)], "id long, tokens binary")
    members = spark.createDataFrame([(i, 1, i) for i in range(5)], "id long, node long, component long")
    links = near_dedup._links_in_crowds(members, sets)
    assert {r.component for r in near_dedup.connected_components(links).collect()} == {0} and links.count() == 3


def test_repeated_sentences_go_and_offsets_stay(docs):
    found = {r.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    assert found[11].text == SENTENCE and SENTENCE not in found[12].text and "Before it." in found[12].text
    for i, text in enumerate(TEXTS):
        assert found[i].text == "".join((text or "")[a:b] for a, b in found[i].kept)
        spans = sorted([*found[i].kept, *found[i].removed])
        assert [a for a, _ in spans] == [0, *(b for _, b in spans)][:len(spans)]
    assert repeated_text.remove_repeats(docs.where("false")).count() == 0


def test_secrets_match_plain_patterns(docs, spark):
    # Made-up credentials.
    made_up = [(100, 'é password = "abcdefghijkl" token=secret: abcdefghijklmnop'), (101, "AKIAABCDEFGHIJKLMN 0123456789abcdef AKIASHORT")]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs.select("doc_id", "text").union(spark.createDataFrame(made_up, "doc_id long, text string"))).collect()}
    assert found[100] == [("assign", 2, 26)] and found[101] == [("access", 0, 18), ("hex", 19, 35)]
    assert all(not found[i] for i in range(len(TEXTS)))


def test_token_counts_match_a_search_without_trie(docs):
    model = tokenizer_path("piece_bpe_32k.model")
    vocabulary = token_counts.unigram_vocabulary(model)
    unknown = token_counts.WordTrie(vocabulary).unknown

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[s][0] + vocabulary[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in vocabulary]
            best.append(max([*options, (best[-1][0] + size * unknown, best[-1][1] - size)] if word[end - 1] not in vocabulary else options))
        return -best[-1][1]

    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        assert found[i] == (len(words), sum(count("▁" + w) for w in words))


def test_mix_keeps_every_source_within_a_block(spark, docs):
    rows = [(i, "x" * 100, "big" if i % 10 else f"small{i % 3}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"big": 0.5, "small0": 0.3, "small1": 0.1, "small2": 0.1}
    mix = mixing.mix_sources(table, weights, block_chars=500, period=100).select("doc_id", "source", "mix_slot").toPandas()
    assert set(mix.doc_id) == set(range(3000))
    order = mix.drop_duplicates("mix_slot").sort_values("mix_slot")
    assert order.mix_slot.tolist() == list(range(len(order)))
    for source, weight in weights.items():
        so_far = (order.source == source).cumsum().to_numpy()
        assert np.abs(so_far - weight * np.arange(1, len(order) + 1)).max() < 1
    odd = mixing.mix_sources(docs)
    assert odd.columns[:len(docs.columns)] == docs.columns and {r.doc_id for r in odd.collect()} == set(range(len(TEXTS)))
    assert odd.where("_range != doc_id").count() == 0 and mixing.mix_sources(docs.where("false")).count() == 0


def test_mix_keeps_the_weights_of_thousands_of_sources(spark):
    """One source has a third of the text, 3,000 small ones have the rest."""
    table = spark.range(9000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 100).alias("text"),
                                     F.when(F.col("id") < 3000, "big").otherwise(F.concat(F.lit("small"), F.col("id") % 3000)).alias("source"))
    mix = mixing.mix_sources(table, block_chars=500).select("doc_id", "source", "mix_slot").toPandas()
    big = 3000**0.9 / (3000**0.9 + 3000 * 2**0.9)
    assert set(mix.doc_id) == set(range(9000)) and abs((mix.source == "big").mean() - big) < 0.01
    assert len(mix) < 1.02 * 3000 / big
    stretches = (mix.source == "big").groupby(mix.mix_slot // 1000).mean()
    assert len(stretches) > 2 and (stretches.iloc[:-1] - big).abs().max() < 0.02
    small = mix[mix.source != "big"].groupby("source").size()
    assert small.max() - small.min() <= 2


def test_small_sources_stay_out_of_the_schedule(spark):
    """However many there are, they stay rows of their own."""
    weighted = spark.range(5000).select(F.concat(F.lit("=s"), "id").alias("_source"), F.lit(100).cast("long").alias("_total"),
                                        F.when(F.col("id") == 0, 5000.0).otherwise(1.0).alias("_weight"))
    sources, slots = mixing._plan(weighted, block_chars=10, period=100)
    owners = {r["_owner"]: r["count"] for r in slots.groupBy("_owner").count().collect()}
    assert sources.count() == 5000 and owners == {"=s0": 50, mixing.SHARED: 50}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(400, 6)) * 20)
    x[50:90] = x[50]  # ties
    rows = [*((i, v.tolist()) for i, v in enumerate(x)), (3, x[3].tolist()), (900, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id % 10 = 0"), pivots=7).toPandas()
    for q, own in found.sort_values("rank").groupby("query_id"):
        scores = x @ x[q]
        expected = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        assert list(zip(-own.score, own.vec_id)) == expected
    assert found.query_id.nunique() == 40 and nearest.nearest_vectors(table.where("false"), table).count() == 0


def test_surrogates_are_distinct_and_consistent(spark, docs):
    # Made-up people and numbers.
    texts = ["Mail anna.k@site.org or call +1 (415) 555-0199.", "anna.k@site.org again, and Anna Keller with Иван Петров.", "4111111111111111 from 10.0.0.7, id 123-45-6789"]
    made_up = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").union(docs.select("doc_id", "text"))
    found = {r.doc_id: r for r in private_data.replace_private_data(made_up, "k").collect()}
    mail = re.search(r"\S+@\S+", found[100].text)[0]
    assert mail != "anna.k@site.org" and mail in found[101].text and [found[i].n_replaced for i in (100, 101, 102)] == [2, 3, 3]
    given = {name: who for who, names in private_data.GIVEN_NAMES.items() for name in names}
    people = re.search(r"and (\w+) \w+ with (\w+) \w+\.$", found[101].text)
    assert given[people[1]] == ("latin", "f") and given[people[2]] == ("cyrillic", "m")
    assert re.fullmatch(r"4\d{15} from [\d.]+, id \d{3}-\d\d-\d{4}", found[102].text)
    assert all(found[i].text == t for i, t in enumerate(TEXTS))
    many = spark.range(20000).select(F.format_string("123-45-%04d", F.col("id") % 10000).alias("value"))
    drawn = private_data.draw_surrogates(many, "k").toPandas()
    assert drawn.surrogate.is_unique and len(drawn) == 10000 and not set(drawn.surrogate) & set(drawn.value)


def test_toxicity_on_held_out_documents(spark, docs):
    found = toxicity.run_score_toxicity(spark, tables("sf0.1"))
    judged = found.where("held_out").join(read_table(spark, tables("sf0.1"), "labels"), "doc_id").toPandas()
    # A few labels are noise: 4 of these 97 toxic documents hold nothing but filler.
    assert (judged.predicted == judged.toxic).mean() > 0.98 and judged.predicted[judged.toxic == 1].mean() > 0.9
    lexicon = toxicity.Lexicon({" idiot ": 5.0}, {" idiot proof ": -5.0}, threshold=1.0)
    said = spark.createDataFrame([(1, "You 1d1оt"), (2, "It is idiot proof"), (3, None)], "doc_id long, text string")
    assert [r.toxicity > 0.5 for r in toxicity.score_toxicity(said, lexicon).orderBy("doc_id").collect()] == [True, False, False]
    assert toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))).where("toxicity >= 0.5").count() == 0


def test_near_copy_search_stores_signatures_once(spark, monkeypatch):
    """Signatures are most of what the search stores; groups of sets are kept without them."""
    stored = []
    monkeypatch.setattr(near_dedup, "materialize", lambda df, name: stored.append(df.columns) or materialize(df, name))
    # Made-up texts: two near copies and another one.
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words, "end"])), (3, "something else altogether in here")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.find_near_copies(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert sum("signature" in columns for columns in stored) == 1
