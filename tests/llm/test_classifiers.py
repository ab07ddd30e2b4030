import random

from enrichkit.llm import language, quality

#: Made-up sentences; each language has its own usual words.
WORDS = {
    "en": "the and that with this from have they which would there their about other many then them these some her time".split(),
    "pt": "não uma para com que dos mais como mas foi ele das seu sua quando muito nos já está também pelo".split(),
    "fi": "että hän mutta niin kun minä ovat sitten vain tämä myös joka kanssa olla sinä koska hänen kuin nyt mitä".split(),
}
ODD = [(900, None), (901, ""), (902, "12 -- 34 !!"), (903, "the " * 50_000)]


def sentences(seed, n):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.choice([8, 40]))), lang) for i, lang in enumerate(rng.choices(list(WORDS), k=n))]


def test_languages_of_texts_not_learned_from(spark):
    labelled = spark.createDataFrame([*sentences(1, 300), (990, "xx", None), (991, None, "fi")], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(labelled, docs_per_language=50)
    fresh = sentences(2, 200)
    docs = spark.createDataFrame([*fresh, *((*r, None) for r in ODD)], "doc_id long, text string, language string")
    found = {r["doc_id"]: r["l"] for r in language.with_language(docs, profiles, "l").collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in fresh) >= 196
    assert [tuple(found[i]) for i in (900, 901, 902)] == [("und", 0.0)] * 3 and found[903]["lang_pred"] == "en"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    left = language.keep_identified(docs, profiles)
    assert left.columns == docs.columns and left.count() == len(fresh) + 1
    assert language.keep_identified(docs.limit(0), profiles).count() == 0
    nothing = language.learn_profiles(labelled.limit(0))
    assert language.keep_identified(docs, nothing).count() == len(fresh) + 1
    assert {r["l"]["lang_pred"] for r in language.with_language(docs, nothing, "l").collect()} == {"und"}


def test_out_of_place_distance():
    order = lambda text: language.most_frequent(*language.gram_counts(text), 5)
    profiles = language.Profiles({"a": order("aaab"), "b": order("bbbc")}, grams=5)
    text = order("ab")
    moved = {k: sum(abs(i - list(p).index(g)) if g in p else 5 for i, g in enumerate(text)) for k, p in (("a", order("aaab")), ("b", order("bbbc")))}
    assert profiles.predict("ab") == ("a", 1 - moved["a"] / 25) and moved["a"] < moved["b"]


def test_quality_of_texts_not_learned_from(spark):
    texts = sentences(3, 600)
    rows = [(i, t if i % 3 else " *** ".join(t.split(" ")), "x") for i, t, _ in texts] + [(*r, "x") for r in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = [(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None), (3, 0), (10_000, 1)]
    weights = quality.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), shard_docs=130)
    scores = {r["doc_id"]: r["s"] for r in quality.with_quality(docs, weights, "s").collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)) >= 196
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]
    assert quality.with_quality(docs.limit(0), weights).count() == 0
    unlearned = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in quality.with_quality(docs, unlearned).collect()} == {0.5}
