import random
import re

from enrichkit.llm import contamination


def shingles(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_found_items_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("alpha beta gamma delta épée eta theta iota kappa lambda mu".split()) + str(rng.randrange(30))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(rng.choice([6, 12, 30, 50]))) for i in range(40)] + [(90, "two words"), (91, None), (92, "..."), (93, "two words")]
    docs = []
    for i in range(120):
        part = items[rng.randrange(40)][1].split(" ")
        for _ in range(rng.randrange(4)):
            part[rng.randrange(len(part))] = word()
        docs.append((i, f"{text(rng.choice([0, 5, 3000]))}, {', '.join(part).upper()}! {text(8)}", "x"))
    docs += [(200, None, "x"), (201, "", "x"), (202, "Two  words.", "x"), (203, "about two words here", "x"), (0, docs[0][1], "x"), (0, docs[1][1], None), (None, docs[2][1], None)]
    expected = set()
    for doc_id, text_, _ in docs:
        for item_id, item in items:
            own = shingles(item)
            held = set().union(*(shingles(text_, n) for n in range(1, 6)))
            if own and len(own & held) / len(own) >= 0.8:
                expected.add((doc_id, item_id))
    assert len(expected) > 60
    items_ = items
    frame, items = spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contamination.contained_items(frame, items).collect()} == expected

    clean = contamination.drop_contaminated(frame, items)
    assert clean.columns == frame.columns
    found = {(d, text_) for d, text_, _ in docs if any(own and len(own & shingles(text_)) / len(own) >= 0.8 for _, t in items_ if (own := shingles(t)))}
    assert {r["doc_id"] for r in clean.collect()} == {d for d, text_, _ in docs if (d, text_) not in found and d != 203}
    assert clean.where("doc_id = 202 OR doc_id IS NULL").count() == 0
    assert contamination.drop_contaminated(frame, items.limit(0)).count() == len(docs)
    assert contamination.contained_items(frame.limit(0), items).count() == 0


def test_no_python_runs(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    plan = contamination.contained_items(docs, items)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
