import random
from itertools import combinations

import xxhash

from enrichkit.llm import simhash
from enrichkit.operators.components import component_labels

SCHEMA = "doc_id long, text string, fingerprint string"


def by_definition(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in words).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), seed=42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_by_definition(rows):
    prints = [by_definition(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    ids = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    return sorted((d, f"{f:016x}", ids[g]) for (d, _), f, g in zip(rows, prints, group) if d is not None)


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É x", "Ab", "aB"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(rng.choice([1, 3, 4, 60]))) for i in range(60)]
    for i in range(60, 160):  # near copies of near copies
        copy = rows[rng.choice([3, i - 1, i - 1])][1].split(" ")
        copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((i, " ".join(copy)))
    long = text(30_000)
    return rows + [(200, None), (201, ""), (202, " \n\t"), (203, rows[5][1].upper()), (203, rows[5][1].upper()), (203, rows[7][1]), (204, long), (205, long + " end"), (None, "no id here")]


def test_components_are_those_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = simhash.near_copy_components(docs).selectExpr("doc_id", "lower(lpad(hex(fingerprint), 16, '0'))", "component_id").collect()
    assert sorted(map(tuple, (r for r in found if r["doc_id"] is not None))) == components_by_definition(rows)
    assert len(found) == len(rows)


def test_large_groups_are_split_without_losing_links(spark):
    rng = random.Random(1)
    near = {0}
    while len(near) < 300:
        near.add(rng.choice(sorted(near)) ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63))
    prints = spark.createDataFrame([(x,) for x in near], "fingerprint long")
    for rows in (7, 10_000):
        labels = component_labels(simhash.close_links(prints, group_rows=rows))
        assert {tuple(r) for r in labels.collect()} == {(x, 0) for x in near - {0}}


def test_longer_masks_for_more_rows_still_cover_every_close_pair():
    rng = random.Random(2)
    for rows in (10, 10**6, 10**10):
        masks = simhash.block_masks(rows)
        for _ in range(200):
            flipped = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(m & flipped == 0 for m in masks)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    left = simhash.drop_near_copies(docs)
    groups = {c for _, _, c in components_by_definition(rows)}
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect() if r["doc_id"] is not None) == sorted(groups)
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id * 7 % 200 AS a", "(id * 7 + 7) % 200 AS b").where("a <> 3")
    assert {r["label"] for r in component_labels(chain).collect()} == {0}
