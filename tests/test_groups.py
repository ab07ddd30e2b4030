"""Spelling variants and linked requests against all-pairs comparisons of small rows made up for the test."""

import json
import random
import re
import unicodedata
from collections import Counter

from enrichkit.operators.product_names import canonical_names
from enrichkit.plans.claims import link_requests


def groups_of(nodes, linked):
    """Each node with the set of nodes it reaches over ``linked`` pairs."""
    group = {n: {n} for n in nodes}
    for a in nodes:
        for b in nodes:
            if group[a] is not group[b] and linked(a, b):
                joined = group[a] | group[b]
                group.update(dict.fromkeys(joined, joined))
    return group


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name):
    return re.sub(r"\s+", " ", "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)))


def variants(a, b):
    a, b = plain(a), plain(b)
    return re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", b) and edits(a, b) <= max(len(a), len(b)) // 5


def test_variants_are_those_of_all_pairs(spark):
    draw = random.Random(4)
    names = {"cafeteira elétrica", "cafeteira eletrica", "cafeteira  eletrica", "monitor 24", "monitor 27", "a", "b", "ab", "é", "e", "aaaa", "aaaaa", "aaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaaaaaaaaaa", "🎧 fone", "🎸 fone"}
    while len(names) < 260:
        name = list(draw.choice(sorted(names)) if draw.random() < 0.7 else "".join(draw.choices("abco 12", k=draw.randrange(1, 26))))
        for _ in range(draw.randrange(5)):
            at = draw.randrange(len(name) + 1)
            name[at : at + draw.randrange(2)] = draw.choice(["", "a", "b", "ç", "o"])
        if "".join(name).strip():
            names.add("".join(name).strip())
    counts = {name: draw.randrange(1, 4) for name in names}
    found = canonical_names(spark.createDataFrame(list(counts.items()), "name string, documents long")).collect()
    groups = groups_of(sorted(names), variants)
    assert 20 < len({id(g) for g in groups.values()}) < 240
    assert {r["name"]: tuple(r)[1:] for r in found} == {
        name: (counts[name], min(group, key=lambda n: (-counts[n], n.encode())), len(group)) for name, group in groups.items()
    }
    assert len(found) == len(names)


def test_no_names(spark):
    assert canonical_names(spark.createDataFrame([], "name string, documents long")).count() == 0


def test_requests_are_linked_over_any_number_of_steps(spark):
    draw = random.Random(6)
    texts = {d: draw.choice([None, "", f"text {draw.randrange(25)}", f"text {d}", f"text {d}"]) for d in range(60)}
    buyers = {d: [f"{draw.randrange(40):011d}" for _ in range(draw.randrange(3))] for d in range(60)}
    requests = [(i, draw.choice([None, *range(0, 70, 2)])) for i in range(50)]
    answers = [(d, d, "m", json.dumps([{"cpf": f"{c[:3]}.{c[3:6]}.{c[6:9]}-{c[9:]}"} for c in buyers[d]])) for d in buyers]
    found = link_requests(
        spark.createDataFrame(requests, "request_id long, doc_id long"),
        spark.createDataFrame(list(texts.items()), "doc_id long, document string"),
        spark.createDataFrame(answers, "reply_id long, doc_id long, model string, answer string").selectExpr("*", "timestamp'2024-01-01' AS answered_at"),
    ).collect()

    of = {r: d for r, d in requests if d is not None}
    read = lambda d: set(buyers.get(d, [])) if texts.get(d) else set()
    same = lambda a, b: of[a] == of[b] or texts.get(of[a]) and texts.get(of[a]) == texts.get(of[b]) or read(of[a]) & read(of[b])
    groups = groups_of(sorted(of), same)
    assert {r["request_id"]: tuple(r)[1:] for r in found} == {r: (min(g), len(g), len({of[x] for x in g})) for r, g in groups.items()}
    assert len(found) == len(of) and max(Counter(map(id, groups.values())).values()) > 3
