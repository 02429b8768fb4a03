"""The filter audit against a plain loop over documents, orders and steps."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from cinerank.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, part string, n long"
LABELS = "doc_id long, quality int, toxic int, mask int"


def failures(doc_id, text, first):
    tokens = WORD.findall(text)
    return {
        "A": len(tokens) < 100,
        "B": 100 * len(set(tokens)) < 80 * len(tokens),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id != first[text],
    }


def plain_audit(documents, labels):
    first = {}
    for doc_id, text, *_ in documents:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    sums, marks = {}, {d: (q == 1, t == 1) for d, q, t, _ in labels}
    for doc_id, text, lang, *_ in documents:
        fails = failures(doc_id, text or "", first)
        good, toxic = marks.get(doc_id, (False, False))
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = sums.setdefault((lang or "", "".join(order), step), Counter())
                removed = fails[name] and not gone
                row["kept"] += not gone and not removed
                row["removed"] += removed
                row["redundant"] += fails[name] and gone
                row["unique_fails"] += fails[name] and sum(fails.values()) == 1
                row["good_lost"] += removed and good
                row["toxic_lost"] += removed and toxic
                gone |= removed
    for (part, order, step), row in sums.items():
        row["shapley"] = sum(
            other["removed"] for (p, o, s), other in sums.items() if p == part and o[s - 1] == order[step - 1]
        )
    return sums


def test_matches_a_plain_loop(spark):
    draw = random.Random(8)
    texts = [None, "", " \t\n", "A B", "# one", "é" * 30]
    for i in range(40):
        vocabulary = [f"w{k}" for k in range(draw.choice([30, 90, 400]))]
        text = " ".join(draw.choices(vocabulary, k=draw.choice([20, 99, 100, 140])))
        texts.append(text.upper() if i % 5 == 0 else text + " $" if i % 4 == 0 else text)
    texts += draw.choices(texts, k=25)
    documents = [(i, t, draw.choice(["en", "de", None, ""]), "x", i) for i, t in enumerate(texts)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None]), 7) for i in range(0, 60, 2)]
    found = audit_filters(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    want = plain_audit(documents, labels)
    assert len(found) == len(want) == 3 * 600 - 600 * (len({d[2] or "" for d in documents}) < 3)
    for row in found:
        expected = want[row["part"], row["filter_order"], row["step"]]
        assert {k: row[k] for k in row.asDict() if k not in ("part", "filter_order", "step")} == dict(expected)


def test_no_documents_and_repeated_rows(spark):
    labels = spark.createDataFrame([(None, 1, 1, 0), (1, 1, 0, 0), (1, 0, 1, 0)], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCUMENTS), labels).count() == 0
    rows = [(1, "same", "en", "", 0), (1, "same", "en", "", 0), (None, "same", "en", "", 0)]
    first = audit_filters(spark.createDataFrame(rows, DOCUMENTS), labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"], first["good_lost"]) == (1, 2, 1)
