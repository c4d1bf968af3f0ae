"""Personal data spans against plain regular expressions, and what the learned classifier adds. All data is made up."""

import random
import re

from glucoscope.llm import personal_data
from pyspark.sql import functions as F

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [
        (i, m.start(), m.end()) for i, (kind, pattern) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]


def found_spans(spark, rows):
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, strict string")
    return personal_data.find_personal_data(docs).collect()


def test_strict_spans_equal_plain_patterns(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices("0123456789", k=3) + rng.choices("01289. -+()@a_é🙂\n", k=rng.randint(0, 60))) for _ in range(1500)]
    texts += [rng.choice("0a") + "".join(rng.choice(["@b.c", "1.2.3.4", " 5", "+1 ", "%", "." "4111 1111-11111111"]) for _ in range(12)) for _ in range(500)]
    texts += ["a" * 3000, "1" * 3000, "a@b" + ".c" * 900, "1." * 900, "+1" + "(" * 3000, " ".join(["+1 (509) 555-6973,"] * 900)]
    texts += [None, "", "a@b.c" * 40, " é +1 (509) 555-6973 🙂 4111-1111-1111-1111"]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "x@y.zz")]
    found = found_spans(spark, rows)
    assert len(found) == len(rows)
    by_id = dict(rows)
    for row in found:
        strict, spans = ([tuple(span) for span in spans] for spans in (row.strict, row.spans))
        assert strict == plain_spans(by_id[row.doc_id]) and set(strict) <= set(spans) and spans == sorted(spans)
    assert found_spans(spark, []) == []


def test_very_long_texts_take_linear_time(spark):
    texts = ["a" * 500_000, "1" * 500_000, "a@b" + ".c" * 200_000, "+1" + "(" * 500_000, "1.2.3.4 " * 5000]
    found = {row.doc_id: row.strict for row in found_spans(spark, enumerate(texts))}
    assert [len(found[i]) for i in range(5)] == [0, 0, 1, 0, 5000] and found[4][-1][1:] == (8 * 4999, 8 * 4999 + 7)


def test_the_classifier_adds_what_strict_patterns_lose(spark):
    """A phone number with an address behind it fails the strict check; order numbers are not cards."""
    rng = random.Random(8)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = [(i, f"please call +1 ({number(3)}) 555-{number(4)} or write to a{number(3)}@mail.example.com soon") for i in range(200)]
    rows += [(300 + i, f"order {number(15)}x is late") for i in range(100)]
    phone = "call +1 (509) 555-6973"
    rows += [(500, f"{phone} 190.137.223.204 now"), (501, "order 4111111111111112 now"), (502, "write to joan(at)mail.example.com soon")]
    found = {row.doc_id: [tuple(span) for span in row.spans] for row in found_spans(spark, rows)}
    assert found[500] == [(1, 23, 38), (3, 5, 22)] and found[501] == []
    assert found[502] == [(0, 9, 33)]
    assert all(len(found[i]) == 2 for i in range(200)) and not any(found[300 + i] for i in range(100))


def test_reliabilities_rank_the_labelers(spark):
    """Votes drawn from known reliabilities: the estimates come close, and none falls below chance."""
    rng, true = random.Random(9), (0.95, 0.8, 0.7, 0.5)
    rows = []
    for _ in range(4000):
        label = rng.choice([1, 1, -1])
        rows.append((0, [label if rng.random() < share else -label for share in true]))
    patterns = spark.createDataFrame(rows, "kind int, votes array<int>").groupBy("kind", "votes").agg(F.count("*").alias("n"))
    (share, *rated), = personal_data.reliabilities(patterns, 60)[0].values()
    assert abs(share - 2 / 3) < 0.08 and all(abs(a - b) < 0.08 for a, b in zip(rated, true))
