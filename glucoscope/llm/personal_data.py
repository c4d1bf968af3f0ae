"""Personal data in texts by weak supervision; all in Spark SQL functions.

Strict patterns and looser ones name possible e-mail addresses, IP addresses, card numbers and phone
numbers. Four labelers vote on each: its written form, lists of known endings and prefixes, the words
before it, and the signs beside it. Expectation maximisation estimates from their agreement how reliable
each labeler is for each kind. The resulting probabilities train a classifier of spans, which decides on
whatever the strict patterns do not cover. No text of a span is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.runtime import cut_lineage

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats and looking behind keep the time linear; they match what plain greedy repeats would.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[({]at[\])}] ?[A-Za-z0-9-]{1,63}(?:(?: ?[\[({]dot[\])}] ?|\.)[A-Za-z0-9-]{2,63}){1,8}"
             r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} at [A-Za-z0-9-]{1,63}(?: dot [A-Za-z0-9-]{2,63}){1,8}",
    "ip": rf"(?<![0-9])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
          r"|(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9])(?:[0-9]{4}[\x20-]?){3}[0-9]{4}(?![0-9])|(?<![0-9])3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}(?![0-9])"
             r"|(?<![0-9+.-]|[0-9] )(?:\([0-9]{2,4}\) ?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9]|[\x20.-][0-9])",
}
#: What a text must hold for a pattern to match; most texts are passed over by these quick tests.
NEEDS = {
    "email": ("@", r"[\[({]at[\])}]| at [A-Za-z0-9-]+ dot "),
    "ip": (r"[0-9]\.[0-9]+\.[0-9]", r"[0-9]\.[0-9]+\.[0-9]|[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:[0-9A-Fa-f]"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){14}",) * 2,
    "phone": (r"\+[0-9]", r"\+[0-9]|[0-9]{3}[\x20.)-]\x20?[0-9]{3}"),
}
#: Endings and prefixes that are in use: domains, address blocks that are not reserved, card issuers, calling codes.
KNOWN = {
    "email": r"(?i)(?:\.|dot[\])}]? ?)(?:com|org|net|edu|gov|info|io|[a-z]{2})$",
    "ip": r"^(?!0\.|127\.|22[4-9]\.|2[345][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|client|login|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|contact|dial|telefon|t[eé]l[eé](?:phone|fono))\b",
}
OTHER_CUES = r"(?i)\b(?:order|invoice|isbn|version|release|serial|token|total|price|figure|page|section|build)\b"
LABELERS = ("form", "known", "cue", "beside")
CONTEXT = 40
BLOCK = 256
ROUNDS = 12
#: Feature slots of each kind.
SLOTS = 1024


def running(values: Column, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The fold of ``values`` up to and including each one; blocks keep the copying of partial lists short."""
    zero = F.struct(start.cast("long").alias("last"), F.array().cast("array<bigint>").alias("all"))

    def step(state, value):
        total = add(state["last"], value).cast("long")
        return F.struct(total.alias("last"), F.array_append(state["all"], total).alias("all"))

    def block(state, first):
        done = F.aggregate(F.slice(values, first, BLOCK), F.struct(state["last"].alias("last"), zero["all"].alias("all")), step)
        return F.struct(done["last"].alias("last"), F.array_append(state["all"], done["all"]).alias("all"))

    whole = F.struct(start.cast("long").alias("last"), F.array().cast("array<array<bigint>>").alias("all"))
    firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    return F.aggregate(firsts, whole, block, lambda state: F.flatten(state["all"]))


def _spans(kind: str, matches: str, pieces: str, ends: str) -> Column:
    """The matches of a pattern with their place, the text before and the sign after.

    The arrays are zipped, not looked up by place: Spark may move the making of an array that is used once
    into the function that uses it, and would then make it again for every match.
    """
    beside = lambda first: F.slice(pieces, first, F.size(matches))
    rows = F.arrays_zip(F.col(matches).alias("value"), F.col(ends).alias("end"), beside(1).alias("before"), beside(2).alias("after"))
    return F.transform(rows, lambda row: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), (row["end"] - F.length(row["value"])).alias("start"), row["end"].alias("end"),
        row["value"].alias("value"), F.substring(row["before"], -CONTEXT, CONTEXT).alias("before"),
        F.substring(row["after"], 1, 1).alias("after"),
    ))


def with_spans(docs: DataFrame, patterns: dict[str, str], needs: dict[str, str], prefix: str) -> DataFrame:
    """``docs`` with an array of spans for each pattern, in columns named ``prefix`` and the kind.

    Texts are split at the matches only where there are any, and the places follow from the lengths.
    """
    name = lambda part, kind: f"{prefix}{kind}_{part}"
    found = docs.withColumns({
        name("matches", k): F.when(F.col("text").rlike(needs[k]), F.regexp_extract_all("text", F.lit(p), 0)).otherwise(F.array())
        for k, p in patterns.items()
    })
    some = lambda kind, value: F.when(F.size(name("matches", kind)) > 0, value)
    split = found.withColumns({name("pieces", k): some(k, F.split("text", p, -1)) for k, p in patterns.items()})
    steps = lambda kind: F.zip_with(
        name("matches", kind), F.slice(name("pieces", kind), 1, F.size(name("matches", kind))), lambda m, p: F.length(m) + F.length(p)
    )
    summed = split.withColumns({name("steps", k): some(k, steps(k)) for k in patterns})
    placed = summed.withColumns({
        name("ends", k): some(k, running(F.col(name("steps", k)), F.lit(0), lambda a, b: a + b)) for k in patterns
    })
    spans = placed.withColumns({
        f"{prefix}{k}": F.coalesce(some(k, _spans(k, *(name(part, k) for part in ("matches", "pieces", "ends")))), F.array())
        for k in patterns
    })
    return spans.drop(*(name(part, k) for part in ("matches", "pieces", "steps", "ends") for k in patterns))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def holds(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern is valid: address parts up to 255, card checksum, number of digits."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits(value)).between(16, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def _by_kind(kind: Column, choices: dict[str, Column]) -> Column:
    chosen = F.lit(None)
    for name, value in choices.items():
        chosen = F.when(kind == KINDS.index(name), value).otherwise(chosen)
    return chosen


def votes(span: Column) -> Column:
    """What each labeler says about a span: 1 for personal data, -1 against it, 0 for no opinion."""
    value, before = span["value"], span["before"]
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    number = F.length(digits(value))
    form = _by_kind(span["kind"], {
        "email": F.lit(1), "ip": vote(holds("ip", value) | value.contains(":"), F.lit(True)),
        "card": vote(number.between(13, 19) & F.call_function("luhn_check", digits(value)), F.lit(True)),
        "phone": vote(number.between(8, 15) & value.startswith("+"), ~number.between(7, 15)),
    })
    known = _by_kind(span["kind"], {kind: vote(value.rlike(p), F.lit(kind != "phone") | value.startswith("+")) for kind, p in KNOWN.items()})
    cue = vote(_by_kind(span["kind"], {kind: before.rlike(p) for kind, p in CUES.items()}), before.rlike(OTHER_CUES))
    joined = before.rlike(r"[\p{L}\p{N}_=/#]$") | span["after"].rlike(r"[\p{L}\p{N}_=/#]")
    return F.array(form, known, cue, vote(~joined, joined))


def slots(span: Column) -> Column:
    """Hashed features of a span: its votes, its shape, the word before it and the signs around it."""
    shape = F.regexp_replace(F.regexp_replace(span["value"], "[0-9]", "9"), r"\p{L}+", "a")
    parts = {
        "shape": F.left(shape, F.lit(CONTEXT)), "size": F.length(span["value"]).cast("string"),
        "word": F.lower(F.regexp_extract(span["before"], r"(\p{L}+)\P{L}*$", 1)),
        "left": F.right(span["before"], F.lit(1)), "right": span["after"], "votes": votes(span).cast("string"),
    }
    return F.array(*(
        (span["kind"] * SLOTS + F.pmod(F.xxhash64(F.lit(name), value), F.lit(SLOTS))).cast("int") for name, value in parts.items()
    ))


def without_touching(spans: DataFrame) -> DataFrame:
    """``spans`` whose loose spans touch no strict one.

    All spans of a text are ordered by their start. A loose one is free if no strict span before it ends
    after its start, and none after it starts before its end.
    """
    some = lambda value: F.when(F.size("loose") > 0, value)
    brief = lambda name, own: F.transform(name, lambda s: F.struct(s["start"], s["end"], F.lit(own).alias("strict"), s.alias("span")))
    edge = lambda name, other: F.transform("_both", lambda s: F.when(s["strict"], s[name]).otherwise(other))
    far = F.lit(1 << 62)
    ordered = spans.withColumn("_both", some(F.array_sort(F.concat(brief("loose", False), brief("strict", True)))))
    edges = ordered.withColumns({"_ends": edge("end", F.lit(0)), "_starts": F.reverse(edge("start", far))})
    nearest = edges.withColumns({
        "_ended": some(running(F.col("_ends"), F.lit(0), F.greatest)),
        "_next": some(F.reverse(running(F.col("_starts"), far, F.least))),
    })
    rows = F.arrays_zip(F.col("_both").alias("at"), F.col("_ended").alias("ended"), F.col("_next").alias("next"))
    free = F.filter(rows, lambda r: ~r["at"]["strict"] & (r["ended"] <= r["at"]["start"]) & (r["next"] >= r["at"]["end"]))
    kept = some(F.transform(free, lambda r: r["at"]["span"]))
    return nearest.withColumn("loose", F.coalesce(kept, "loose")).select(spans.columns)


def find_candidates(docs: DataFrame) -> DataFrame:
    """``(doc_id, strict, candidates)`` of each row: valid strict spans, and all spans with votes and features.

    Both hold kind and place only, so the table that is written has no personal data.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    quick, loose = ({kind: needs[i] for kind, needs in NEEDS.items()} for i in (0, 1))
    found = with_spans(with_spans(texts, STRICT, quick, "strict_"), LOOSE, loose, "loose_").drop("text")
    valid = lambda kind: F.filter(f"strict_{kind}", lambda s: holds(kind, s["value"]))
    merged = found.select("doc_id", F.concat(*map(valid, KINDS)).alias("strict"), F.concat(*(f"loose_{kind}" for kind in KINDS)).alias("loose"))
    judged = lambda spans, strict: F.transform(spans, lambda s: F.struct(
        s["kind"], s["start"], s["end"], F.lit(strict).alias("strict"), votes(s).alias("votes"), slots(s).alias("slots")
    ))
    return without_touching(merged).select(
        "doc_id", F.transform("strict", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("strict"),
        F.concat(judged(F.col("strict"), True), judged(F.col("loose"), False)).alias("candidates"),
    )


def _chance(log_odds: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.greatest(F.least(log_odds, F.lit(35.0)), F.lit(-35.0))))


def _log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def reliabilities(patterns: DataFrame, rounds: int = ROUNDS) -> tuple[dict[int, list[float]], Column]:
    """For each kind its share of personal data and each labeler's reliability, and the probability of a vote pattern.

    ``patterns`` holds ``(kind, votes, n)``, at most 81 rows for each kind. The first guess is the majority
    of votes; then each round rates the labelers by the probabilities, and these by the ratings. A labeler
    is never rated below chance, so that the two classes cannot change places.
    """
    chance = _chance(F.aggregate("votes", F.lit(0.0), lambda total, vote: total + vote))
    rated: dict[int, list[float]] = {}
    for _ in range(rounds):
        agreed = [F.sum(F.col("n") * F.when(F.col("votes")[i] == 1, chance).when(F.col("votes")[i] == -1, 1 - chance).otherwise(0.0))
                  for i in range(len(LABELERS))]
        voted = [F.sum(F.when(F.col("votes")[i] != 0, F.col("n")).otherwise(0)) for i in range(len(LABELERS))]
        rows = patterns.groupBy("kind").agg(F.sum(F.col("n") * chance), F.sum("n"), *agreed, *voted).collect()
        for kind, positive, n, *sums in rows:
            right, cast = sums[: len(LABELERS)], sums[len(LABELERS) :]
            ratings = [min(max((a + 4) / (b + 5), 0.5), 0.99) for a, b in zip(right, cast)]
            rated[kind] = [round(x, 9) for x in ((positive + 1) / (n + 2), *ratings)]
        odds = F.lit(0.0)
        for kind, (share, *ratings) in rated.items():
            total = F.lit(_log_odds(share))
            for i, rating in enumerate(ratings):
                total += F.col("votes")[i] * F.lit(_log_odds(rating))
            odds = F.when(F.col("kind") == kind, total).otherwise(odds)
        chance = _chance(odds)
    return rated, chance


def span_weights(candidates: DataFrame) -> tuple[list[float], list[float]]:
    """Log-odds weight of each feature slot, and of each kind, from spans weighted by their probability."""
    spans = candidates.select(F.inline("candidates"))
    _, chance = reliabilities(cut_lineage(spans.groupBy("kind", "votes").agg(F.count(F.lit(1)).alias("n"))))
    counted = spans.select(chance.alias("yes"), F.explode("slots").alias("slot")).groupBy("slot").agg(
        F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no")
    ).collect()
    weights, kinds = [0.0] * (SLOTS * len(KINDS)), []
    for kind in range(len(KINDS)):
        own = [row for row in counted if row.slot // SLOTS == kind]
        yes, no = (sum(row[name] for row in own) + 1 for name in ("yes", "no"))
        kinds.append(round(math.log(yes / no), 6))
        for row in own:
            # A slot with few spans stays near the common ratio.
            share = yes / (yes + no)
            weights[row.slot] = round(math.log((row.yes + share) / (row.no + 1 - share)) - math.log(yes / no), 6)
    return weights, kinds


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, strict, spans)`` of each row of ``docs``: the valid strict spans, and these with all accepted others.

    Spans are structs of kind (its place in ``KINDS``), start and end in code points, end exclusive, ordered
    by kind and start. A strict match that fails its check is dropped whole; a loose pattern may still find
    a shorter span in it. A null text has no spans; repeated rows are kept and each judged alike.
    """
    found = cut_lineage(find_candidates(docs))
    weights, first = (F.split(F.lit(",".join(map(repr, x))), ",").cast("array<double>") for x in span_weights(found))
    odds = lambda s: F.aggregate(s["slots"], F.get(first, s["kind"]), lambda total, slot: total + F.get(weights, slot))
    accepted = F.filter("candidates", lambda s: s["strict"] | (odds(s) > 0))
    spans = F.array_sort(F.transform(accepted, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    return found.select("doc_id", "strict", spans.alias("spans"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of strict spans of each kind, their digest, and all spans found."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("strict")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
