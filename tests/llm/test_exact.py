"""Exact operators against brute force, reference encodings and round trips."""

import gzip
import math
import os
import random

import numpy as np
import regex
from tokenizers import Tokenizer

import corpus_pipeline
from glucoscope.llm import bpe, contamination, near_duplicates, token_counts, top_k, warc


def test_encoding_equals_the_tokenizers_library(spark, data_root):
    own = bpe.Codec(bpe.read_definition())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    rng = random.Random(0)
    texts = [row.text for row in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()][:300]
    texts += ["", None, "ΑΣ Σ", "a" * 5000, "ab" * 3000, "<|endoftext|>x<|startoftext|>", "It'S 12", "é é 日本語 🙂", "\x00\x1c"]
    texts += ["".join(rng.choice("abehinorst") for _ in range(1500)) for _ in range(20)]
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_transducer_equals_merging_the_whole_stream():
    for seed in range(400):
        rng, pieces, merges = random.Random(seed), ["a", "b", "c"], []
        for _ in range(rng.randint(1, 12)):
            left, right = rng.choice(pieces), rng.choice(pieces)
            if left + right not in pieces:
                merges.append((left, right))
                pieces.append(left + right)
        ids = {piece: i for i, piece in enumerate(pieces)}
        transducer = bpe.MergeTransducer([(ids[a], ids[b], ids[a + b]) for a, b in merges], range(3))
        stream = [rng.randrange(3) for _ in range(rng.randint(1, 5 * transducer.window))]
        assert list(transducer(stream)) == transducer.merge(stream.copy())


def test_text_streams_back():
    own = bpe.Codec(bpe.read_definition())
    assert "".join(own.stream_text(own.encode("Hello Wörld 日本 🙂"))) == "hello wörld 日本 🙂 "


def test_token_counts_equal_a_search_over_all_segmentations():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "▁a": -2.2, "ab": -3.1, "aba": -3.3, "▁ab": -4.0, "ba": -3.0}
    table = token_counts.PieceTable(scores)

    def best(path):
        options = [(0.0, 0)] if not path else []
        for i in range(1, len(path) + 1):
            if path[:i] in scores:
                rest = best(path[i:])
                options.append((scores[path[:i]] + rest[0], rest[1] + 1))
        return max(options, key=lambda option: option[0])

    rng = random.Random(1)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 9))) for _ in range(200)}
    assert table.counts(words) == {word: best("▁" + word)[1] for word in words}
    assert table.counts(["é"]) == {"é": 3}


def test_token_counts_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "the the"), (3, "the the")], "doc_id long, text string")
    found = token_counts.with_token_counts(rows, token_counts.piece_scores()).collect()
    assert sorted((r.doc_id, r.n_words, r.n_tokens) for r in found) == [(1, 0, 0), (2, 0, 0), (3, 2, 2), (3, 2, 2)]


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_piece_scores_follow_the_texts(spark):
    """Made-up words: one expectation pass equals a sum over all segmentations, and frequent letters score high."""
    start = {piece: math.log(0.125) for piece in ("▁", "e", "t", "te", "▁t", "q", "qq", "▁q")}
    docs = spark.createDataFrame([("te e t e",), ("e te \u20ac",), (None,)], "text string")

    def splits(path):
        if not path:
            yield []
        for end in range(1, len(path) + 1):
            if path[:end] in start:
                yield from ([path[:end], *rest] for rest in splits(path[end:]))

    want = dict.fromkeys(start, token_counts.LEAST_COUNT)
    for word, n in (("te", 2), ("e", 3), ("t", 1)):
        ways = [(way, 0.125 ** len(way)) for way in splits("▁" + word)]
        for way, weight in ways:
            for piece in way:
                want[piece] += n * weight / sum(weight for _, weight in ways)
    want["▁"] += 1
    found = token_counts.learned_scores(docs, start, passes=1)
    assert all(math.isclose(math.exp(found[piece]), n / sum(want.values())) for piece, n in want.items())
    assert found["e"] > found["qq"]


def test_counts_shared_over_the_trie_equal_those_of_each_word():
    """Made-up pieces and words, some longer than the trie takes, some with characters that no piece covers."""
    rng = random.Random(3)
    scores = {piece: -rng.uniform(1, 12) for piece in {"▁", "a", "b", *("".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(40))}}
    table = token_counts.PieceTable(scores | {"▁ab": -2.0})
    words = sorted({"".join(rng.choices("aab", k=rng.randint(1, 90))) for _ in range(300)} | {"é", "aéb", "ab" * 300})
    shared, want = token_counts.ExpectedCounts(table), {}
    for n, word in enumerate(words, 1):
        shared.add(word, n)
        table.add_expected(word, n, want)
    shared.leave(0)
    assert shared.found.keys() == want.keys() and all(math.isclose(shared.found[piece], n, rel_tol=1e-9) for piece, n in want.items())


def test_contained_items_equal_brute_force(spark):
    """Made-up words; documents hold whole items, parts of them, or none."""
    rng = random.Random(2)
    line = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    items = [(i, line(rng.randint(5, 60))) for i in range(30)] + [(90, None), (91, "too short"), (3, None)]
    docs = [(900, None), (901, ""), (902, "w1 w2")]
    for i in range(200):
        words = line(rng.randint(0, 2000)).split()
        piece = rng.choice(items[:30])[1].split()
        at = rng.randint(0, len(words))
        docs.append((i, ", ".join(words[:at] + piece[: int(len(piece) * rng.choice([0.5, 0.8, 0.9, 1.0]))] + words[at:]).upper()))
    found = contamination.contained_items(
        spark.createDataFrame(docs + docs[5:8], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    want = {
        (doc, item) for doc, text in docs for item, piece in items
        if shingles(piece) and len(shingles(piece) & shingles(text)) / len(shingles(piece)) >= 0.8 - 1e-12
    }
    assert len(found) == len(want) > 50 and {(row.doc_id, row.item_id) for row in found} == want


def test_near_duplicates_equal_brute_force(spark):
    """Made-up texts: copies with a few words changed, one long chain of them, exact copies and odd rows."""
    rng = random.Random(3)
    line = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    docs = [(9000, None), (9001, ""), (9002, "?!"), (9003, None), (9004, "one two"), (9005, "One, two!")]
    for group in range(30):
        words = line(rng.randint(5, 400))
        for copy in range(rng.randint(1, 12)):
            docs.append((group * 100 + copy, " ".join(words)))
            if rng.random() < 0.8:
                words = words.copy()
                for _ in range(max(1, len(words) // 60)):
                    words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    sets = {i: shingles(text) or ({tuple(regex.findall(r"\w+", text.lower()))} if regex.search(r"\w", text or "") else set())
            for i, text in docs}
    label = {i: i for i, _ in docs}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for _ in range(len(docs)):
        before = dict(label)
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    assert found == label


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-4, 5, 6).tolist() for i in range(300)}
    rows = spark.createDataFrame([*vectors.items(), (5, vectors[5]), (900, None), (901, []), (902, [1])], "vec_id long, vector array<long>")
    found = top_k.top_k(rows.filter("vec_id % 50 = 0"), rows, 5).collect()
    want = []
    for query in range(0, 300, 50):
        scored = sorted((-int(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]
    assert sorted(map(tuple, found)) == want


def test_warc_derivatives(spark):
    """A made-up response, one whose payload digest is wrong, and records that are no responses."""
    page = "<html><head><title>A &amp; B</title><script>x()</script></head><body><p>One<br>two &lt;3</p></body></html>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Two: a\r\nX-Two: b\r\n\r\n{page}"
    record = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
              f"WARC-Payload-Digest: sha1:WRONG\r\nContent-Length: {len(http)}\r\n\r\n{http}\r\n\r\n").encode()
    rows = spark.createDataFrame([(1, record), (2, None), (3, b"WARC/1.1\r\nWARC-Type: request\r\n\r\n")], "block long, record binary")
    found = warc.record_bytes(warc.derive_records(rows)).collect()
    by_kind = {row.warc_type: row for row in found}
    assert [row.warc_type for row in found].count("unreadable") == 2 and len(found) == 4
    text, about = by_kind["conversion"], by_kind["metadata"]
    assert text.block == "One\ntwo <3" and text.refers_to == about.refers_to == "<urn:uuid:1>"
    assert "http-header-x-two: a, b\r\n" in about.block and "payload-digest-holds: false" in about.block
    assert "title: A & B" in about.block and text.record_id in about.block
    assert text.headers["WARC-Refers-To"] == "<urn:uuid:1>"
    assert text.record.endswith(b"Content-Length: 10\r\n\r\nOne\ntwo <3\r\n\r\n")


def test_coded_bodies_are_read_whole():
    """Made-up bodies in several gzip members, in chunks, in both, cut short, or joined although called chunked."""
    page = b"<p>One</p><p>two</p>" * 50
    packed = gzip.compress(page[:300]) + gzip.compress(page[300:])
    chunks = lambda data: b"".join(b"%x;n=1\r\n%s\r\n" % (len(data[i : i + 90]), data[i : i + 90]) for i in range(0, len(data), 90)) + b"0\r\n\r\n"
    assert warc._body(packed, "gzip", None) == warc._body(chunks(packed), "gzip", "chunked") == page
    assert warc._body(chunks(page), None, "Chunked") == warc._body(page, None, "chunked") == page
    assert page.startswith(warc._body(chunks(page)[:250], None, "chunked")) and warc._body(b"plain", "gzip", None) == b"plain"


def test_broken_pages_take_linear_time():
    for piece in ("<!-- a ", "<script>b ", "<title ", "<title>", "<a", "<head", "</script "):
        assert isinstance(warc.plain_text(piece * 100_000 + "<p>end"), str)
        warc._title(piece * 100_000 + "<p>end")
    assert warc.plain_text("a<!-- x --><SCRIPT>y</script >b<br/>c<b>d</b> <!-- e") == "a b\ncd <!-- e"


def test_columns_of_any_name_are_kept(spark):
    rows = spark.createDataFrame([(1, "a b", 5, 6, "r")], "doc_id long, text string, _text int, _TEXT_ int, _record string")
    counted = token_counts.with_token_counts(rows, {"▁": -1.0, "a": -1.0}).first()
    assert (counted._text, counted._TEXT_, counted.n_words) == (5, 6, 2)
    derived = warc.derive_records(rows.selectExpr("_record", "cast(text AS binary) AS record")).first()
    assert (derived["_record"], derived.warc_type) == ("r", "unreadable")


def test_pipeline_keeps_columns_until_the_last_stage(spark, data_root):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
    encoded = corpus_pipeline.run(spark, tables)
    assert 0.5 * docs.count() < encoded.count() < docs.count() and "tokens" in encoded.columns


def test_pipeline_drops_rows_only_for_their_text(spark, data_root):
    """Made-up texts whose ids are missing or shared: copies and benchmark passages go, all other texts stay."""
    item = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").filter("size(split(text, ' ')) > 8").first().text
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("ash", "birch", "cedar", "elm")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[1]), (7, texts[2]), (7, texts[3]), (None, item), (None, None)]
    docs = spark.createDataFrame([(*row, 3) for row in rows], "doc_id long, text string, _row int")
    distinct = corpus_pipeline.keep_distinct(spark, docs, f"{data_root}/sf0.01")
    want = {(None, texts[0]), (7, texts[1]), (7, texts[2]), (7, texts[3]), (None, item), (None, None)}
    assert distinct.count() == len(want) and {tuple(row) for row in distinct.collect()} == {(*row, 3) for row in want}
    clean = corpus_pipeline.keep_uncontaminated(spark, distinct, f"{data_root}/sf0.01")
    assert {tuple(row) for row in clean.collect()} == {(*row, 3) for row in want - {(None, item)}}
