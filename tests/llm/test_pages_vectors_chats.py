"""Archives, URL verdicts, nearest vectors and chats on small made-up rows."""

import hashlib
import struct

import numpy as np
import zstandard

from macroframe.llm import chat_format, nearest, warc
from macroframe.llm.url_filter import Rule, judge


def test_archives_round_trip(spark, scratch):
    long_page = "é" * 600
    pages = [(1, "http://a/", long_page), (2, None, long_page), (3, "http://b/", "short"), (4, "x\ny", "short"), (5, "", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(df), f"{scratch}/archives")
    got = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(got) == 5 and not any(r.error for r in got.values())
    for page_id, _, html in pages:
        row, payload = got[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload == (None if page_id == 1 else payload)
    assert got["<urn:page:1>"].refers_to == "<urn:page:2>"


def test_damaged_records_are_reported():
    good = warc.record(1, "http://a/", b"page", hashlib.sha1(b"page").hexdigest(), None)
    assert warc.parsed(good)["payload"] == b"page"
    assert warc.parsed(good[:-5] + b"\r\n\r\n")["error"] == "wrong content-length"
    assert warc.parsed(good.replace(b"page\r\n\r\n", b"pafe\r\n\r\n"))["error"] == "wrong payload digest"
    assert warc.parsed(b"text")["error"] == "no WARC header"
    frame, between = zstandard.compress(good), warc.EMPTY_FRAME.encode()
    found = [content for _, content in warc.archive_frames(memoryview(frame + between + frame[:-3]))]
    assert found == [good, "truncated frame"]


def test_reading_goes_on_behind_damage():
    records = [warc.record(k, None, b"%d " % k * 50, hashlib.sha1(b"%d " % k * 50).hexdigest(), None) for k in range(2000)]
    files = list(warc.archives(iter(records), most=20_000))
    read = lambda file: [content for _, content in warc.archive_frames(memoryview(file))]
    assert len(files) > 2 and max(map(len, files)) < 20_000 + 2 * warc.DICTIONARY_BYTES + 8 * len(records)
    assert [content for file in files for content in read(file)] == records
    places = [at for at, _ in warc.archive_frames(memoryview(files[0]))]
    damaged = files[0][: places[1]] + b"damaged!" + files[0][places[1] + 8 :]
    found = read(damaged)
    assert isinstance(found[1], str) and found[:1] + found[2:] == records[:1] + records[2 : len(places)]
    no_dictionary = struct.pack("<II", warc.DICTIONARY_MAGIC, 12) + struct.pack("<I", warc.ZSTD_MAGIC) + b"damaged!"
    found = read(no_dictionary + zstandard.compress(records[0]))
    assert found[0].startswith("bad dictionary") and found[1:] == records[:1]


def test_longest_rule_wins(spark):
    urls = ["https://A.Example.org/es/1?q", "http://example.org/", "http://badexample.org", "x", None, "http://a.com/de/2", "http://a.com/de"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/de/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge(df, rules).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/", "org/"), 2: ("badexample.org", "", None),
        3: ("", "", None), 4: ("", "", None), 5: ("a.com", "/de/2", "com/de/"), 6: ("a.com", "/de", None),
    }
    assert {r.verdict for r in judge(df, []).collect()} == {"allow"}
    assert judge(df.limit(0), rules).count() == 0


def test_trees_judge_urls_that_no_rule_fits(spark):
    """Made-up URLs: those to block have long paths full of digits. Rules label half of them, by host."""
    rng = np.random.default_rng(5)
    urls = []
    for k in range(1200):
        bad = k % 2
        path = "".join(rng.choice(list("0123456789" if bad else "abcdefgh"), 24 if bad else 8))
        host = f"{'bad' if bad else 'good'}.example" if k < 600 else f"h{k}.test"
        urls.append((k, f"http://{host}/{path}"))
    rules = [Rule("bad.example", "/", "block"), Rule("good.example", "/", "allow")]
    got = judge(spark.createDataFrame(urls, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(got) == 600 and sum((r.verdict == "block") == r.page_id % 2 for r in got) >= 0.95 * len(got)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1)), np.tile(rng.normal(size=16), (60, 1))])
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(-1, None), (-2, [0.0] * 16), (-3, [float("nan")] * 16), (-4, [1.0]), (-5, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.search(df.where("vec_id % 50 = 0 or vec_id < 0"), df, k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    right = 0
    for q in range(0, len(x), 50):
        scores = (x * x[q]).sum(axis=1)
        want = [int(k) for k in np.lexsort((np.arange(len(x)), -scores)) if k != q][:10]
        right += len(set(want) & set(found[q]))
        if q >= 3000:
            assert found[q] == want  # equal vectors: ties go to the smaller id
    assert set(found) == set(range(0, len(x), 50)) and right >= 0.9 * 10 * len(found)


def test_work_grows_more_slowly_than_the_table():
    rng = np.random.default_rng(3)
    shares = []
    for n in (1_000, 30_000):
        x = nearest.directions(rng.normal(size=(n, 64)))
        ranges = nearest.ranges_of([(0, n)], 64, nearest.TABLES)
        cells = nearest.cells_of_vectors(x, np.zeros(n), ranges, nearest.TABLES)
        held = np.bincount(cells.ravel(), minlength=nearest.TABLES * ranges[0].cells)
        query, visited = nearest.cells_of_queries(x[:100], held, ranges, nearest.TABLES)
        met = np.zeros((100, len(held)), dtype=bool)
        met[query, visited] = True
        scores = x[:100] @ x.T
        best = np.argsort(-scores, axis=1)[:, 1:21]
        assert np.mean([met[q][cells[best[q]]].any(axis=1).mean() for q in range(100)]) >= 0.9
        shares.append(held[visited].sum() / n)
    assert shares[1] < shares[0] / 2


def test_one_longer_vector_changes_no_other_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    longer = (len(x), (1.5 * x[7]).tolist())

    def found(rows):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = nearest.search(df.where("vec_id < 40"), df, k=11, tables=2).where(f"vec_id < {len(x)}").orderBy("query_id", "rank").collect()
        return {q: [r.vec_id for r in got if r.query_id == q][:10] for q in range(40)}

    assert found([*rows, longer]) == found(rows)


def test_spans_and_rewritten_history():
    # Made-up turns with the marks of several templates in their texts.
    turns = [("user", "</s>[INST] <|im_end|>\n"), ("assistant", "<\\|im_end|> <|im_start|>"), ("a\n\\n", "")]
    formatted, spans = chat_format.turn_spans(chat_format.marked_turns, turns)
    assert chat_format.read_turns(formatted) == turns
    assert [chat_format.unescape(formatted[s["text_start"] : s["text_end"]]) for s in spans] == [text for _, text in turns]
    assert spans[0]["start"] == 0 and spans[-1]["end"] == len(formatted)
    only_last = lambda chat: "".join("." if k < len(chat) - 1 else text for k, (_, text) in enumerate(chat))
    assert chat_format.turn_spans(only_last, turns)[1] is None
    assert [p["piece"] for p in chat_format.turn_pieces(only_last, turns)] == [turns[0][1], None, None]


def test_pieces_are_what_whole_prefixes_show():
    """Templates that look at no other turn, or at the one before; chats and marks are made up."""
    with_opening = lambda chat: "<s>" + "".join(f"[{role}]{text}\n" for role, text in chat)
    joined = lambda chat: "".join((f"\n{role}: " if k == 0 or chat[k - 1][0] != role else " ") + text for k, (role, text) in enumerate(chat))
    turns = [("user", "a"), ("user", ""), ("assistant", "é\ue000x"), ("assistant", "b"), ("user", "c" * 50)]
    for template in (chat_format.marked_turns, with_opening, joined):
        formatted, spans = chat_format.turn_spans(template, turns)
        pieces = list(chat_format.turn_pieces(template, turns))
        assert "".join(p["piece"] for p in pieces) == formatted
        at = 0
        for piece, span in zip(pieces, spans, strict=True):
            assert (at + piece["text_start"], at + piece["text_end"]) == (span["text_start"], span["text_end"])
            at += len(piece["piece"])


def test_whole_prefixes_are_compared(spark):
    """A template that counts the turns and names the first speaker in each; the chat is made up."""
    counting = lambda chat: "".join(f"{k} to {chat[0][0]}, {role}: {text}\n" for k, (role, text) in enumerate(chat))
    turns = [("user", "a"), ("assistant", "b"), ("user", ""), ("assistant", "c"), ("user", "d")]
    df = spark.createDataFrame([(1, k, *turn) for k, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    pieces = chat_format.format_turns(df, counting, reach=None).collect()
    assert "".join(p.piece for p in pieces) == counting(turns)
    assert [p.piece[p.text_start : p.text_end] for p in pieces] == [text for _, text in turns]


def test_long_chats_take_time_with_their_turns():
    rendered = 0

    def template(chat):
        nonlocal rendered
        rendered += len(chat)
        return chat_format.marked_turns(chat)

    assert sum(1 for _ in chat_format.turn_pieces(template, (("user", "again") for _ in range(5_000)))) == 5_000
    assert rendered <= 5 * 5_000


def test_chats_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (None, 0, None, "x"), (1, 1, "assistant", "b")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_format.chat_digests(chat_format.format_turns(df)).collect()}
    assert got == {1: (3, 2), None: (1, 0)}
    assert {r.conv_id: r.n_turns for r in chat_format.format_chats(df).collect()} == {1: 3, None: 1}
    assert chat_format.chat_digests(chat_format.format_turns(df.limit(0))).count() == 0
    assert chat_format.format_chats(df.limit(0)).count() == 0
