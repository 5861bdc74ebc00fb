"""Encoding, archive records and tool calls."""

import gzip
import hashlib
import json
import random
import zlib

from carelake.llm import bpe, toolcalls, warc
from carelake.llm.jobs import ranks_path


def test_encoding_in_chunks_equals_encoding_at_once(spark):
    import tiktoken

    rng = random.Random(8)
    texts = [None, "", "  \n\n ", "a" * 900, "é\U0001f600 it's " * 60, " " * 500 + "x", "<|endoftext|>"]
    texts += ["".join(rng.choices(["ab", " ", "\n", "12", "!?", "'s", "ß", "  "], k=rng.randint(50, 900))) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    found = {r["doc_id"]: tuple(r)[1:] for r in bpe.encoding_digests(docs, ranks_path(), chunk_chars=100, overlap=20).collect()}
    whole = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks_path()), special_tokens={})
    for i, text in enumerate(texts):
        ids = whole.encode_ordinary(text or "")
        assert found[i] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                            hashlib.sha256((text or "").encode()).hexdigest()), text
    assert bpe.encode_texts(docs.limit(0), ranks_path()).count() == 0


def test_derived_records_refer_to_their_source(spark):
    page = "<html><title>A &amp; B</title><script>x<y</script><body><p>One</p><p>Two<br>three</p><a href='/z'>link</a>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Made-Up: 1\r\n\r\n" + page.encode()
    head = ("WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://a/\r\nWARC-Payload-Digest: sha1:ABC\r\n"
            f"Content-Length: {len(http)}\r\n\r\n")
    rows = [(1, head.format("response").encode() + http + b"\r\n\r\n"), (2, head.format("request").encode()), (3, None), (4, b"")]
    found = {r["warc_type"]: r for r in warc.derive_records(spark.createDataFrame(rows, "text long, record binary")).collect()}
    assert set(found) == {"metadata", "conversion"}
    assert found["conversion"]["text"] == "A & B\nOne\nTwo\nthree\nlink"
    for r in found.values():
        assert (r["refers_to"], r["source_digest"], r["target_uri"]) == ("<urn:x:1>", "sha1:ABC", "http://a/")
        first, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        _, fields = warc.read_headers(first.decode())
        assert fields["warc-refers-to"] == "<urn:x:1>" and block[:int(fields["content-length"])].decode() == r["text"]
        assert fields["warc-block-digest"] == warc.digest(r["text"].encode())
    assert "http-header-x-made-up: 1" in found["metadata"]["text"] and "outlink: /z" in found["metadata"]["text"]


def test_stored_pages_are_decoded(spark):
    page = b"<html><body><p>Caf\xc3\xa9</p>" + b"<p>more</p>" * 50
    chunks = lambda body: b"".join(b"%x;x=1\r\n%b\r\n" % (len(body[i:i + 90]), body[i:i + 90]) for i in range(0, len(body), 90)) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    stored = [("", page), ("Content-Encoding: gzip\r\n", gzip.compress(page[:99]) + gzip.compress(page[99:])), ("Transfer-Encoding: chunked\r\n", chunks(page)),
              ("Transfer-Encoding: chunked\r\n", page), ("Content-Encoding: deflate\r\n", raw.compress(page) + raw.flush()),
              ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n", chunks(gzip.compress(page))), ("Content-Encoding: gzip\r\n", page),
              ("Content-Encoding: deflate\r\n", zlib.compress(page))]
    rows = [(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <%d>\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: text/html\r\n%b\r\n%b" % (i, h.encode(), b),)
            for i, (h, b) in enumerate(stored)]
    found = warc.derive_records(spark.createDataFrame(rows, "record binary")).filter("warc_type = 'conversion'").collect()
    assert len(found) == len(stored) and {r["text"] for r in found} == {"Café" + "\nmore" * 50}
    assert warc.derive_records(spark.createDataFrame([], "record binary")).count() == 0


def test_unusual_arguments_are_invalid(spark):
    # The arguments are made up for this test.
    odd = ['{"x": 1e999}', '{"x": "\\ud800"}', '{"x": ' + "9" * 400 + "}", '{"x": NaN}', "[" * 100_000, '{"x": ' + "1" * 5000 + "}", '{"x": 1.0}', '{"x": 9007199254740993}']
    calls = spark.createDataFrame([(1, i, str(i), None, "f", a) for i, a in enumerate(odd)],
                                  "conv_id long, turn long, call_id string, parent_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    schema = {"f": {"properties": {"x": {"type": "integer"}}}}
    found = {r["turn"]: r for r in toolcalls.link_tool_calls(calls, results, schema).collect()}
    assert [found[i]["status"] for i in range(len(odd))] == ["invalid"] * 6 + ["no_result"] * 2
    assert [found[i]["error"] for i in range(3)] == ["$: a number is too large", "$: a character is incomplete", "$: a number is too large"]
    assert json.loads(found[0]["message"])["arguments"] == odd[0] and json.loads(found[7]["message"])["arguments"] == {"x": 9007199254740993}


def test_calls_are_linked_ordered_and_validated(spark):
    # The calls below are made up for this test.
    schema = {"f": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer", "maximum": 9}}}}
    calls = [(1, 9 - i, f"c{i}", f"c{i - 1}" if i else "gone", "f", json.dumps({"y": "é", "x": i})) for i in range(10)]
    calls += [(2, 1, "a", "b", "f", '{"x": 1}'), (2, 2, "b", "a", "f", '{"x": 1}'), (2, 3, "c", None, "f", '{"x": 10}'), (2, 4, "d", None, "f", "{x"),
              (2, 5, "e", None, "g", "{}"), (2, 6, "h", None, "f", '{"x": 2}'), (2, 7, "h", None, "f", '{"x": 3}'), (None, 1, None, None, "f", None)]
    results = [(1, 20, f"c{i}", f"r{i}") for i in range(10)] + [(2, 9, "h", "late"), (2, 8, "h", "early"), (3, 1, "q", None)]
    call_rows = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, parent_id string, name string, arguments string")
    result_rows = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    found = toolcalls.link_tool_calls(call_rows, result_rows, schema).collect()
    by_id = {(r["conv_id"], r["call_id"]): r for r in found}
    assert [by_id[1, f"c{i}"]["level"] for i in range(10)] == list(range(10))
    assert by_id[1, "c3"]["message"] == '{"arguments":{"x":3,"y":"é"},"name":"f","result":"r3"}'
    assert {k[1]: r["status"] for k, r in by_id.items() if k[0] == 2} == {
        "a": "circular", "b": "circular", "c": "invalid", "d": "invalid", "e": "unknown_tool", "h": "ok"}
    repeated = sorted((r["turn"], json.loads(r["message"])["result"], r["n_calls"], r["n_results"]) for r in found if r["call_id"] == "h")
    assert repeated == [(6, "early", 2, 2), (7, "late", 2, 2)]
    assert by_id[3, "q"]["status"] == "no_call" and by_id[None, None]["status"] == "invalid"
    assert toolcalls.link_tool_calls(call_rows.limit(0), result_rows.limit(0), schema).count() == 0


def test_every_call_of_a_repeated_identifier_is_linked(spark):
    # A made-up log that starts again at call_0 in every turn; the call of turn 3 was given up.
    calls = [(1, t, f"call_{k}", f"call_{k - 1}" if k else None, "f", json.dumps({"t": t, "k": k})) for t in (1, 3, 5, 7) for k in (0, 1)]
    results = [(1, t + 1, f"call_{k}", f"r{t}{k}") for t in (1, 5, 7) for k in (0, 1)] + [(1, 9, "call_0", "again")]
    found = toolcalls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, parent_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), {"f": {}}).collect()
    got = {(r["turn"], r["call_id"]): (r["level"], r["status"], json.loads(r["message"])["result"]) for r in found}
    want = {(t, f"call_{k}"): (k, "no_result", None) if t == 3 else (k, "ok", f"r{t}{k}") for t in (1, 3, 5, 7) for k in (0, 1)}
    assert len(found) == 9 and got == want | {(9, "call_0"): (None, "no_call", "again")}
