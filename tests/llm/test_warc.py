import gzip
import time
import zlib

from rewardledger.llm import warc


def response(body, headers="Content-Type: text/html; charset=utf-8", record_id="<urn:uuid:1>", kind="response"):
    """A made-up response record."""
    http = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    head = (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://a.example/\r\n"
            f"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(http)}\r\n\r\n")
    return head.encode() + http + b"\r\n\r\n"


PAGE = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>Über  <b>uns</b></p><!-- x --><script>1<2</script><div>1 &lt; 2</div></body>"


def test_records_refer_to_their_source(spark):
    df = spark.createDataFrame([(7, bytearray(response(PAGE.encode())))], "page_id long, record binary")
    metadata, conversion = warc.build_derivatives(df, "page_id").collect()
    assert (metadata.warc_type, conversion.warc_type) == ("metadata", "conversion")
    assert conversion.content == "Über uns\n1 < 2"
    assert "title: A & B" in metadata.content and "httpHeader-Content-Type: text/html" in metadata.content
    for row in (metadata, conversion):
        assert (row.page_id, row.refers_to, row.source_payload_digest) == (7, "<urn:uuid:1>", "sha1:ABC")
        head, rest = warc.split_block(bytes(row.record))
        fields = warc.parse_headers(head)
        block = rest[:int(warc.first(fields, "Content-Length"))]
        assert rest == block + b"\r\n\r\n"
        assert warc.digest(block) == warc.first(fields, "WARC-Block-Digest") == row.block_digest
        assert warc.first(fields, "WARC-Refers-To") == "<urn:uuid:1>"
        assert warc.first(fields, "WARC-Refers-To-Payload-Digest") == "sha1:ABC"
        assert warc.first(fields, "WARC-Target-URI") == "http://a.example/"
    assert metadata.record_id != conversion.record_id


def test_codings_and_character_sets():
    assert warc.derive(response(gzip.compress(b"<p>hi</p>"), "Content-Encoding: gzip"))[1]["content"] == "hi"
    assert warc.derive(response("<p>é</p>".encode("latin-1"), "Content-Type: text/html; charset=latin-1"))[1]["content"] == "é"
    assert warc.derive(response(b"<p>x</p>", "Content-Type: text/plain"))[1]["content"] == "<p>x</p>"
    assert warc.derive(response(b"<p>x</p>", "Content-Type: text/html; charset=nonsense"))[1]["content"] == "x"


def chunked(body, size=7):
    parts = [body[i:i + size] for i in range(0, len(body), size)]
    return b"".join(b"%X;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\nTrailer: x\r\n\r\n"


def test_chunked_payloads():
    page = "<p>one two three</p><p>vier fünf</p>".encode()
    sent = "Content-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    for body, headers in ((chunked(page), sent), (chunked(gzip.compress(page)), f"{sent}\r\nContent-Encoding: gzip"), (page, sent)):
        metadata, conversion = warc.derive(response(body, headers))
        assert conversion["content"] == "one two three\nvier fünf"
        assert "httpHeader-Transfer-Encoding: chunked" in metadata["content"]
    # Cut payloads, made up: inside a chunk, and inside the size of one.
    assert warc.joined_chunks(b"5\r\nabcde\r\n5\r\nfg") == b"abcdefg"
    assert warc.joined_chunks(b"5\r\nabcde\r\n5") == b"abcde"
    assert warc.joined_chunks(b"0\r\n\r\n") == warc.joined_chunks(b"") == b""


def test_metadata_of_a_payload_that_cannot_be_decoded():
    # Both payloads are damaged on purpose.
    for body, headers in ((b"x", "Content-Encoding: gzip"), (b"1\r\na\r\nzz\r\n", "Transfer-Encoding: chunked")):
        metadata, error = warc.derive(response(body, headers))
        assert metadata["warc_type"] == "metadata" and f"httpHeader-{headers}" in metadata["content"]
        assert error["warc_type"] == "error" and error["error"]


def test_odd_records(spark):
    good = response(b"")
    odd = [None, b"", b"abc", response(b"x", kind="request"), good[:-30], response(b"x", "Content-Encoding: gzip"), good, good]
    df = spark.createDataFrame([(i, None if r is None else bytearray(r), "x") for i, r in enumerate(odd)], "page_id long, record binary, warc_type string")
    rows = warc.build_derivatives(df, "page_id").collect()
    assert [r.page_id for r in rows if r.warc_type == "error" and r.error] == [0, 1, 2, 3, 4, 5]
    assert [r.page_id for r in rows if r.warc_type != "error"] == [5, 6, 6, 7, 7]
    assert warc.build_derivatives(df.limit(0), "page_id").count() == 0


def test_payloads_without_text():
    """Made-up payloads: only text becomes text, and an unknown coding is said to be one."""
    for body, headers, error in ((b"\x89PNG\r\n", "Content-Type: image/png", "image/png"), (b"\x0b\x02", "Content-Encoding: br", "br")):
        metadata, row = warc.derive(response(body, headers))
        assert metadata["warc_type"] == "metadata" and row["warc_type"] == "error" and error in row["error"]
    raw = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    sent = raw.compress(b"<p>hi</p>") + raw.flush()
    assert warc.derive(response(sent, "Content-Encoding: deflate"))[1]["content"] == "hi"
    assert warc.derive(response(zlib.compress(b"<p>hi</p>"), "Content-Encoding: deflate"))[1]["content"] == "hi"
    assert warc.derive(response(gzip.compress(zlib.compress(b"hi")), "Content-Encoding: deflate, gzip"))[1]["content"] == "hi"


def test_a_character_set_named_late_in_the_head():
    page = f"<head><style>{'p' * 5000}</style><meta charset='latin-1'></head><body>é charset=utf-8".encode("latin-1")
    assert warc.derive(response(page, "Content-Type: text/html"))[1]["content"] == "é charset=utf-8"


def test_markup_that_is_not_closed():
    assert warc.page_text("<head><title>t</title><p>a<!-- b <p>c") == "t\na"
    assert warc.page_text("a <script>b</script >c <b") == "a c <b"
    assert warc.page_text("1 <2 </ p>x<br/>y") == "1 <2 x\ny"
    assert warc.page_title("<title>a") == warc.page_title("<title") == warc.page_title("") == ""


def test_hostile_markup_takes_linear_time():
    def seconds(text, n):
        times = []
        for _ in range(3):
            start = time.process_time()
            warc.page_text(text * n)
            warc.page_title(text * n)
            times.append(time.process_time() - start)
        return min(times)

    for text in ("<script>", "<!--", "<p ", "<", "<title>", "</script", "<head><p>"):
        assert seconds(text, 160_000) < 8 * seconds(text, 40_000) + 0.05    # quadratic time would be 16 times as long
