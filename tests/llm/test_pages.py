"""Url verdicts and archive records, on small made-up pages."""

import gzip
import os
import zlib

import zstandard

from kestrel.llm import url_filter, warc


def test_rules_and_links(spark):
    link = lambda *to: "".join(f'<a href="{url}">x</a>' for url in to)
    pages = [(1, "http://good.org/a", link("http://friend.net/", "/own")), (2, "HTTPS://Friend.net?x", ""),
             (3, "http://x.com/de/1", ""), (4, "http://farm.net/", link("//x.com/de/1", "http://farm.net/b")),
             (5, "http://www.example.org/en/12#top", None), (6, None, None), (7, "no scheme", ""),
             (8, "http://a.com/fr/", ""), (9, "http://org/", ""), (9, "http://org/", "")]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df).collect()}
    assert got == {1: ("good.org", "/a", "org/", "allow"), 2: ("friend.net", "", None, "allow"),
                   3: ("x.com", "/de/1", "com/de/", "block"), 4: ("farm.net", "/", None, "block"),
                   5: ("www.example.org", "/en/12", "example.org/en/1", "block"), 6: ("", "", None, "allow"),
                   7: ("", "", None, "allow"), 8: ("a.com", "/fr/", "com/fr/", "allow"),
                   9: ("org", "/", "org/", "allow")}


def test_rank_equals_power_iteration(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "b", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, n long")
    seeds = spark.createDataFrame([("a", 1.0)], "host string, weight double")
    want, before = {"a": 0.15}, {}
    while any(score - before.get(host, 0) > 1e-3 * score for host, score in want.items()):
        before = want
        step = {"a": 0.15}
        for src, dst, n in edges:
            share = n / sum(m for s, _, m in edges if s == src)
            step[dst] = step.get(dst, 0) + 0.85 * share * want.get(src, 0)
        want = step
    got = {r.host: r.score for r in url_filter.personalised_rank(df, seeds, tolerance=1e-3).collect()}
    assert got.keys() == want.keys() and all(abs(got[h] - want[h]) < 1e-12 for h in want)


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">x</a>') for i in range(15)]
    pages += [(15, "http://h15.net/", '<a href="http://x.com/de/1">x</a>'), (16, "http://x.com/de/1", ""),
              (17, "http://apart.net/", "")]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(df).collect()}
    assert got == {i: "block" for i in range(17)} | {17: "allow"}


def response(body: bytes, kind: bytes = b"text/html") -> bytes:
    """A made-up response record."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: " + kind + b"\r\nX-Folded: a\r\n b\r\n\r\n" + body
    return (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://x/\r\n"
            b"WARC-Date: 2020-02-02T00:00:00Z\r\nContent-Length: %d\r\n\r\n" % len(http)) + http + b"\r\n\r\n"


def test_derivatives(spark, out_dir):
    page = "<title>T&amp;T</title><script>var a='<p>'</script><p>Gr\xfc\xdfe<br>an <b>alle</b> &lt;3<!-- no".encode("latin-1")
    records = [response(page, b"text/html; charset=latin-1"), response(b""), None, b"junk", response(b"abc")[:-20]]
    df = spark.createDataFrame(list(enumerate(records)), "id int, record binary")
    made = warc.build_derivatives(df, keys=("id",)).cache()
    rows = {(r.id, r.type): r for r in made.collect()}
    assert set(rows) == {(0, "conversion"), (0, "metadata"), (1, "conversion"), (1, "metadata"),
                         (2, "invalid"), (3, "invalid"), (4, "invalid")}
    head, _, text = rows[0, "conversion"].record.partition("\r\n\r\n")
    assert text == "T&T\nGrüße\nan alle <3"
    fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
    assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["Content-Length"] == str(len(text.encode()))
    assert fields["WARC-Concurrent-To"] == rows[0, "metadata"].record_id
    assert fields["WARC-Block-Digest"] == warc.digest(text.encode()) == rows[0, "conversion"].digest
    about = rows[0, "metadata"].record
    assert "http-x-folded: a b\r\n" in about and f"source-payload-digest: {warc.digest(page)}\r\n" in about

    warc.write_records(made, f"{out_dir}/warc")
    files = [f"{out_dir}/warc/{name}" for name in os.listdir(f"{out_dir}/warc") if name.endswith(".gz")]
    written = "".join(gzip.open(f, "rt", encoding="utf-8", newline="").read() for f in sorted(files))
    assert written.count("WARC/1.1\r\n") == 4 and written.endswith("\r\n\r\n")


def test_encoded_bodies():
    page = b"<p>" + b" ".join(b"word%d" % i for i in range(20_000))
    text = warc.html_text(page.decode())
    chunked = lambda data: b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (
        data[:10], data[10:5000], data[5000:])) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    bodies = [(b"Content-Encoding: gzip", gzip.compress(page)), (b"Content-Encoding: deflate", zlib.compress(page)),
              (b"Content-Encoding: deflate", raw.compress(page) + raw.flush()), (b"Transfer-Encoding: chunked", chunked(page)),
              (b"Transfer-Encoding: chunked\r\nContent-Encoding: x-gzip", chunked(gzip.compress(page))),
              (b"Content-Encoding: gzip", gzip.compress(page[:9000]) + gzip.compress(page[9000:])),
              (b"Content-Encoding: zstd", zstandard.compress(page)), (b"Content-Encoding: gzip", page),
              (b"Transfer-Encoding: chunked", page), (b"Content-Encoding: identity", page)]
    convert = lambda head, body: [row[-1].partition("\r\n\r\n")[2] for row in warc.derivatives(
        response(body, b"text/html\r\n" + head))]
    for head, body in bodies:
        assert convert(head, body)[0] == text, head
    damaged = convert(b"Content-Encoding: gzip", gzip.compress(page)[:-20_000])[0]
    assert len(damaged) > 1000 and text.startswith(damaged)
    assert convert(b"Content-Encoding: zstd", b"damaged")[0] == ""
    unknown, about = convert(b"Content-Encoding: br", b"\x01\x02")
    assert unknown == "" and "undecoded: true" in about


def test_unclosed_markup_is_read_once():
    assert warc.html_text("<!-- " * 100_000) == warc.html_text("<script>" * 100_000) == ""
