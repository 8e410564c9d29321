"""Quality rules, URL rules and secrets against plain versions."""

import hashlib
import random
import re
import string
from collections import Counter

from tessera.llm import quality, secrets, urls


def counts(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen, covered = Counter(zip(w, w[1:], w[2:])), set()
    for i in range(len(w) - 2):
        if seen[tuple(w[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdict(spark, odd_docs, no_docs):
    good = " ".join(f"term{i}" for i in range(80))
    more = spark.createDataFrame(
        [(10, good), (11, "a b c\na b c\nx a b c"), (12, " ".join(["# word"] * 60)), (13, good.upper()), (14, "z z z z z z")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    rows = quality.quality_report(docs).collect()
    got = sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == sorted(counts(r.text) for r in docs.collect())
    assert {r.doc_id for r in rows if r.kept} == {5, 10}
    assert {r.doc_id for r in rows if not r.base_failed} == {5, 10, 13}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {5, 10}
    assert quality.quality_report(no_docs).count() == 0 and quality.keep_good(no_docs).count() == 0


def test_urls_follow_the_longest_rule(spark):
    addresses = [
        None, "", "no scheme", "http://", "https://ORG/x", "http://org", "http://a.b.example.ORG/es/1?q", "http://badexample.org/es/",
        "http://example.org/en/1#x", "http://x.com/fr/", "http://x.com/de/2", "http://x.com/it/", "http://com./fr/", "x://a.org/y\nz",
    ] + ["http://same.org/p"] * 50
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(addresses)], "page_id long, url string, host string")

    def plain(url):
        m = re.search(r"^.*?://([^/?#]*)([^?#]*)", url or "", re.S)
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [r for r in urls.RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"

    rows = urls.judge_urls(pages, urls.rule_table(spark), buckets=3).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: plain(u) for i, u in enumerate(addresses)}
    assert urls.judge_urls(pages.limit(0), urls.rule_table(spark)).count() == 0


# Made-up credentials.
OWN, SHARED = "0123456789abcdef01234567", "feedfacefeedfacefeedface"


def test_secrets_and_their_owners(spark, odd_docs, no_docs):
    texts = [(20, f"ß API_key: '{OWN}' end", "s1")] + [(30 + i, f"see {SHARED}", f"s{i}") for i in range(5)] + [
        (40, "token = abc", "s1"), (41, "AKIA" + "Z" * 16, "s1"), (42, "ghp_" + "x" * 30, "s2")]
    docs = odd_docs.select("doc_id", "text", "source").unionByName(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    rows = {r.doc_id: r for r in secrets.secret_report(docs).collect()}
    assert rows[20].spans == "assign:2:36,hex:12:36" and rows[20].live_spans == rows[20].spans
    assert rows[30].spans == "hex:4:28" and rows[30].live_spans == ""
    assert (rows[40].spans, rows[41].n_access, rows[42].spans, rows[42].n_hex) == ("", 1, "prefixed:0:34", 0)
    assert rows[1].spans == ""
    masked = {r.doc_id: r.text for r in secrets.mask_live(docs).collect()}
    assert masked[20] == "ß [SECRET]' end" and masked[30] == f"see {SHARED}" and masked[1] is None
    assert secrets.mask_live(docs).count() == docs.count()
    assert secrets.secret_report(no_docs).count() == 0 and secrets.mask_live(no_docs).count() == 0


def test_key_blocks_with_header_lines(spark):
    # A made-up key.
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    cut = "-----BEGIN PRIVATE KEY-----\ncut off\n"
    docs = spark.createDataFrame([(1, f"a {key} b", "s"), (2, f"{cut}{key}", "s")], "doc_id long, text string, source string")
    spans = {r.doc_id: r.live_spans for r in secrets.secret_report(docs).collect()}
    assert spans == {1: f"key_block:2:{2 + len(key)}", 2: f"key_block:{len(cut)}:{len(cut + key)}"}
    assert {r.doc_id: r.text for r in secrets.mask_live(docs).collect()} == {1: "a [SECRET] b", 2: f"{cut}[SECRET]"}


def test_plain_words_and_digests_are_no_live_secrets(spark):
    # Made-up sentences and numbers; only the last two hold something like a credential.
    number = "9f" * 20
    texts = ["The secret: practice every day.", f"Fixed in commit {number}.", f"sha256: {number}", f"Merge {number} into main", 'token = getToken()',
             f"see https://git.example.org/x/commit/{number}", f"key {number} end", "password: hunter2024 ok"]
    docs = spark.createDataFrame([(i, t, "s", "x", "y", "z") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, _digest string, _spans string, digest string")
    masked = {r.doc_id: r for r in secrets.mask_live(docs).collect()}
    assert [masked[i].text for i in range(8)] == [*texts[:6], "key [SECRET] end", "[SECRET] ok"]
    assert {(r._digest, r._spans, r.digest) for r in masked.values()} == {("x", "y", "z")}


def test_base_spans_equal_a_scan_by_hand(spark):
    # Made-up pieces of code and of credentials, strung together at random.
    pick = random.Random(6)
    parts = ["password", "Api_Key", "token", '"', "'", " ", " ", ":", "=", "=", "ab", "é", "\n", "AKIA" + "Q7" * 8, "AKIA" + "Q" * 15, "0f" * 12, "c" * 23, "x-1", "SECRET"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(400)]

    def run_of(text, at, letters):
        end = at
        while end < len(text) and text[end] in letters:
            end += 1
        return end

    def skip(text, at, letters, most):
        return next((at + n for n in range(most) if text[at + n:at + n + 1] not in letters or at + n >= len(text)), at + most)

    upper, digits = string.ascii_uppercase, string.digits
    value = string.ascii_letters + digits + "+/_.=-"

    def assigned(text, at):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:at + len(n)].lower() == n), None)
        if name is None:
            return None
        at = skip(text, at + len(name), "\"'", 1)
        at = skip(text, at, " ", len(text))
        if text[at:at + 1] not in (":", "="):
            return None
        at = skip(text, skip(text, at + 1, " ", len(text)), "\"'", 1)
        end = run_of(text, at, value)
        return (end, end - at >= 6) if end > at else None

    def access(text, at):
        end = run_of(text, at + 4, upper + digits)
        return (end, end - at >= 20) if text.startswith("AKIA", at) and end > at + 4 else None

    def number(text, at):
        end = run_of(text, at, digits + "abcdef")
        return (end, end - at >= 24) if end > at else None

    def listed(text):
        found = []
        for order, (kind, match) in enumerate((("assign", assigned), ("access", access), ("hex", number))):
            at = 0
            while at < len(text):
                hit = match(text, at)
                if hit and hit[1]:
                    found.append((at, order, f"{kind}:{at}:{hit[0]}"))
                at = hit[0] if hit else at + 1
        return ",".join(name for _, _, name in sorted(found))

    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.base_sha256 for r in secrets.secret_report(docs).collect()}
    want = {i: listed(t) for i, t in enumerate(texts)}
    assert sum(map(bool, want.values())) > 100
    assert got == {i: hashlib.sha256(spans.encode()).hexdigest() for i, spans in want.items()}
