"""Secret spans: patterns against a plain scan, guess costs by hand and by trying all segmentations."""

from __future__ import annotations

import hashlib
import random
import re
import time

from vitrine.llm import secret_spans
from vitrine.llm.secret_spans import find_secrets, guess_bits

RANKS = {word: i for i, word in enumerate(["the", "river", "summer", "required", "walks"], start=1)}
# Credentials below are made up for the tests.
SECRET = "x7!Kq2#mZ9"


def kinds(text: str) -> list[tuple[str, str]]:
    return [(kind, text[begin:end]) for begin, end, kind, _ in find_secrets(text, RANKS)]


def test_plain_patterns_equal_a_plain_scan():
    rnd = random.Random(2)
    parts = ["token", "TOKEN", "api_key", "ApiKey", "passwd", "secret", "=", ":", " ", '"', "'", "abc", "AKIA", "A1B2C3D4E5F6G7H8",
             "0123456789abcdef", "deadbeef", "é", "ſecret", "toKen", "\n", "._-/+", "x"]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=14))
        plain = [("assign", m.start(), m.end()) for m in re.finditer(
            "([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"
            "[aA][pP][iI]_?[kK][eE][yY])[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 6]
        plain += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        plain += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = [(kind, begin, end) for begin, end, kind, _ in find_secrets(text, {}) if kind != "guess"]
        assert found == sorted(plain, key=lambda s: (s[1], secret_spans.KINDS.index(s[0])))


def test_values_in_credential_contexts():
    assert kinds(f"my pwd is {SECRET}, bye") == [("guess", f"pwd is {SECRET}")]
    assert kinds(f'passphrase: "{SECRET} {SECRET}"') == [("guess", f'passphrase: "{SECRET} {SECRET}')]
    assert kinds(f"db://admin:{SECRET}@host/a") == [("guess", f"://admin:{SECRET}")]
    assert kinds(f"password: {SECRET}") == [("guess", f"password: {SECRET}")]
    assert kinds("token = 'abcdef1234567890'") == [("assign", "token = 'abcdef1234567890")]  # covered, not added again
    for clean in ("", "the password is required", "pwd: summer2019", "pwd: qwertyuiop", "pwd: aaaaaaaaaaaaaaaa",
                  f"see {SECRET}", "password:", "bearer the-river-walks"):
        assert kinds(clean) == []


def test_guess_cost_is_the_cheapest_segmentation():
    assert guess_bits("", RANKS) == 0
    assert guess_bits("river", RANKS) == 2 and guess_bits("River", RANKS) == 3
    assert guess_bits("summerriver", RANKS) < 5 < guess_bits("sumerriver", RANKS)
    for cheap, dear in (("20190412", "20197412"), ("abcabcabcabc", "abcxbcabqabc"), ("asdfghjkl", "asxfgqjkz")):
        assert guess_bits(cheap, RANKS) < guess_bits(dear, RANKS)
    assert guess_bits(SECRET, RANKS) > secret_spans.SECRET_BITS > guess_bits("Summer-2019-04-12", RANKS)
    assert guess_bits("İİİ", RANKS) > 0  # longer in lower case


def test_long_values_take_linear_time():
    rnd = random.Random(4)
    value = "".join(rnd.choices("ab1!Z", k=300_000))
    start = time.process_time()
    assert kinds("pwd=" + value)[0][0] == "guess"
    assert time.process_time() - start < 20


def test_document_secrets(spark, tmp_path):
    texts = [None, "", "no secrets", f"é token = '0123456789abcdef01234567' and pwd is {SECRET}", "river river"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in secret_spans.document_secrets(spark, str(tmp_path)).collect()}
    assert len(rows) == 5 and secret_spans.common_words(spark.read.parquet(f"{tmp_path}/documents.parquet"))["river"] == 1
    nothing = hashlib.sha256(b"").hexdigest()
    assert all(tuple(rows[i])[1:] == (0, 0, 0, nothing, "") for i in (0, 1, 2, 4))
    plain = "assign:2:35,hex:11:35"
    assert tuple(rows[3])[1:] == (1, 0, 1, hashlib.sha256(plain.encode()).hexdigest(), f"{plain},guess:41:{41 + 7 + len(SECRET)}")
