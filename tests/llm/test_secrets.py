"""Secrets: the fixed patterns as stated, assignments in several syntaxes, masking.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from rigsight.llm.secrets import find_secrets, mask_secrets, masked, secrets_in, span_list

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda x: (x[1], ("assign", "access", "hex").index(x[0])))


def test_fixed_patterns_equal_their_statement():
    parts = ["token", "Secret", "api_key", "APIKEY", "ſecret", "=", ":", " ", '"', "'", "AKIA", "AKIAKIA", "ABCDEF0123456789", "0123456789abcdef", "short", "é", "\n", "longer.value/1+x="]
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert [x[:3] for x in secrets_in(text) if x.kind != "literal"] == plain(text)


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("k = 'aB3$xY9!kQ'\nlogin(user)\ndb_pwd = k\n", "aB3$xY9!kQ"),
        ('config["privateKey"] = "Zx81-Qw27!"', "Zx81-Qw27!"),
        ("credentials: q8Zt!55kLm\nname: x", "q8Zt!55kLm"),
        ('const ACCESS_KEY: string = "m4N!b6V?c8"', "m4N!b6V?c8"),
        ("passphrase := `Tr4!ning-d4y`", "Tr4!ning-d4y"),
    ],
)
def test_assigned_literals(text, value):
    assert [text[x.start : x.end] for x in secrets_in(text)] == [value]


@pytest.mark.parametrize("text", ["password = 'changeme'", "password_file = '/etc/a1b2c3d4'", "pwd: ${DB_PWD_2}", "The password: forgotten again", "title = 'aB3$xY9!kQ'", "x = x + x\n" * 99, "pwd=" * 999])
def test_harmless_assignments(text):
    assert secrets_in(text) == []


@pytest.mark.parametrize("value", ["Tr0ub4dor3xyz$%9kQ", "Zq!0123456789abcdef?Lm"])
def test_literals_longer_than_a_fixed_match_are_hidden_whole(value):
    text = f'db_password = "{value}"; x = 1'
    assert value in [text[x.start : x.end] for x in secrets_in(text) if x.kind == "literal"]
    assert masked(text) == 'db_password = "[secret]"; x = 1'


@pytest.mark.parametrize("value", ["MyDogR3x!2024", "Test!ng4Fun", "trueN0rth#7", "Changel1ng?", "$%9kQ!zasP"])
def test_values_that_only_begin_like_a_placeholder(value):
    assert masked(f'pwd = "{value}"') == 'pwd = "[secret]"'


@pytest.mark.parametrize("value", ["ChangeMe", "Your_API_Key_Here", "My-Secret-Token", "<Your-Passw0rd>", "${DB_PWD_2}", "%(Db_Pwd2)s", "replace.with.Your.Own.Key"])
def test_placeholders(value):
    assert secrets_in(f'pwd = "{value}"') == []


def test_sum_of_constants_points_at_each_part():
    text = "a = 'Qx7!'\nb = 'Lp2?vv'\nsecretKey = a + b"
    assert [text[x.start : x.end] for x in secrets_in(text)] == ["Qx7!", "Lp2?vv"]


@pytest.mark.parametrize("pieces", [60, 5000])
def test_secrets_of_many_pieces(pieces):
    """Joined in one sum, and added up line by line."""
    parts = [f'"{"aB3$xY9!"[i % 8]}{i}"' for i in range(pieces)]
    text = "password = " + " + ".join(parts)
    assert len([x for x in secrets_in(text) if x.kind == "literal"]) == pieces
    assert masked(text) == "password = " + " + ".join(['"[secret]"'] * pieces)
    text = "".join(f"k = k + {p}\n" if i else f"k = {p}\n" for i, p in enumerate(parts)) + "secretKey = k"
    assert len([x for x in secrets_in(text) if x.kind == "literal"]) == pieces


def test_long_names_and_shared_values_end_quickly():
    name = "x" * 50_000 + "Password"
    assert masked(f"{name} = 'aB3$xY9!kQ'") == f"{name} = '[secret]'"
    assert masked("k = 'aB3$xY9!kQ'\n" + "k = k + k\n" * 99 + "pwd = k") == "k = '[secret]'\n" + "k = k + k\n" * 99 + "pwd = k"
    assert secrets_in("x" * 200_000 + "(= 1") == []


def test_rows_and_masking(spark):
    texts = [None, "", 'x token = "0123456789abcdefABCD" y', "é 0123456789abcdef", "plain"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a"), (1, "")], "doc_id long, text string")
    rows = find_secrets(docs).select("doc_id", span_list("secrets", "assign", "access", "hex").alias("s")).collect()
    assert [r.s for r in rows] == ["", "", "assign:2:31,hex:11:27", "hex:2:18", "", "", ""]
    assert [r.t for r in docs.select(mask_secrets(docs.text).alias("t")).collect()] == [None, "", 'x token = "[secret]" y', "é [secret]", "plain", "a", ""]
    assert find_secrets(docs.limit(0)).count() == 0
