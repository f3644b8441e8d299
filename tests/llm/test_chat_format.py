"""The template compiler, and conversations formatted and read back (all chat turns are made up)."""

from __future__ import annotations

import hashlib
import random

import pytest

from procurelake.llm.chat_format import END, SAYS, TURN, conversation_digests, escape, format_conversations, unescape
from procurelake.llm.chat_template import Node, TemplateError, compile_template, fold_constants, parse_template


def written(source, **names):
    return "".join(text for text, _ in compile_template(source)(**names))


@pytest.mark.parametrize(
    "source, expected",
    [
        ("a{{ 'b' + \"c\\n\" }}d", "abc\nd"),
        ("{% for m in ms %}{{ loop.index }}{{ m.x|upper }}{% if not loop.last %},{% endif %}{% endfor %}", "1A,2B"),
        ("{% if x == 'no' %}1{% elif x in 'yes' and true %}2{% else %}3{% endif %}", "2"),
        ("{% if x != 'yes' or false %}1{% else %}{{ ' 3 ' | trim }}{% endif %}{{ nothing }}", "3"),
        ("{% if (x == 'yes') == true %}{% for m in none %}.{% endfor %}{% endif %}", ""),
    ],
)
def test_templates(source, expected):
    assert written(source, ms=[{"x": "a"}, {"x": "b"}], x="yes", nothing=None, none=[]) == expected


def test_constants_are_folded():
    tree = parse_template("a{% if 1 == 2 %}b{% elif 'x' in 'xy' %}{{ 'c' | upper }}{% else %}{{ d }}{% endif %}{{ 3 }}")
    assert fold_constants(tree, {"upper": str.upper}) == Node("constant", "aC3")
    tree = fold_constants(parse_template("{% if x %}1{% elif false %}2{% else %}3{% endif %}"), {})
    assert tree == Node("if", None, (Node("name", "x"), Node("constant", "1"), Node("constant", "3")))


@pytest.mark.parametrize(
    "source",
    ["{% if x %}", "{% endfor %}", "{% for x %}{% endfor %}", "{{ }}", "{{ 'a' 'b' }}", "{{ x[0] }}", "{{ (x }}", "{% else %}",
     "{% if x %}{% else %}{% else %}{% endif %}", "{{ x | unknown }}", "{% include x %}", "{% generation %}"],
)
def test_invalid_templates_are_refused(source):
    with pytest.raises(TemplateError):
        written(source, x="a")


@pytest.mark.parametrize("source", ["{{ x.__class__ }}", "{{ x.upper }}", "{{ __import__ }}", "{{ open }}"])
def test_python_objects_are_out_of_reach(source):
    with pytest.raises(TemplateError):
        written(source, x="a")


def test_generation_marks_text():
    pieces = list(compile_template("{% generation %}{{ x }}{% endgeneration %}!")(x="a"))
    assert pieces == [("a", True), ("!", False)]


TRICKY = ["", "\\", "<", "\n", TURN, SAYS, END, END + "\n", "<" + END, "<\\/turn>", "\\\\" + END + "\\", "é😀", "### Assistant:"]


def test_escaped_texts_hold_no_control_string():
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices([*TRICKY, "/turn>", "<turn", "says>", "a"], k=rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in (TURN, SAYS, END))


def test_conversations_are_read_back(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, END]), rng.choice([*TRICKY, None])) for c in range(40) for t in range(c % 7)]
    rows += [(50, None, "user", "last"), (50, 1, "b", "tie"), (50, 1, "a", "tie"), (50, 1, "a", "tie"), (None, 3, "user", "x"), (None, 1, "assistant", "y")]
    rows += [(60, t, "assistant", f"long {t} " * 40) for t in range(200)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, part string, n_turns int")
    formatted = format_conversations(table.repartition(5), part_chars=1000)
    texts: dict = {}
    for row in sorted(formatted.collect(), key=lambda r: r["part"]):
        texts[row["conv_id"]] = texts.get(row["conv_id"], "") + row["text"]
        assert row["part"] == 0 or row["conv_id"] == 60

    expected = set()
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or ""))]
        learnt = "".join(text for role, text in turns if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in turns), learnt)]
        expected.add((conv, len(turns), digests[0], len(learnt), digests[1], len(texts[conv])))
        assert texts[conv] == "".join(f"{TURN}{escape(r)}{SAYS}{escape(t)}{END}\n" for r, t in turns)
    assert {tuple(r) for r in conversation_digests(formatted).collect()} == expected
    assert conversation_digests(format_conversations(table.limit(0))).count() == 0
