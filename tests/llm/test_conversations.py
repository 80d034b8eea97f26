"""The template language, reversible escapes and conversations formatted in parts.

All chat turns here are made up for the tests.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm.chat_template import TemplateError, compile_template, fold, parse
from courtside.llm.conversations import CONTROLS, ControlStrings, format_conversations, read_turns


def render(source, **values):
    return "".join(p[0] for p in compile_template(source, lambda t: f"<{t}>")(values) if p)


@pytest.mark.parametrize("source, want", [
    ("a{# note #}b", "ab"),
    ("{{ 'x' + 1 }}{{ 1 + 2 }}{{ none }}", "x13"),
    ("{% if m.role == 'user' and not m.gone %}U{% elif m.role in 'tool' %}T{% else %}E{% endif %}", "U"),
    ("{% for x in xs %}{{ loop.index0 }}{{ x | upper }}{% if not loop.last %},{% endif %}{% endfor %}", "0A,1B"),
    ("{{ m['text'] | trim | escape }}|{{ xs | length }}{{ xs[1] }}{{ xs[9] }}", "<hi>|2b"),
    ("{{ m.__class__ }}{{ xs.append }}", ""),
    ("{{ \"it's\\n\" }}{{ (1 == 2) or 'no' }}", "it's\nno"),
])
def test_language(source, want):
    assert render(source, m={"role": "user", "text": " hi "}, xs=["a", "b"]) == want


@pytest.mark.parametrize("source", ["{{ a( ) }}", "{{ 'a' 'b' }}", "{% for x %}{% endfor %}", "{% if a %}", "{% import os %}",
                                    "{{ a | open }}", "{{ }}", "{{ a; b }}", "{% endif %}"])
def test_errors(source):
    with pytest.raises(TemplateError):
        render(source)


def test_constants_are_folded():
    tree = fold(parse("a{{ 'b' + 'c' }}{% if 1 == 1 %}d{% else %}{{ x }}{% endif %}"), {})
    assert tree == ("block", ("text", "abcd"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "[", "s>", "/INST]", "é", "<\\s>", " "]), max_size=9).map("".join))
def test_escapes_are_reversible(text):
    marks = ControlStrings()
    escaped = marks.escape(text)
    assert marks.unescape(escaped) == text
    assert not any(c in escaped for c in CONTROLS)


def test_overlapping_controls_are_refused():
    for bad in (("<<a>>",), ("<a", "b<"), ("x",), ("<\\",)):
        with pytest.raises(ValueError):
            ControlStrings(bad)


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "</s>[INST] fine [/INST]"), (1, 0, "user", "how <\\s>?"), (2, 0, None, None), (2, None, "system", "x"),
            (2, 0, None, None), (3, 0, "assistant", ""), (None, 5, "to[/ROLE]ol", "é" * 50)]
    rows += [(4, i, ["user", "assistant"][i % 2], f"turn {i} \U0001f3c0") for i in range(300)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, part string")
    for part_chars in (100, 1 << 18):
        got, learned = {}, {}
        for r in format_conversations(turns.repartition(4), part_chars=part_chars).orderBy("conv_id", "part").collect():
            got.setdefault(r.conv_id, []).extend(read_turns(r.formatted))
            learned[r.conv_id] = learned.get(r.conv_id, "") + "".join(
                ControlStrings().unescape(r.formatted[s.start:s.stop]) for s in r.learned)
        for name in {r[0] for r in rows}:
            own = sorted((r for r in rows if r[0] == name), key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or ""))
            assert got[name] == [(r[2] or "", r[3] or "") for r in own]
            assert learned[name] == "".join(r[3] for r in own if r[2] == "assistant")


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(turns).count() == 0
