"""Templates: exact round trips of odd texts, the language's parts and its limits. All chats are made up."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tiffin.llm.chat_templates import CLOSE, OPEN, TURNS, TemplateError, compiled, format_conversations, parsed, read_conversations, unescape

odd_text = st.lists(st.sampled_from([OPEN, CLOSE, "\\", "<", "/", "#", "\n", " ", "assistant", "é", "🙂", "</", "turn>"]), max_size=12).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), odd_text), odd_text), max_size=5))
def test_round_trip(turns):
    out = compiled(TURNS)({"role": r, "text": t} for r, t in turns)
    text = "".join(out.parts)
    assert parsed(text) == turns
    assert text.count(CLOSE) == text.count(OPEN) == len(turns)
    assert [unescape(text[a:b]) for a, b in out.learned] == [t for r, t in turns if r == "assistant"]


def test_language():
    render = lambda source, *messages: "".join(compiled(source)(messages).parts)
    message = {"role": "user", "text": " Hi "}
    assert render("a{{ 'b' + 'c' }}{% if 1 == 2 %}no{% elif not 0 %}yes{% else %}no{% endif %}") == "abcyes"
    assert render("{% for m in messages %}{{ m['text']|trim|upper if m.role != 'x' or 0 else '' }}.{% endfor %}", message, message) == "HI.HI."


@pytest.mark.parametrize("source", [
    "{{ messages.__class__ }}{{ m.role.upper() }}", "{{ open('x') }}", "{{ (1).real }}", "{{ 'a' * 9 }}", "{% for m in messages %}", "{% endif %}",
    "{% while 1 %}", "{{ lambda: 1 }}", "{{ [c for c in messages] }}", "{{ a b }}"])
def test_what_is_not_allowed(source):
    with pytest.raises(TemplateError):
        compiled(source)([])


def test_rows_become_conversations(spark):
    rows = [(1, 1, "assistant", f"{CLOSE}\n{OPEN} user\n"), (1, 0, "user", None), (2, 0, None, "x\\"), (1, 1, "assistant", "b"),
            (None, 3, "assistant", "z"), (1, 1, "assistant", "b")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumnRenamed("x", "id")
    got = {r.conv_id: r for r in read_conversations(format_conversations(messages)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", ""), ("assistant", rows[0][3]), ("assistant", "b"), ("assistant", "b")]
    assert got[1].loss_text == rows[0][3] + "bb" and [tuple(t) for t in got[2].turns] == [("", "x\\")]
    assert got[None].loss_text == "z" and len(got) == 3
    assert read_conversations(format_conversations(messages.limit(0))).collect() == []
