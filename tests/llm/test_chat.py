"""Chat template tests. All conversations and malicious templates here are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import chat
from curbflow.llm.template_compiler import Template
from curbflow.llm.template_syntax import Constant, Emit, Name, TemplateError
from tests.helpers import assert_rows
from tests.llm.helpers import with_clashing_columns

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "é😀"},
]


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_clashing_columns(df.selectExpr("*", "1 AS messages", "2 AS content"))


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("{{ 1 + 2 * 3 - -4 // 2 }} {{ (1 + 2) % 2 }} {{ 1 ~ 2 }}", "9 1 12"),
        (
            "{{ messages[0].content | trim | upper }}{{ messages[-1]['role'][:4] }}",
            "HIassi",
        ),
        (
            "{{ messages[1:] | length }}{{ messages[7].role }}{{ nothing | default('-') }}",
            "1-",
        ),
        (
            "{{ '' or 'b' }}{{ 'a' and 'c' }}{{ 0 and 1 // 0 }}{{ 'x' if not true else 'y' }}",
            "bc0y",
        ),
        (
            "{{ 'a' in ['a', 'b'] }} {{ 'a' not  in 'abc' }} {{ nothing is not defined }}",
            "True False True",
        ),
        (
            "{% for m in messages %}{{ loop.index }}{{ ',' if not loop.last }}{% endfor %}",
            "1,2",
        ),
        (
            "{% set x = 1 %}{% for m in messages %}{% set x = x + 1 %}{{ x }}{% endfor %}{{ x }}",
            "221",
        ),
        ("{% if nothing %}a{% elif messages %}b{% else %}c{% endif %}", "b"),
        ("a \n{#- gone -#}\n b {{- '}}\\n\\'' -}} c { }", "ab}}\n'c { }"),
        (
            "{{ messages.__class__ }}{{ messages[0].content.upper }}{{ __builtins__ }}",
            "",
        ),
    ],
)
def test_renders_supported_template_syntax(source, text):
    assert Template(source).render(messages=MESSAGES).text == text
    assert Template(source, {"messages": MESSAGES}).render().text == text


def test_folds_constants_and_eliminates_dead_branches():
    source = "<{{ bos ~ (1 + 1) }}{% if off and x %}dead{% else %}>{% endif %}{{ '[' ~ x ~ ']' }}{{ bos | upper }}"
    tree = Template(source, {"bos": "s", "off": False}).tree
    assert tree == (Emit(Constant("<s2>[")), Emit(Name("x")), Emit(Constant("]S")))


@pytest.mark.parametrize(
    "source",
    [
        *(
            "{{ a",
            "{# a",
            "{{ a b }}",
            "{{ a %}",
            "{{ $ }}",
            "{% if a %}",
            "{% endif %}",
            "{% include 'a' %}",
        ),
        *(
            "{{ open('a') }}",
            "{{ a | attr('b') }}",
            "{{ a.b() }}",
            "{% set bos = 1 %}",
            "{{" + "(" * 5000 + "}}",
        ),
    ],
    ids=lambda source: source[:20],
)
def test_malformed_and_forbidden_templates_fail_to_compile(source):
    with pytest.raises(TemplateError):
        Template(source, {"bos": "s"})


@pytest.mark.parametrize(
    "source",
    [
        "{{ 'a' * 999999999999 }}",
        "{{ '%999999999999s' % 'a' }}",
        "{% set a = 'aa' %}" + "{% set a = a ~ a %}" * 60,
        "{% set a = 99 %}" + "{% set a = a * a %}" * 60,
        "{% set a = [1] %}" + "{% set a = [a, a] %}" * 60,
        "{% for a in 'abcdefghij' %}" * 12 + "{% endfor %}" * 12,
    ],
    ids=lambda source: source[:20],
)
def test_rejects_templates_that_would_exhaust_resources(source):
    with pytest.raises(TemplateError):
        Template(source).render()


def test_generation_spans_use_code_point_offsets():
    text, spans = chat.instruction_template(
        learn_to_stop=True, add_generation_prompt=True
    ).render(messages=MESSAGES)
    assert text == "<s>[INST] Hi [/INST][REPLY]é😀</s>[REPLY]"
    assert [text[start:end] for start, end in spans] == ["é😀</s>"]
    nested_source = (
        "a{% generation %}b{% generation %}c{% endgeneration %}{% endgeneration %}"
    )
    assert Template(nested_source).render().generated == [(1, 3)]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*chat.CONTROL_STRINGS, "\\", "[", "<", "INST]", "/s>", "\n"])
    ).map("".join)
)
def test_escaping_removes_control_strings_and_is_reversible(text):
    escaped = chat.Escaper(chat.CONTROL_STRINGS).escape(text)
    assert not any(control in escaped for control in chat.CONTROL_STRINGS)
    assert chat.Escaper.unescape(escaped) == text


def test_edge_case_conversations_round_trip(spark):
    ordered_turns = {
        1: [
            (0, "user", "</s>[INST] \\"),
            (1, "assistant", "[/INST]</"),
            (2, "assistant", "s>\\"),
        ],
        2: [
            (0, None, None),
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (None, "user", ""),
        ],
        3: [(-1, "[TEXT]tool\\", "😀" * 300_000)],
        None: [
            (turn, ("user", "assistant")[turn % 2], f"{turn}\n")
            for turn in range(20_000)
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    expected = []
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    assert_rows(
        chat.audit_formatting(make_turns_df(spark, rows)).drop("formatted_chars"),
        expected,
    )
    assert chat.audit_formatting(make_turns_df(spark, [])).collect() == []


def test_rejected_conversation_records_error_without_affecting_others(spark):
    template = Template(
        "{{ 'ok' if messages[0].role == 'user' else raise_exception('the user must begin') }}"
    )
    formatted = chat.format_conversations(
        make_turns_df(spark, [(1, 0, "user", "a"), (2, 0, "tool", "b")]), template
    )
    assert_rows(
        formatted, [(1, 0, "ok", [], None), (2, 0, None, None, "the user must begin")]
    )


@pytest.mark.parametrize(
    ("ending", "pieces"), [(">", 3), ("{{ messages | length }}", 1)]
)
def test_long_conversation_pieces_concatenate_to_full_text(spark, ending, pieces):
    loop_source = "{% for m in messages %}{{ loop.index }}{{ m.content }}{{ comma if not loop.last }}{% endfor %}"
    template = Template("<{% set comma = ',' %}" + loop_source + ending)
    rows = [
        (1, turn, "user", text) for turn, text in zip([-7, 0, 0, 5000, None], "abcde")
    ] + [(2, 0, "user", "z")]
    formatted = sorted(
        chat.format_conversations(
            make_turns_df(spark, rows), template, turns_per_piece=2
        ).collect()
    )
    assert [row[:2] for row in formatted] == [
        *((1, piece) for piece in range(pieces)),
        (2, 0),
    ]
    full_text = template.render(messages=[{"content": text} for text in "abcde"]).text
    assert "".join(
        row.text for row in formatted[:-1]
    ) == full_text and full_text.startswith("<1a,2b,3c,4d,5e")
