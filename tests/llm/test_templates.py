"""Tests for chat template compilation and rendering, using synthetic messages."""

import pytest

from dealflow.llm.template_compiler import CompiledTemplate
from dealflow.llm.template_syntax import Node, TemplateError

MESSAGES = [
    {"role": role, "content": text}
    for role, text in [("user", " Hi "), ("assistant", "é🙂"), ("user", "Bye")]
]


def compile_template(body, prefix="", suffix=""):
    source = f"{prefix}{{% for message in messages %}}{body}{{% endfor %}}{suffix}"
    return CompiledTemplate(
        source, {"end": "</s>", "prompt": False}, {"twice": lambda text: text * 2}
    )


@pytest.mark.parametrize(
    ("expression", "text"),
    [
        ("message.content | trim | upper ~ '!'", "HI!"),
        ("'<' + message['role'] | twice + '>'", "<useruser>"),
        ("1 + 7 % 4 - (2 - 1)", "3"),
        ("'a' if loop.last else 'b' if loop.first else 'c'", "a"),
        ("not loop.index0 == 1 and message.role in ['user', 'tool']", "True"),
        ("message.role not in 'users' or 'fallback'", "fallback"),
        ("message.name and message.name | upper", ""),
        ("message.name | default(end) | replace('s', \"}}\") | tojson", '"</}}>"'),
        ("message.role[0] ~ message.role[9] ~ '\\n' ~ message.role | length", "u\n4"),
        ("message.__class__ ~ message.role.upper ~ loop.items", ""),
    ],
)
def test_renders_expressions(expression, text):
    assert compile_template(f"{{{{ {expression} }}}}").render(MESSAGES[:1]) == (
        text,
        [],
    )


def test_renders_statements_with_whitespace_control_and_generation_spans():
    body = """
        {#- What a turn sets is gone by the next. -#}
        {%- if loop.first %}{% set mark = '!' %}{% elif loop.last %}.{% else %},{% endif -%}
        {%- if message.role == 'assistant' %}{% generation %}{{ message.content }}{% endgeneration %}{% endif -%}
        {%- for number in [1, 2] %}{{ loop.index0 }}{% endfor %}{{ mark }}{{ loop.index -}}
    """
    template = compile_template(body, "{% set mark = '?' %}< ", " >")
    assert template.render(MESSAGES) == ("< 01!1,é🙂01?2.01?3 >", [(7, 9)])
    rendered_turns = [
        template.render(MESSAGES[index : index + 1], index, 2 - index)
        for index in range(3)
    ]
    assert rendered_turns == [("< 01!1", []), (",é🙂01?2", [(1, 3)]), (".01?3 >", [])]


def test_folds_constants_and_eliminates_dead_branches():
    prefix = (
        "a{{ end | upper ~ (1 + 2) }}{% if prompt and end %}never{% else %}b{% endif %}"
    )
    prefix_node, loop_node = compile_template(
        "{{ message.role if prompt else 'x' }}y", prefix
    ).tree.children
    assert prefix_node == Node("text", "a</S>3b")
    assert loop_node.children[1].children == (Node("text", "xy"),)


@pytest.mark.parametrize(
    "body",
    [
        "{{ open('file') }}",
        "{{ message.content.upper() }}",
        "{{ __builtins__ }}",
        "{{ message | eval }}",
        "{{ 'a' * 99999999999 }}",
        "{{ messages[0] }}",
        "{{ 'open }}",
        "{{ }}",
        "{{ [1 }}",
        "{% include 'file' %}",
        "{% if true %}",
        "{% endif %}",
        "{% set end = 1 %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
    ],
)
def test_rejects_malformed_and_forbidden_templates(body):
    with pytest.raises(TemplateError):
        compile_template(body)


@pytest.mark.parametrize(
    "body",
    ["{{ '%999999999s' % message.role }}", "{{ 1 % 0 }}", "{{ message.role + 1 }}"],
)
def test_invalid_operations_raise_when_evaluated(body):
    with pytest.raises(TemplateError):
        compile_template(body).render(MESSAGES)
